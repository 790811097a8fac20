"""Customer and order reports: balances, behaviour, cohorts, shipping, stock.

All order-level work starts from the current version of each order.  Order
lines are first reduced to one row per order (partial aggregation on every
partition), so later joins move one row per order instead of one per line.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relsnap.functions.text import label_of, match_key
from relsnap.operators.current import current_orders
from relsnap.operators.labels import sums_by_label
from relsnap.plans.sales import REVENUE, line_amount
from relsnap.session import cut_lineage
from relsnap.sources.tables import read_table

CANCELLED = "cancelled"


def order_values(orderdetails: DataFrame) -> DataFrame:
    """Per order_number: lines, units and value (NULL amounts ignored; NULL if none)."""
    return orderdetails.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.sum(line_amount()).cast(REVENUE).alias("value"),
    )


def customer_balance(customers, order_headers, orderdetails, payments) -> DataFrame:
    """Value ordered (cancelled orders excluded) against amount paid, per customer."""
    cur = current_orders(order_headers, "customer_number", "status").where(match_key("status") != CANCELLED)
    ordered = (cur.select("order_number", "customer_number")
               .join(order_values(orderdetails), "order_number")
               .groupBy("customer_number").agg(F.sum("value").alias("_ordered")))
    paid = payments.groupBy("customer_number").agg(F.sum("amount").alias("_paid"))
    base = customers.select("customer_number").distinct()
    out = base.join(ordered, "customer_number", "left").join(paid, "customer_number", "left")
    o = F.coalesce("_ordered", F.lit(0)).cast(REVENUE)
    p = F.coalesce("_paid", F.lit(0)).cast(REVENUE)
    return out.select("customer_number", o.alias("ordered"), p.alias("paid"),
                      (o - p).cast(REVENUE).alias("balance"))


def credit_limit_breaches(customers, balance: DataFrame) -> DataFrame:
    limits = customers.groupBy("customer_number").agg(F.max("credit_limit").alias("credit_limit"))
    b = balance.join(limits, "customer_number").where(F.col("balance") > F.col("credit_limit"))
    return b.select("customer_number", "credit_limit", "balance",
                    (F.col("balance") - F.col("credit_limit")).cast(REVENUE).alias("excess"))


def payments_monthly(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(REVENUE).alias("amount"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.countDistinct("customer_number").alias("customers"),
    )


def customer_rfm(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer.

    The per-customer totals (one row per customer, far smaller than the
    orders) are checkpointed to the shared checkpoint folder.  as_of, the
    day after the last order date, is read from them, and reports built on
    this one (segments' quantile cuts) reuse them instead of rebuilding the
    current orders.
    """
    cur = current_orders(order_headers, "customer_number", "order_date").select("order_number", "customer_number", "order_date")
    # One row per current order, so counting rows counts distinct orders.
    per_order = cur.join(order_values(orderdetails), "order_number", "left")
    per_customer = cut_lineage(per_order.groupBy("customer_number").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(REVENUE).alias("monetary"),
    ))
    as_of = per_customer.select(F.date_add(F.max("last_order"), 1)).scalar()
    return per_customer.select(
        "customer_number", "last_order",
        F.datediff(F.lit(as_of), F.col("last_order")).cast("int").alias("recency_days"),
        "frequency", "monetary")


def cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again in each later month."""
    cur = current_orders(order_headers, "customer_number", "order_date")
    active = cur.select("customer_number", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_number").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = F.months_between("month", "cohort").cast("int")
    per_cell = (active.join(first, "customer_number")
                .groupBy("cohort", months_after.alias("months_after"))
                .agg(F.count(F.lit(1)).alias("active")))
    return per_cell.join(sizes, "cohort").select(
        "cohort", "months_after", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("share"))


def customers_without_orders(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    named = order_headers.select("customer_number").distinct()
    per_customer = customers.groupBy("customer_number").agg(
        F.min("customer_name").alias("customer_name"), label_of("country").alias("country"))
    return per_customer.join(named, "customer_number", "left_anti")


def never_ordered_products(products: DataFrame, orderdetails: DataFrame) -> DataFrame:
    ordered = orderdetails.select(match_key("product_code").alias("_k")).distinct()
    return (products.withColumn("_k", match_key("product_code"))
            .join(ordered, "_k", "left_anti")
            .select("product_code", "product_name", "product_line", "quantity_in_stock"))


def order_totals(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    cur = current_orders(order_headers, "order_date", "status").select("order_number", "order_date", "status")
    out = cur.join(order_values(orderdetails), "order_number", "left")
    return out.select(
        "order_number", "order_date", "status",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("value", F.lit(0)).cast(REVENUE).alias("total"),
    )


def late_rows_report(order_headers: DataFrame) -> DataFrame:
    """How late rows arrive after their order date, per month of extraction."""
    lag = F.datediff(F.to_date("extracted_at"), F.col("order_date"))
    return order_headers.groupBy(F.trunc(F.to_date("extracted_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 30).alias("late_30"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def shipping_performance(order_headers: DataFrame) -> DataFrame:
    cur = current_orders(order_headers, "order_date", "required_date", "shipped_date").where(F.col("shipped_date").isNotNull())
    days = F.datediff("shipped_date", "order_date")
    return cur.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("shipped"))


def open_orders_overdue(order_headers: DataFrame, as_of: datetime.date) -> DataFrame:
    cur = current_orders(order_headers, "customer_number", "status", "required_date", "shipped_date")
    day = F.lit(as_of)
    return cur.where(
        (match_key("status") != CANCELLED) & F.col("shipped_date").isNull()
        & (F.col("required_date") < day)
    ).select("order_number", "customer_number", "status", "required_date",
             F.datediff(day, F.col("required_date")).cast("int").alias("days_overdue"))


def orders_by_status(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Orders, unshipped orders and revenue per status key.

    Current orders hold one row per order number and order values one row
    per order, so each joined row is one order and plain counts are exact.
    """
    cur = current_orders(order_headers, "status", "shipped_date").select("order_number", "status", "shipped_date")
    per_order = cur.join(order_values(orderdetails), "order_number", "left")
    per_status = sums_by_label(per_order, "status", "_k", {
        "orders": F.count(F.lit(1)),
        "unshipped": F.count_if(F.col("shipped_date").isNull()),
        "revenue": F.sum("value"),
    })
    return per_status.select("status", F.col("orders").cast("bigint").alias("orders"),
                             F.col("unshipped").cast("bigint").alias("unshipped"),
                             F.col("revenue").cast(REVENUE).alias("revenue"))


def inventory_cover(products: DataFrame, orderdetails: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Stock on hand against units ordered per month of the order history."""
    units = orderdetails.groupBy(match_key("product_code").alias("_k")).agg(
        F.sum("quantity_ordered").alias("_units"))
    cur = current_orders(order_headers, "order_date")
    span = cur.select(
        (F.months_between(F.trunc(F.max("order_date"), "month"),
                          F.trunc(F.min("order_date"), "month")) + 1).cast("int")).scalar()
    out = products.withColumn("_k", match_key("product_code")).join(units, "_k", "left")
    u = F.coalesce("_units", F.lit(0)).cast("bigint")
    monthly = u.cast("double") / span.cast("double")
    return out.select(
        "product_code", "quantity_in_stock", u.alias("units"), monthly.alias("monthly_units"),
        F.when(monthly == 0, None).otherwise(F.col("quantity_in_stock") / monthly).alias("cover_months"))


def product_margin_by_line(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue minus buying cost of the units sold, per product line."""
    catalogue = (products.groupBy(match_key("product_code").alias("_k"))
                 .agg(F.min(F.struct("product_code", "product_line", "buy_price")).alias("_p"))
                 .select("_k", F.col("_p.product_line").alias("product_line"),
                         F.col("_p.buy_price").alias("buy_price")))
    lines = orderdetails.where(F.col("quantity_ordered").isNotNull() & F.col("price_each").isNotNull())
    sold = lines.withColumn("_k", match_key("product_code")).join(catalogue, "_k")
    per_line = sums_by_label(sold, "product_line", "_lk", {
        "revenue": F.sum(line_amount()),
        "cost": F.sum(line_amount(price="buy_price")),
    }).select("product_line", F.col("revenue").cast(REVENUE).alias("revenue"),
              F.col("cost").cast(REVENUE).alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast(REVENUE)
    return per_line.select(
        "product_line", "revenue", "cost", margin.alias("margin"),
        F.when(F.col("revenue") == 0, None)
        .otherwise(margin.cast("double") / F.col("revenue").cast("double")).alias("margin_share"))


# ---------------------------------------------------------------------------
# Jobs


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def customer_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_balance(_t(spark, folder, "customers"), _t(spark, folder, "order_headers"),
                            _t(spark, folder, "orderdetails"), _t(spark, folder, "payments"))


def credit_limit_breaches_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_limit_breaches(_t(spark, folder, "customers"), customer_balance_job(spark, folder))


def payments_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return payments_monthly(_t(spark, folder, "payments"))


def customer_rfm_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm(_t(spark, folder, "order_headers"), _t(spark, folder, "orderdetails"))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(_t(spark, folder, "order_headers"))


def customers_without_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return customers_without_orders(_t(spark, folder, "customers"), _t(spark, folder, "order_headers"))


def never_ordered_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return never_ordered_products(_t(spark, folder, "products"), _t(spark, folder, "orderdetails"))


def order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(_t(spark, folder, "order_headers"), _t(spark, folder, "orderdetails"))


def late_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows_report(_t(spark, folder, "order_headers"))


def shipping_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return shipping_performance(_t(spark, folder, "order_headers"))


OVERDUE_AS_OF = datetime.date(2024, 12, 31)


def open_orders_overdue_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders_overdue(_t(spark, folder, "order_headers"), OVERDUE_AS_OF)


def orders_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_status(_t(spark, folder, "order_headers"), _t(spark, folder, "orderdetails"))


def inventory_cover_job(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_cover(_t(spark, folder, "products"), _t(spark, folder, "orderdetails"),
                           _t(spark, folder, "order_headers"))


def product_margin_by_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_margin_by_line(_t(spark, folder, "orderdetails"), _t(spark, folder, "products"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_CUR = """(SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY extracted_at DESC) = 1)"""
_OV = """(SELECT order_number, count(*) AS lines, CAST(sum(quantity_ordered) AS BIGINT) AS units,
         CAST(sum(CAST(quantity_ordered * price_each AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS value
  FROM orderdetails GROUP BY order_number)"""

CUSTOMER_BALANCE_SQL = f"""
WITH o AS (SELECT c.customer_number, sum(v.value) AS ordered FROM {_CUR} c
           JOIN {_OV} v USING (order_number)
           WHERE lower(rtrim(c.status, ' ')) <> 'cancelled' GROUP BY 1),
p AS (SELECT customer_number, sum(amount) AS paid FROM payments GROUP BY 1)
SELECT b.customer_number, CAST(coalesce(o.ordered, 0) AS DECIMAL(38,2)) AS ordered,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(coalesce(o.ordered, 0) - coalesce(p.paid, 0) AS DECIMAL(38,2)) AS balance
FROM (SELECT DISTINCT customer_number FROM customers) b
LEFT JOIN o USING (customer_number) LEFT JOIN p USING (customer_number)
"""

CREDIT_LIMIT_BREACHES_SQL = f"""
WITH bal AS ({CUSTOMER_BALANCE_SQL}),
l AS (SELECT customer_number, max(credit_limit) AS credit_limit FROM customers GROUP BY 1)
SELECT customer_number, credit_limit, balance, CAST(balance - credit_limit AS DECIMAL(38,2)) AS excess
FROM bal JOIN l USING (customer_number) WHERE balance > credit_limit
"""

PAYMENTS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) FILTER (WHERE amount < 0) AS refunds,
       count(DISTINCT customer_number) AS customers
FROM payments GROUP BY 1
"""

CUSTOMER_RFM_SQL = f"""
WITH c AS {_CUR}, a AS (SELECT max(order_date) + 1 AS as_of FROM c)
SELECT c.customer_number, max(c.order_date) AS last_order,
       CAST((SELECT as_of FROM a) - max(c.order_date) AS INTEGER) AS recency_days,
       count(DISTINCT c.order_number) AS frequency,
       CAST(coalesce(sum(v.value), 0) AS DECIMAL(38,2)) AS monetary
FROM c LEFT JOIN {_OV} v USING (order_number) GROUP BY c.customer_number
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_number, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM {_CUR}),
f AS (SELECT customer_number, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
x AS (SELECT f.cohort, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_after,
             count(*) AS active
      FROM a JOIN f USING (customer_number) GROUP BY 1, 2)
SELECT x.cohort, months_after, active, cohort_size, active / cohort_size AS share
FROM x JOIN s USING (cohort)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_number, min(customer_name) AS customer_name, min(rtrim(country, ' ')) AS country
FROM customers
WHERE customer_number NOT IN (SELECT customer_number FROM order_headers WHERE customer_number IS NOT NULL)
GROUP BY 1
"""

NEVER_ORDERED_PRODUCTS_SQL = """
SELECT product_code, product_name, product_line, quantity_in_stock FROM products p
WHERE NOT EXISTS (SELECT 1 FROM orderdetails d
                  WHERE lower(rtrim(d.product_code, ' ')) = lower(rtrim(p.product_code, ' ')))
"""

ORDER_TOTALS_SQL = f"""
SELECT c.order_number, c.order_date, c.status, coalesce(v.lines, 0) AS lines,
       CAST(coalesce(v.units, 0) AS BIGINT) AS units,
       CAST(coalesce(v.value, 0) AS DECIMAL(38,2)) AS total
FROM {_CUR} c LEFT JOIN {_OV} v USING (order_number)
"""

LATE_ROWS_REPORT_SQL = """
SELECT CAST(date_trunc('month', CAST(extracted_at AS DATE)) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(extracted_at AS DATE) - order_date > 30) AS late_30,
       CAST(max(CAST(extracted_at AS DATE) - order_date) AS INTEGER) AS max_lag
FROM order_headers GROUP BY 1
"""

SHIPPING_PERFORMANCE_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS shipped,
       avg(shipped_date - order_date) AS avg_days,
       CAST(max(shipped_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE shipped_date > required_date) AS late,
       count(*) FILTER (WHERE shipped_date > required_date) / count(*) AS late_share
FROM {_CUR} WHERE shipped_date IS NOT NULL GROUP BY 1
"""

OPEN_ORDERS_OVERDUE_SQL = f"""
SELECT order_number, customer_number, status, required_date,
       CAST(DATE '2024-12-31' - required_date AS INTEGER) AS days_overdue
FROM {_CUR}
WHERE lower(rtrim(status, ' ')) <> 'cancelled' AND shipped_date IS NULL
  AND required_date < DATE '2024-12-31'
"""

ORDERS_BY_STATUS_SQL = f"""
SELECT min(rtrim(c.status, ' ')) AS status, count(DISTINCT c.order_number) AS orders,
       count(DISTINCT c.order_number) FILTER (WHERE c.shipped_date IS NULL) AS unshipped,
       CAST(sum(v.value) AS DECIMAL(38,2)) AS revenue
FROM {_CUR} c LEFT JOIN {_OV} v USING (order_number)
GROUP BY lower(rtrim(c.status, ' '))
"""

INVENTORY_COVER_SQL = f"""
WITH u AS (SELECT lower(rtrim(product_code, ' ')) AS k, sum(quantity_ordered) AS units
           FROM orderdetails GROUP BY 1),
m AS (SELECT datediff('month', date_trunc('month', min(order_date)),
                      date_trunc('month', max(order_date))) + 1 AS months FROM {_CUR})
SELECT p.product_code, p.quantity_in_stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units,
       coalesce(u.units, 0) / (SELECT CAST(months AS DOUBLE) FROM m) AS monthly_units,
       CASE WHEN coalesce(u.units, 0) = 0 THEN NULL
            ELSE p.quantity_in_stock / (coalesce(u.units, 0) / (SELECT CAST(months AS DOUBLE) FROM m))
       END AS cover_months
FROM products p LEFT JOIN u ON lower(rtrim(p.product_code, ' ')) = u.k
"""

PRODUCT_MARGIN_BY_LINE_SQL = """
WITH p AS (SELECT lower(rtrim(product_code, ' ')) AS k,
                  arg_min(product_line, product_code) AS product_line,
                  arg_min(buy_price, product_code) AS buy_price
           FROM products GROUP BY 1),
s AS (SELECT min(rtrim(p.product_line, ' ')) AS product_line,
             CAST(sum(CAST(d.quantity_ordered * d.price_each AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(CAST(d.quantity_ordered * p.buy_price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS cost
      FROM orderdetails d JOIN p ON lower(rtrim(d.product_code, ' ')) = p.k
      WHERE d.quantity_ordered IS NOT NULL AND d.price_each IS NOT NULL
      GROUP BY lower(rtrim(p.product_line, ' ')))
SELECT product_line, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS margin,
       CASE WHEN revenue = 0 THEN NULL
            ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_share
FROM s
"""
