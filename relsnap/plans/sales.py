"""The order-line sales model and the reports built on it.

``build_sales_fact`` reshapes the normalised extracts into one row per order
line carrying its order, customer, country, product and product line.  Every
join is a many-to-one left join, so the model keeps exactly the source's
lines and revenue; anything unmatched gets NULL attributes.

Plan shape: orders are first reduced to their current version and enriched
with customer attributes (orders and customers are shuffled on
customer_number).  The order lines take their product first and their order
last.  Products are a small catalogue; they are broadcast when their size is
under the broadcast threshold.  Otherwise the lines are shuffled to them, still
without the wide attributes of their orders, and pass by without being sorted.
Either way the lines of an order end up side by side, which keeps the stored
model and later shuffles small.
A product or customer that holds a large share of the lines is split by the
adaptive skew-join handling instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relsnap.functions.text import label_of, match_key, rtrim_spaces
from relsnap.operators.current import current_orders
from relsnap.operators.labels import attach_labels, group_labels
from relsnap.session import cut_lineage
from relsnap.sources.tables import read_table

REVENUE = "decimal(38,2)"

#: Larger catalogues are joined through hash tables of their parts, so that the lines of a product that sells very often needn't be sorted.
SMALL_CATALOGUE = 100_000

FACT_COLUMNS = [
    "order_number", "order_line_number", "product_code", "quantity_ordered", "price_each",
    "amount", "order_date", "order_year", "status", "customer_number", "customer_name",
    "country", "product_name", "product_line",
]


def line_amount(quantity="quantity_ordered", price="price_each"):
    """quantity x unit price as an exact decimal; NULL if either is NULL."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(price)).cast(REVENUE)


def customer_attributes(customers: DataFrame) -> DataFrame:
    """One row per customer_number: smallest non-null name, smallest rtrimmed country."""
    return customers.groupBy("customer_number").agg(
        F.min("customer_name").alias("customer_name"),
        label_of("country").alias("country"),
        F.lit(True).alias("_customer_found"),
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """One row per product match key (code without case or trailing spaces).

    Should two catalogue rows share a key, the one with the smallest code is
    used, so a line is never doubled.
    """
    return (
        products.groupBy(match_key("product_code").alias("_pkey"))
        .agg(F.min(F.struct("product_code", "product_name", "product_line")).alias("_p"))
        .select("_pkey", F.col("_p.product_name").alias("product_name"),
                F.col("_p.product_line").alias("product_line"), F.lit(True).alias("_product_found"))
    )


def build_sales_fact(orderdetails: DataFrame, order_headers: DataFrame, customers: DataFrame,
                     products: DataFrame, keep_flags: bool = False) -> DataFrame:
    """One row per order line, repeats kept, with its order, customer and product.

    With ``keep_flags`` the result also carries ``_order_found``,
    ``_customer_found`` and ``_product_found`` for reconciliation.
    """
    orders = (
        current_orders(order_headers, "order_date", "status", "customer_number")
        .drop("extracted_at")
        .join(customer_attributes(customers), "customer_number", "left")
        .withColumn("_order_found", F.lit(True))
    )
    lines = orderdetails.select("order_number", "order_line_number", "product_code", "quantity_ordered", "price_each")
    catalogue = product_attributes(products)
    if products.count() > SMALL_CATALOGUE:
        catalogue = catalogue.hint("shuffle_hash")
    fact = (
        lines.join(catalogue, match_key(lines["product_code"]) == catalogue["_pkey"], "left")
        .join(orders, "order_number", "left")
        .withColumn("amount", line_amount())
        .withColumn("order_year", F.year("order_date"))
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c)
             for c in ("_order_found", "_customer_found", "_product_found")] if keep_flags else []
    return fact.select(*FACT_COLUMNS, *flags)


def sales_fact_from(spark: SparkSession, folder: str, keep_flags: bool = False) -> DataFrame:
    return build_sales_fact(
        read_table(spark, folder, "orderdetails"),
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "customers"),
        read_table(spark, folder, "products"),
        keep_flags=keep_flags,
    )


def line_labels(fact: DataFrame) -> DataFrame:
    """Product line key -> label, over the whole model."""
    return group_labels(fact, "product_line", "line_key")


def country_labels(fact: DataFrame) -> DataFrame:
    """Country key -> label, over the whole model."""
    return group_labels(fact, "country", "country_key")


# ---------------------------------------------------------------------------
# Reports over the model


def sales_by_product_line(fact: DataFrame) -> DataFrame:
    """Revenue, units and orders per product line, ranked by revenue.

    Aggregation is partial on every partition before the shuffle, with the
    labels taken separately so the big aggregate stays hash-based; the
    ranking window runs over one row per product line only.
    """
    numbers = fact.groupBy(match_key("product_line").alias("line_key")).agg(
        F.sum("amount").cast(REVENUE).alias("revenue"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.countDistinct("order_number").alias("order_count"),
    )
    per_line = attach_labels(numbers, line_labels(fact), "line_key")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
    return per_line.select("product_line", "revenue", "units", "order_count",
                           rank.cast("int").alias("revenue_rank"))


def sales_by_country(fact: DataFrame) -> DataFrame:
    """Revenue, orders, customers and revenue share per customer country.

    In the model every order has one current version and so one customer,
    and every customer one country spelling, so the distinct counts come
    from staged grouping: lines to orders, orders to customers, customers to
    spellings, spellings to countries.  Each stage is a partial-then-final
    hash aggregate over fewer rows than the one before, instead of two
    distinct counts that would expand every line once per distinct column;
    the label is the smallest spelling, taken in the last, tiny stage.
    """
    keys = [match_key("country").alias("country_key"), rtrim_spaces("country").alias("_spelling")]
    per_order = fact.groupBy(*keys, "order_number").agg(
        F.max("customer_number").alias("customer_number"),
        F.sum("amount").alias("_rev"),
    )
    per_customer = per_order.groupBy("country_key", "_spelling", "customer_number").agg(
        F.sum("_rev").alias("_rev"),
        F.count(F.lit(1)).alias("_orders"),
    )
    per_spelling = per_customer.groupBy("country_key", "_spelling").agg(
        F.sum("_rev").alias("_rev"),
        F.sum("_orders").alias("_orders"),
        F.count("customer_number").alias("_customers"),
    )
    per_country = per_spelling.groupBy("country_key").agg(
        F.min("_spelling").alias("country"),
        F.sum("_rev").cast(REVENUE).alias("revenue"),
        F.sum("_orders").cast("bigint").alias("order_count"),
        F.sum("_customers").cast("bigint").alias("customer_count"),
    )
    total = F.sum("revenue").over(Window.partitionBy()).cast(REVENUE).cast("double")
    share = F.round(F.col("revenue").cast("double") / total, 6)
    return per_country.select("country", "revenue", "order_count", "customer_count",
                              share.alias("revenue_share"))


def sales_fact_reconcile(orderdetails: DataFrame, fact: DataFrame) -> DataFrame:
    """One row proving the model lost or doubled no line.

    Source and model are tagged, unioned and reduced by a single ungrouped
    aggregation, so both sides are scanned once and nothing is joined.
    """
    src = orderdetails.select(
        F.lit(True).alias("_src"), line_amount().alias("_amount"), F.lit(False).alias("_orphan"))
    mdl = fact.select(
        F.lit(False).alias("_src"), F.col("amount").alias("_amount"),
        (~(F.col("_order_found") & F.col("_customer_found") & F.col("_product_found"))).alias("_orphan"))
    both = src.unionByName(mdl)
    out = both.agg(
        F.count_if(F.col("_src")).alias("source_rows"),
        F.count_if(~F.col("_src")).alias("fact_rows"),
        F.sum(F.when(F.col("_src"), F.col("_amount"))).cast(REVENUE).alias("source_revenue"),
        F.sum(F.when(~F.col("_src"), F.col("_amount"))).cast(REVENUE).alias("fact_revenue"),
        F.count_if(F.col("_orphan")).alias("orphan_lines"),
    )
    ok = (F.col("source_rows") == F.col("fact_rows")) & F.col("source_revenue").eqNullSafe(
        F.col("fact_revenue"))
    return out.withColumn("ok", ok)


def revenue_rollup_line_country(fact: DataFrame) -> DataFrame:
    """Revenue by (product line, country) with per-line subtotals and a grand total.

    One hash-aggregate pass over the model sums revenue and lines per
    (line key, line spelling, country key, country spelling); everything
    else runs on that small result: the labels (smallest spelling per key over
    the whole model) and the grouping sets for cells, per-line subtotals and
    the total.  The labels come from windows, as a minimum grouped by key alone
    would be merged with the first pass and sort all lines.
    """
    cells = fact.groupBy(
        match_key("product_line").alias("line_key"), rtrim_spaces("product_line").alias("_ls"),
        match_key("country").alias("country_key"), rtrim_spaces("country").alias("_cs"),
    ).agg(F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    named = cells.withColumns({
        "product_line": F.min("_ls").over(Window.partitionBy("line_key")),
        "country": F.min("_cs").over(Window.partitionBy("country_key")),
    })
    agg = named.groupingSets([["product_line", "country"], ["product_line"], []], "product_line", "country").agg(
        F.grouping_id().alias("_g"),
        F.sum("_rev").cast(REVENUE).alias("revenue"),
        F.sum("_n").cast("bigint").alias("lines"),
    )
    level = (F.when(F.col("_g") == 0, "line_country").when(F.col("_g") == 1, "line")
             .otherwise("total"))
    return agg.select(level.alias("level"), "product_line", "country", "revenue", "lines")


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and lines per month of order date, with year-to-date revenue."""
    known = fact.where(F.col("order_date").isNotNull())
    monthly = known.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("amount").cast(REVENUE).alias("revenue"),
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    ytd = F.sum("revenue").over(
        Window.partitionBy(F.year("month")).orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_revenue", ytd.cast(REVENUE))


def top_customers(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest revenue, ties at the boundary included.

    In the model a customer's name and country are fixed per customer
    number, so they are grouping keys rather than string minima, and the
    distinct order count comes from grouping lines to orders first: both
    steps stay hash aggregates.  The per-customer totals are checkpointed to
    the shared checkpoint folder; the k-th revenue is then found by a
    distributed top-k (per-partition top-k, then a merge) in one small
    action and used as a filter; only the survivors are ranked.
    """
    who = ["customer_number", "customer_name", "country"]
    per_order = fact.where(F.col("_customer_found")).groupBy(*who, "order_number").agg(
        F.sum("amount").alias("_rev"))
    # One row per customer, far smaller than the lines: materialised once so
    # the threshold and the result do not each rebuild the model.
    per_customer = cut_lineage(per_order.groupBy(*who).agg(
        F.sum("_rev").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    ))
    top = per_customer.orderBy(F.desc_nulls_last("revenue")).limit(k)
    threshold, non_null_in_top = top.agg(F.min("revenue"), F.count("revenue")).first()
    chosen = per_customer.where(
        (F.col("revenue") >= F.lit(threshold))
        | (F.col("revenue").isNull() & F.lit(non_null_in_top < k)))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
    return chosen.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "customer_number", "customer_name", "country", "revenue", "orders", "rank")


def top_products_by_line(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue within each product line, ties included."""
    known = fact.where(F.col("_product_found"))
    # A product's name and line are fixed per product code in the model, so they are
    # grouping keys and the aggregate stays hash-based. Labels and ranks come from its small result.
    per_product = known.groupBy(match_key("product_line").alias("line_key"), rtrim_spaces("product_line").alias("_spelling"),
                                "product_code", "product_name").agg(
        F.sum("amount").cast(REVENUE).alias("revenue"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
    )
    line = Window.partitionBy("line_key")
    rank = F.rank().over(line.orderBy(F.desc_nulls_last("revenue")))
    ranked = per_product.withColumns({"rank": rank.cast("int"), "product_line": F.min("_spelling").over(line)})
    return ranked.where((F.col("rank") <= k)).select(
        "product_line", "product_code", "product_name", "revenue", "units", "rank")


def yoy_line_growth(fact: DataFrame) -> DataFrame:
    """Revenue per product line and year, against the same line's previous year.

    One pass over the model sums up each spelling and year; all else works on that small result.
    """
    cells = fact.groupBy(match_key("product_line").alias("line_key"), rtrim_spaces("product_line").alias("_spelling"), "order_year", "_order_found").agg(
        F.sum("amount").alias("_revenue"))
    named = cells.withColumn("product_line", F.min("_spelling").over(Window.partitionBy("line_key")))
    per_year = named.where(F.col("_order_found")).groupBy("line_key", "product_line", "order_year").agg(F.sum("_revenue").cast(REVENUE).alias("revenue"))
    prev = F.sum("revenue").over(
        Window.partitionBy("line_key").orderBy("order_year").rangeBetween(-1, -1))
    with_prev = per_year.withColumn("prev_revenue", prev.cast(REVENUE))
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), None).otherwise(
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return with_prev.select(
        "product_line", F.col("order_year").cast("int").alias("order_year"), "revenue",
        "prev_revenue", growth.alias("growth"))


# ---------------------------------------------------------------------------
# Jobs: (spark, folder) -> DataFrame


def sales_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_fact_from(spark, folder)


def sales_by_product_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_product_line(sales_fact_from(spark, folder))


def sales_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_country(sales_fact_from(spark, folder))


def sales_fact_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_fact_reconcile(read_table(spark, folder, "orderdetails"),
                                sales_fact_from(spark, folder, keep_flags=True))


def revenue_rollup_line_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_rollup_line_country(sales_fact_from(spark, folder))


def monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue(sales_fact_from(spark, folder))


def top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(sales_fact_from(spark, folder, keep_flags=True))


def top_products_by_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_line(sales_fact_from(spark, folder, keep_flags=True))


def yoy_line_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return yoy_line_growth(sales_fact_from(spark, folder, keep_flags=True))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states what the matching report returns, independently of
# the Spark plan above.

SALES_FACT_SQL = """
WITH cur AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY extracted_at DESC) = 1
), cust AS (
    SELECT customer_number, min(customer_name) AS customer_name,
           min(rtrim(country, ' ')) AS country
    FROM customers GROUP BY customer_number
), prod AS (
    SELECT lower(rtrim(product_code, ' ')) AS pkey,
           arg_min(product_name, product_code) AS product_name,
           arg_min(product_line, product_code) AS product_line
    FROM products GROUP BY 1
)
SELECT d.order_number, d.order_line_number, d.product_code, d.quantity_ordered, d.price_each,
       CAST(d.quantity_ordered * d.price_each AS DECIMAL(38,2)) AS amount,
       o.order_date, CAST(year(o.order_date) AS INTEGER) AS order_year, o.status,
       o.customer_number, c.customer_name, c.country, p.product_name, p.product_line,
       o.order_number IS NOT NULL AS order_found,
       c.customer_number IS NOT NULL AS customer_found,
       p.pkey IS NOT NULL AS product_found
FROM orderdetails d
LEFT JOIN cur o ON d.order_number = o.order_number
LEFT JOIN cust c ON o.customer_number = c.customer_number
LEFT JOIN prod p ON lower(rtrim(d.product_code, ' ')) = p.pkey
"""

_FACT_COLS = ", ".join(FACT_COLUMNS)

SALES_FACT_COLUMNS_SQL = f"SELECT {_FACT_COLS} FROM ({SALES_FACT_SQL})"

SALES_BY_PRODUCT_LINE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
g AS (
    SELECT min(rtrim(product_line, ' ')) AS product_line,
           CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(quantity_ordered) AS BIGINT) AS units,
           count(DISTINCT order_number) AS order_count
    FROM fact GROUP BY lower(rtrim(product_line, ' '))
)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g
"""

SALES_BY_COUNTRY_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
g AS (
    SELECT min(rtrim(country, ' ')) AS country,
           CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_number) AS customer_count
    FROM fact GROUP BY lower(rtrim(country, ' '))
)
SELECT *, round(CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE), 6) AS revenue_share
FROM g
"""

SALES_FACT_RECONCILE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
s AS (SELECT count(*) AS source_rows,
             CAST(sum(CAST(quantity_ordered * price_each AS DECIMAL(38,2))) AS DECIMAL(38,2))
                 AS source_revenue
      FROM orderdetails),
f AS (SELECT count(*) AS fact_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS fact_revenue,
             count(*) FILTER (WHERE NOT (order_found AND customer_found AND product_found))
                 AS orphan_lines
      FROM fact)
SELECT source_rows, fact_rows, source_revenue, fact_revenue, orphan_lines,
       source_rows = fact_rows AND source_revenue IS NOT DISTINCT FROM fact_revenue AS ok
FROM s, f
"""

REVENUE_ROLLUP_LINE_COUNTRY_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
k AS (SELECT lower(rtrim(product_line, ' ')) AS lk, lower(rtrim(country, ' ')) AS ck,
             product_line, country, amount FROM fact),
ll AS (SELECT lk, min(rtrim(product_line, ' ')) AS label FROM k GROUP BY lk),
cl AS (SELECT ck, min(rtrim(country, ' ')) AS label FROM k GROUP BY ck),
cells AS (SELECT lk, ck, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
          FROM k GROUP BY lk, ck)
SELECT 'line_country' AS level, ll.label AS product_line, cl.label AS country, revenue, lines
FROM cells
LEFT JOIN ll ON cells.lk IS NOT DISTINCT FROM ll.lk
LEFT JOIN cl ON cells.ck IS NOT DISTINCT FROM cl.ck
UNION ALL
SELECT 'line', ll.label, NULL, revenue, lines
FROM (SELECT lk, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
      FROM k GROUP BY lk) t
LEFT JOIN ll ON t.lk IS NOT DISTINCT FROM ll.lk
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(amount) AS DECIMAL(38,2)), count(*) FROM k
"""

MONTHLY_REVENUE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT order_number) AS orders, count(*) AS lines
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1)
SELECT *, CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS DECIMAL(38,2)) AS ytd_revenue
FROM m
"""

TOP_CUSTOMERS_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
c AS (SELECT customer_number, min(customer_name) AS customer_name, min(country) AS country,
             CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT order_number) AS orders
      FROM fact WHERE customer_found GROUP BY customer_number),
r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""

TOP_PRODUCTS_BY_LINE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
ll AS (SELECT lower(rtrim(product_line, ' ')) AS lk, min(rtrim(product_line, ' ')) AS label
       FROM fact GROUP BY 1),
p AS (SELECT lower(rtrim(product_line, ' ')) AS lk, product_code, min(product_name) AS product_name,
             CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(quantity_ordered) AS BIGINT) AS units
      FROM fact WHERE product_found GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY lk ORDER BY revenue DESC NULLS LAST) AS INTEGER)
                AS rank FROM p)
SELECT ll.label AS product_line, product_code, product_name, revenue, units, rank
FROM r LEFT JOIN ll ON r.lk IS NOT DISTINCT FROM ll.lk WHERE rank <= 5
"""

YOY_LINE_GROWTH_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
ll AS (SELECT lower(rtrim(product_line, ' ')) AS lk, min(rtrim(product_line, ' ')) AS label
       FROM fact GROUP BY 1),
y AS (SELECT lower(rtrim(product_line, ' ')) AS lk, order_year,
             CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
      FROM fact WHERE order_found GROUP BY 1, 2)
SELECT ll.label AS product_line, y.order_year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM y
LEFT JOIN y p ON y.lk IS NOT DISTINCT FROM p.lk AND p.order_year = y.order_year - 1
LEFT JOIN ll ON y.lk IS NOT DISTINCT FROM ll.lk
"""
