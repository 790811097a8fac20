"""Customer records over time, and the star schema that reads past sales with them.

A sale belongs to the customer as it was when the order was placed: its country then, and the sales
representative it had then. The extracts keep every record read from the source, so the states can be told
apart and each order line can refer to the right one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from relsnap.functions.text import match_key
from relsnap.operators.current import current_orders
from relsnap.operators.periods import fold_states, state_on, timelines
from relsnap.plans.sales import line_amount
from relsnap.session import scratch_dir
from relsnap.sources.files import publish
from relsnap.sources.tables import read_table


def customer_history(customer_extracts: DataFrame) -> DataFrame:
    """Every state of each customer's record, with the time span it was valid."""
    return fold_states(customer_extracts, "customer_number", "extracted_at")


def customer_current_records(customer_extracts: DataFrame) -> DataFrame:
    """The record of each customer that was read last, and how many different ones there were.

    Equal contents are first reduced to the last time they were read, so repeats never reach the second step.
    """
    content = [c for c in customer_extracts.columns if c != "extracted_at"]
    different = customer_extracts.groupBy(*content).agg(F.max("extracted_at").alias("extracted_at"))
    rest = [c for c in customer_extracts.columns if c != "customer_number"]
    last = different.groupBy("customer_number").agg(
        F.max_by(F.struct(*rest), "extracted_at").alias("r"), F.count(F.lit(1)).alias("versions"))
    return last.select("customer_number", "r.*", "versions")


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product, keyed by its code without case or trailing spaces. Of several spellings the smallest code stays."""
    record = F.struct("product_code", *(c for c in products.columns if c != "product_code"))
    return products.groupBy(match_key("product_code").alias("product_key")).agg(F.min(record).alias("r")).select("product_key", "r.*")


def order_line_facts(orderdetails: DataFrame, order_headers: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line, repeats kept, referring to a row of the customer and of the product dimension.

    ``customers`` is ``customer_history`` and ``products`` is ``product_dimension``. Orders find their
    customer's state before the lines are joined, so the lines move once for the orders and once for the products at most.
    """
    states = timelines(customers, "customer_number", "country", "sales_rep_employee_number")
    orders = current_orders(order_headers, "order_date", "customer_number").join(states, "customer_number", "left").select(
        "order_number", "order_date", "customer_number", state_on(F.col("timeline"), F.col("order_date")).alias("state"))
    lines = orderdetails.select(
        "order_number", "order_line_number", "product_code", line_amount().alias("amount"), match_key("product_code").alias("product_key"))
    return lines.join(orders, "order_number", "left").join(products.select("product_key", "product_line"), "product_key", "left").select(
        "order_number", "order_line_number", "product_code", "amount", "order_date", "customer_number",
        F.col("state.valid_from").alias("customer_valid_from"), "state.country", "state.sales_rep_employee_number", "product_line")


def require_unique(dimension: DataFrame, *key: str) -> None:
    """Fail if several rows of a dimension share a key, as each would then double the facts that refer to it."""
    repeated = dimension.groupBy(*key).count().where("count > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"several rows for {', '.join(key)}: {[tuple(r)[:-1] for r in repeated]}")


def build_star_schema(spark: SparkSession, orderdetails: DataFrame, order_headers: DataFrame, customer_extracts: DataFrame,
                      products: DataFrame, out: str) -> DataFrame:
    """Write the dimensions ``customers`` and ``products`` and then the facts ``order_lines`` under ``out``; returns the facts.

    A rerun replaces all three tables.
    """
    publish(customer_history(customer_extracts), f"{out}/customers")
    publish(product_dimension(products), f"{out}/products")
    customers, products = (spark.read.parquet(f"{out}/{name}") for name in ("customers", "products"))
    require_unique(customers, "customer_number", "valid_from")
    require_unique(products, "product_key")
    publish(order_line_facts(orderdetails, order_headers, customers, products), f"{out}/order_lines")
    return spark.read.parquet(f"{out}/order_lines")


def customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(read_table(spark, folder, "customer_extracts"))


def customer_current_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_current_records(read_table(spark, folder, "customer_extracts"))


def star_schema_build_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("orderdetails", "order_headers", "customer_extracts", "products"))
    return build_star_schema(spark, *tables, scratch_dir(spark, "star-schema"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_CUSTOMER_COLUMNS = ("customer_name, contact_last_name, contact_first_name, phone, address_line1, address_line2, city, state, "
                     "postal_code, country, sales_rep_employee_number, credit_limit")

CUSTOMER_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM customer_extracts),
c AS (SELECT *, row({_CUSTOMER_COLUMNS}) IS NOT DISTINCT FROM lag(row({_CUSTOMER_COLUMNS})) OVER w
             AND row_number() OVER w > 1 AS same
      FROM r WINDOW w AS (PARTITION BY customer_number ORDER BY extracted_at))
SELECT customer_number, {_CUSTOMER_COLUMNS}, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_number ORDER BY extracted_at) AS valid_to
FROM c WHERE NOT same
"""

CUSTOMER_CURRENT_RECORDS_SQL = f"""
WITH last AS (SELECT DISTINCT * FROM customer_extracts
              QUALIFY rank() OVER (PARTITION BY customer_number ORDER BY extracted_at DESC) = 1),
n AS (SELECT customer_number, count(*) AS versions
      FROM (SELECT DISTINCT customer_number, {_CUSTOMER_COLUMNS} FROM customer_extracts) GROUP BY 1)
SELECT last.customer_number, {_CUSTOMER_COLUMNS}, extracted_at, versions FROM last JOIN n USING (customer_number)
"""

STAR_SCHEMA_BUILD_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL}),
o AS (SELECT DISTINCT order_number, order_date, customer_number FROM order_headers
      QUALIFY rank() OVER (PARTITION BY order_number ORDER BY extracted_at DESC) = 1),
-- The latest state begun by the order date comes first, else the earliest of the later ones.
s AS (SELECT o.*, h.valid_from, h.country, h.sales_rep_employee_number
      FROM o LEFT JOIN history h USING (customer_number)
      QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY CAST(h.valid_from AS DATE) <= order_date DESC,
          CASE WHEN CAST(h.valid_from AS DATE) <= order_date THEN h.valid_from END DESC, h.valid_from) = 1),
p AS (SELECT lower(rtrim(product_code, ' ')) AS k, product_line FROM products
      QUALIFY row_number() OVER (PARTITION BY lower(rtrim(product_code, ' ')) ORDER BY product_code) = 1)
SELECT d.order_number, d.order_line_number, d.product_code, CAST(d.quantity_ordered * d.price_each AS DECIMAL(38,2)) AS amount,
       s.order_date, s.customer_number, s.valid_from AS customer_valid_from, s.country, s.sales_rep_employee_number, p.product_line
FROM orderdetails d LEFT JOIN s ON d.order_number = s.order_number LEFT JOIN p ON lower(rtrim(d.product_code, ' ')) = p.k
"""
