"""From raw dump files to the analyst's answer: load, check, publish the sales lines and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from relsnap.functions.text import match_key, rtrim_spaces
from relsnap.plans.load import load_files, read_loaded
from relsnap.plans.sales import REVENUE, line_amount
from relsnap.session import scratch_dir
from relsnap.sources.files import publish, register
from relsnap.sources.tables import read_table


def _smallest(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with its smallest value that isn't null; text counts without trailing spaces."""
    text = dict(rows.dtypes)[value] == "string"
    named = match_key(key) if dict(rows.dtypes)[key] == "string" else F.col(key)
    return rows.groupBy(named.alias(f"_{key}")).agg(F.min(rtrim_spaces(value) if text else F.col(value)).alias(value))


def sales_lines(orderdetails: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """order_number, product_line, country and amount of every loaded order line; what isn't known is NULL."""
    placed = _smallest(orders, "order_number", "customer_number").join(
        _smallest(customers, "customer_number", "country"), F.col("customer_number") == F.col("_customer_number"), "left")
    lines = orderdetails.select("order_number", match_key("product_code").alias("_code"), line_amount().alias("amount"))
    return lines.join(placed, F.col("order_number") == F.col("_order_number"), "left").join(
        _smallest(products, "product_code", "product_line"), F.col("_code") == F.col("_product_code"), "left").select(
        "order_number", "product_line", "country", "amount")


def sales_by_line_and_country(lines: DataFrame) -> DataFrame:
    """Lines, orders and revenue per product line and country, each shown in its smallest spelling within the group.

    Lines are first counted per order, so orders need no distinct count, and spellings are gathered apart from the sums.
    """
    keyed = lines.select(match_key("product_line").alias("_p"), match_key("country").alias("_c"), "*")
    per_order = keyed.groupBy("_p", "_c", "order_number").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_revenue"))
    sums = per_order.groupBy("_p", "_c").agg(
        F.sum("_n").alias("lines"), F.count("order_number").alias("orders"), F.sum("_revenue").cast(REVENUE).alias("revenue"))
    names = keyed.groupBy(F.col("_p").alias("_q"), F.col("_c").alias("_d"), "product_line", "country").count().groupBy("_q", "_d").agg(
        F.min("product_line").alias("product_line"), F.min("country").alias("country"))
    return sums.join(names, F.col("_p").eqNullSafe(F.col("_q")) & F.col("_c").eqNullSafe(F.col("_d"))).select(
        "product_line", "country", "lines", "orders", "revenue")


def report_from_dump(spark: SparkSession, dump_lines: DataFrame, out: str) -> DataFrame:
    """Load dump files into ``out``, publish their sales lines there for SQL as ``dump_sales_lines``, and report on them. A rerun replaces all."""
    load_files(spark, dump_lines, out, replace_all=True)
    loaded = (read_loaded(spark, out, name) for name in ("orderdetails", "orders", "customers", "products"))
    publish(sales_lines(*loaded), f"{out}/sales_lines")
    return sales_by_line_and_country(register(spark, f"{out}/sales_lines", "dump_sales_lines"))


def dump_to_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_from_dump(spark, read_table(spark, folder, "dump_lines"), scratch_dir(spark, "dump-report"))
