"""Basket, sketch, quantile, segmentation and forecast reports.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind percentile_approx), so
every partition builds a small sketch and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relsnap.functions.text import match_key, rtrim_spaces
from relsnap.plans.customers import customer_rfm, order_totals
from relsnap.plans.sales import REVENUE, customer_attributes, sales_fact_from
from relsnap.session import cut_lineage
from relsnap.sources.tables import read_table


def basket_pairs(orderdetails: DataFrame, min_orders: int = 50) -> DataFrame:
    """Product pairs bought on the same order at least ``min_orders`` times.

    Pairs are formed per order with a self-join on order_number; adaptive
    execution splits any order whose basket is unusually large.
    """
    baskets = orderdetails.where(F.col("product_code").isNotNull()).select(
        "order_number", "product_code").distinct()
    per_product = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders_a"))
    a = baskets.select("order_number", F.col("product_code").alias("product_a"))
    b = baskets.select("order_number", F.col("product_code").alias("product_b"))
    pairs = (a.join(b, "order_number").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
             .where(F.col("orders_both") >= min_orders))
    counts = per_product.select(F.col("product_code").alias("product_a"), "orders_a")
    return pairs.join(counts, "product_a").select(
        "product_a", "product_b", "orders_both", "orders_a",
        (F.col("orders_both") / F.col("orders_a")).alias("confidence"))


def approx_distinct_customers_by_country(order_headers: DataFrame, customers: DataFrame,
                                         rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per country (HyperLogLog++).

    Every customer has one country spelling, so the customers under the
    spellings of one country key are disjoint sets: their estimates are
    computed per (key, spelling) in one pass and added up per key, which also
    yields the label (smallest spelling) without a second pass over orders.
    """
    country = customer_attributes(customers).select("customer_number", "country")
    orders = order_headers.select("customer_number").join(country, "customer_number", "left")
    per_spelling = orders.groupBy(match_key("country").alias("_k"),
                                  rtrim_spaces("country").alias("_s")).agg(
        F.least(F.approx_count_distinct("customer_number", rsd),
                F.count(F.lit(1))).alias("_est"))
    per_group = per_spelling.groupBy("_k").agg(
        F.min("_s").alias("country"), F.sum("_est").cast("bigint").alias("customers_approx"))
    return per_group.select("country", "customers_approx")


def approx_top_products(orderdetails: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes on more than ``share`` of all order lines, with their line counts.

    One pass: a grouped count with map-side partial aggregation, so only one
    partial count per code and partition crosses the shuffle; the cut-off is
    a scalar subquery over the same counts.
    """
    per_code = orderdetails.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines_approx"))
    total = per_code.select(F.sum("lines_approx")).scalar()
    return per_code.where(F.col("lines_approx") > total * F.lit(share))


def order_value_quantiles(order_headers: DataFrame, orderdetails: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order value per year."""
    totals = order_totals(order_headers, orderdetails)
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.99], accuracy)
    per_year = totals.groupBy(F.year("order_date").alias("order_year")).agg(q.alias("_q"))
    return per_year.select(
        F.col("order_year").cast("int").alias("order_year"),
        *[F.col("_q")[i].cast(REVENUE).alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


# Segment rules over quintile scores (5 = best): recent, frequent, big spenders first.
SEGMENTS = [
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "f >= 4"),
    ("big_spenders", "m >= 4"),
    ("new", "r >= 4 AND f <= 2"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("hibernating", "r <= 2"),
    ("regular", "true"),
]


def customer_segments(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Recency, frequency and spend scored 1-5 by approximate quintiles, then named.

    Quintile boundaries come from one percentile_approx aggregation over
    all customers and are applied as a scalar; no customer list is ranked
    in a single task.
    """
    rfm = customer_rfm(order_headers, orderdetails)
    cuts = rfm.agg(
        F.percentile_approx("recency_days", [0.2, 0.4, 0.6, 0.8], 10000).alias("rq"),
        F.percentile_approx("frequency", [0.2, 0.4, 0.6, 0.8], 10000).alias("fq"),
        F.percentile_approx(F.col("monetary").cast("double"), [0.2, 0.4, 0.6, 0.8], 10000).alias("mq"),
    )
    rq, fq, mq = (cuts.select(F.col(c)).scalar() for c in ("rq", "fq", "mq"))

    def score(c, q, higher_is_better=True):
        above = sum(F.when(F.col(c) > q[i], 1).otherwise(0) for i in range(4))
        return (above + 1) if higher_is_better else (5 - above)

    scored = rfm.select(
        "customer_number", "recency_days", "frequency", "monetary",
        score("recency_days", rq, higher_is_better=False).cast("int").alias("r"),
        score("frequency", fq).cast("int").alias("f"),
        score("monetary", mq).cast("int").alias("m"),
    )
    seg = None
    for name, cond in reversed(SEGMENTS):
        seg = F.when(F.expr(cond), F.lit(name)).otherwise(seg) if seg is not None else F.lit(name)
    return scored.select(
        "customer_number", "recency_days", "frequency", "monetary",
        F.col("r").alias("r_score"), F.col("f").alias("f_score"), F.col("m").alias("m_score"),
        seg.alias("segment"))


def revenue_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Next months' revenue per product line from a least-squares trend.

    Monthly revenue per line is fitted with Spark's regression aggregates
    (regr_slope, regr_intercept) over the month index; the fit is one small
    aggregation per line, and the forecast months are generated from it.
    Every line is forecast from the last month with any sale. Months without
    sales count as zero revenue from a line's first month on, so the trend of
    a discontinued line falls. Sales of unknown products are a line of their
    own, without a name.
    """
    month_idx = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("mi")
    # Stored, as a row per month and spelling is little and several steps need it.
    cells = cut_lineage(fact.groupBy(match_key("product_line").alias("line_key"), rtrim_spaces("product_line").alias("product_line"), month_idx).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("_amount")))
    monthly = cells.where(F.col("mi").isNotNull()).groupBy("line_key", "mi").agg(F.sum("_amount").cast("double").alias("rev"))
    last_month = monthly.select(F.max("mi")).scalar()
    zeros = monthly.groupBy("line_key").agg(F.min("mi").alias("lo")).select(
        "line_key", F.explode(F.sequence("lo", last_month)).alias("mi"), F.lit(0.0).alias("rev"))
    filled = monthly.unionByName(zeros).groupBy("line_key", "mi").agg(F.sum("rev").alias("rev"))
    fit = filled.groupBy("line_key").agg(
        F.regr_slope("rev", "mi").alias("slope"), F.regr_intercept("rev", "mi").alias("icpt"),
        F.avg("rev").alias("mean"), F.max("mi").alias("last"), F.count(F.lit(1)).alias("months"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    target = F.col("last") + F.col("step")
    pred = F.when(F.col("months") >= 2, F.col("icpt") + F.col("slope") * target).otherwise(F.col("mean"))
    month = F.make_date((target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1))
    labels = cells.groupBy(F.col("line_key").alias("label_key")).agg(F.min("product_line").alias("product_line"))
    return ahead.join(labels, F.col("line_key").eqNullSafe(F.col("label_key")), "left").select(
        "product_line", month.alias("month"), F.col("step").cast("int").alias("months_ahead"),
        F.greatest(pred, F.lit(0.0)).cast(REVENUE).alias("forecast_revenue"),
        F.col("months").cast("int").alias("history_months"))


# ---------------------------------------------------------------------------
# Jobs


def basket_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_pairs(read_table(spark, folder, "orderdetails"))


def approx_distinct_customers_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_by_country(read_table(spark, folder, "order_headers"),
                                                read_table(spark, folder, "customers"))


def approx_top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(read_table(spark, folder, "orderdetails"))


def order_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_value_quantiles(read_table(spark, folder, "order_headers"),
                                 read_table(spark, folder, "orderdetails"))


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments(read_table(spark, folder, "order_headers"),
                             read_table(spark, folder, "orderdetails"))


def revenue_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_forecast(sales_fact_from(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exactly stated reports

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_number, product_code FROM orderdetails WHERE product_code IS NOT NULL),
n AS (SELECT product_code, count(*) AS orders_a FROM b GROUP BY 1),
p AS (SELECT x.product_code AS product_a, y.product_code AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_code < y.product_code
      GROUP BY 1, 2 HAVING count(*) >= 50)
SELECT product_a, product_b, orders_both, orders_a, orders_both / orders_a AS confidence
FROM p JOIN n ON p.product_a = n.product_code
"""
