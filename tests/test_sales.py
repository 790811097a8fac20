import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import sf_dir
from relsnap.plans import sales

REPORTS = [
    (sales.sales_fact_job, sales.SALES_FACT_COLUMNS_SQL),
    (sales.sales_by_product_line_job, sales.SALES_BY_PRODUCT_LINE_SQL),
    (sales.sales_by_country_job, sales.SALES_BY_COUNTRY_SQL),
    (sales.sales_fact_reconcile_job, sales.SALES_FACT_RECONCILE_SQL),
    (sales.revenue_rollup_line_country_job, sales.REVENUE_ROLLUP_LINE_COUNTRY_SQL),
    (sales.monthly_revenue_job, sales.MONTHLY_REVENUE_SQL),
    (sales.top_customers_job, sales.TOP_CUSTOMERS_SQL),
    (sales.top_products_by_line_job, sales.TOP_PRODUCTS_BY_LINE_SQL),
    (sales.yoy_line_growth_job, sales.YOY_LINE_GROWTH_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def test_fact_keeps_every_line_and_revenue(spark):
    folder = sf_dir("sf0.01")
    rec = sales.sales_fact_reconcile_job(spark, folder).collect()[0]
    assert rec.ok and rec.source_rows == rec.fact_rows


def test_reports_share_one_total(spark):
    fact = sales.sales_fact_from(spark, sf_dir("sf0.01"))
    a = sales.sales_by_product_line(fact).agg(F.sum("revenue")).collect()[0][0]
    b = sales.sales_by_country(fact).agg(F.sum("revenue")).collect()[0][0]
    shares = sales.sales_by_country(fact).agg(F.sum("revenue_share")).collect()[0][0]
    assert a == b
    assert abs(shares - 1) < 1e-4


def test_country_groups_ignore_case_and_padding(spark):
    rows = [
        (1, 10, "P1", 1, 2.0, 1), (2, 10, "P1", 1, 3.0, 1), (3, 10, "P1", 1, 5.0, 1),
    ]
    lines = spark.createDataFrame(
        [(o, "P1", q, p, n) for o, _, _, q, p, n in rows],
        "order_number bigint, product_code string, quantity_ordered int, price_each double, "
        "order_line_number smallint",
    ).withColumn("price_each", F.col("price_each").cast("decimal(10,2)"))
    headers = spark.createDataFrame(
        [(1, 100), (2, 200), (3, 300)], "order_number bigint, customer_number bigint"
    ).select("order_number", F.lit("2023-01-01").cast("date").alias("order_date"),
             F.lit("Shipped").alias("status"), "customer_number",
             F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("extracted_at"))
    customers = spark.createDataFrame(
        [(100, "a", "Norway"), (200, "b", "norway  "), (300, "c", "NORWAY")],
        "customer_number bigint, customer_name string, country string")
    products = spark.createDataFrame([("p1 ", "x", "L")],
                                     "product_code string, product_name string, product_line string")
    fact = sales.build_sales_fact(lines, headers, customers, products)
    out = sales.sales_by_country(fact).collect()
    assert len(out) == 1 and out[0].country == "NORWAY" and out[0].customer_count == 3
    assert fact.where(F.col("product_name").isNull()).count() == 0


def test_equal_revenue_lines_share_a_rank(spark):
    # Made-up model rows: lines X and Y tie on revenue, Z trails.
    fact = spark.createDataFrame(
        [(1, "X", 10.0, 1), (2, "Y", 10.0, 1), (3, "y ", None, 1), (4, "Z", 5.0, 1)],
        "order_number bigint, product_line string, amount double, quantity_ordered int",
    ).withColumn("amount", F.col("amount").cast("decimal(38,2)"))
    out = {r.product_line: (r.revenue_rank, r.order_count)
           for r in sales.sales_by_product_line(fact).collect()}
    assert out == {"X": (1, 1), "Y": (1, 2), "Z": (3, 1)}


def test_rollup_reads_the_model_once(spark):
    """Labels come from the summed-up cells, not from another pass that sorts all lines."""
    fact = spark.createDataFrame([("X ", "Norway", 1), ("x", None, 2), (None, "norway", 4)], "product_line string, country string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(38,2)"))
    rollup = sales.revenue_rollup_line_country(fact)
    assert rollup._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    assert {tuple(r) for r in rollup.collect()} == {
        ("line_country", "X", "Norway", 1, 1), ("line_country", "X", None, 2, 1), ("line_country", None, "Norway", 4, 1),
        ("line", "X", None, 3, 2), ("line", None, None, 4, 1), ("total", None, None, 7, 3)}


def test_a_large_catalogue_gives_the_same_model(spark, monkeypatch):
    folder = sf_dir("odd")
    monkeypatch.setattr(sales, "SMALL_CATALOGUE", 0)
    fact = sales.sales_fact_job(spark, folder)
    assert "ShuffledHashJoin" in fact._jdf.queryExecution().executedPlan().toString()
    assert_same(fact, duck(folder), sales.SALES_FACT_COLUMNS_SQL)
