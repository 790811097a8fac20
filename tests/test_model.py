from collections import Counter

from pyspark.sql import functions as F

from conftest import sf_dir
from relsnap.plans import model
from relsnap.plans.sales import build_sales_fact
from relsnap.session import scratch_dir
from relsnap.sources.tables import read_table
from relsnap.sources.versions import newest_version


def _bag(rows):
    return Counter(map(tuple, rows.select(*sorted(rows.columns)).collect()))


def test_refresh_equals_building_anew(spark):
    """New orders, newer versions and orders that were unknown; a second refresh writes nothing."""
    details, headers, customers, products = (read_table(spark, sf_dir("odd"), n) for n in ("orderdetails", "order_headers", "customers", "products"))
    path = scratch_dir(spark, "test-model")
    early = F.col("extracted_at") < F.lit("2023-06-01 00:00:00").cast("timestamp_ntz")
    before = build_sales_fact(details, headers.where(early), customers, products)
    model.publish_model(before, path)
    assert _bag(model.read_model(spark, path)) == _bag(before)

    changed = model.refresh_model(headers.where(~early), details, headers, customers, products, path)
    after = build_sales_fact(details, headers, customers, products)
    assert _bag(model.read_model(spark, path)) == _bag(after)
    old, new = ({y: _bag(rows.where(F.col("order_year").eqNullSafe(F.lit(y)))) for y in (None, *range(2020, 2026))} for rows in (before, after))
    assert set(changed) == {y for y in old if old[y] != new[y]} and len(changed) > 1
    assert model.refresh_model(headers.where(~early), details, headers, customers, products, path) == []
    assert newest_version(spark, f"{path}/years") == 2


def test_a_year_left_empty_is_reported(spark):
    """The only order of 2022 turns out to be of 2023."""
    def orders(*rows):
        return spark.createDataFrame(rows, "order_number long, order_date string, extracted_at string").select(
            "order_number", F.to_date("order_date").alias("order_date"), F.lit("Shipped").alias("status"), F.lit(1).cast("long").alias("customer_number"),
            F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"))

    details = spark.createDataFrame([(1, "P", 2, 1), (2, "P", 3, 1)], "order_number long, product_code string, quantity_ordered int, order_line_number short").withColumn(
        "price_each", F.lit("2.00").cast("decimal(10,2)"))
    customers = spark.createDataFrame([(1, "c", "Norway")], "customer_number long, customer_name string, country string")
    products = spark.createDataFrame([("P", "p", "line")], "product_code string, product_name string, product_line string")
    path = scratch_dir(spark, "test-model")
    first, later = orders((1, "2022-12-31", "2023-01-01"), (2, "2021-05-05", "2023-01-01")), orders((1, "2023-01-01", "2023-02-01"))
    model.publish_model(build_sales_fact(details, first, customers, products), path)
    changed = model.refresh_model(later, details, first.unionByName(later), customers, products, path)
    report = {r["order_year"]: (r["lines"], r["revenue"], r["changed"]) for r in model.refresh_report(spark, path, changed).collect()}
    assert report == {2021: (1, 6, False), 2022: (0, None, True), 2023: (1, 4, True)}


def test_few_rows_of_other_orders_are_marked(spark):
    """Only marked rows are shuffled by a refresh."""
    orders = spark.range(0, 100_000, 20).select(F.col("id").alias("order_number"))
    rows = model._mark(orders)(spark.range(100_000).select(F.col("id").alias("order_number"), F.lit("x").alias("other")))
    assert rows.columns == ["order_number", "other", "_marked"]
    found = {r[0]: r[1] for r in rows.groupBy(F.col("order_number") % 20 == 0).agg(F.count_if("_marked")).collect()}
    assert found[True] == 5000 and found[False] < 10_000
    assert rows.count() == 100_000


def test_values_that_change_places_count_as_a_change(spark):
    """The name of the customer was stored as its country before."""
    def lines(name, country):
        return spark.createDataFrame([(1, name, country, 2021)], "order_number long, customer_name string, country string, order_year int")

    before, after = (model._by_year(model._by_order(rows, rows.columns)) for rows in (lines(None, "Norway"), lines("Norway", None)))
    assert before.keys() == after.keys() == {2021} and before != after
