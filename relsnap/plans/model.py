"""The published sales model, kept up to date by rewriting only the years that change.

Under the model's folder, ``lines`` holds the order lines by the refresh that wrote them and by order year,
and ``years`` tells for each year which refresh counts. A refresh adds files and then stores the next version of
``years``, so readers see the model as it was until the refresh is complete, and a stopped refresh changes
nothing. Years are few, so their list is read by the driver and selects the folders to scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, functions as F

from relsnap.plans.sales import REVENUE, build_sales_fact
from relsnap.session import cut_lineage
from relsnap.sources.files import publish
from relsnap.sources.versions import newest_version, read_version, store_version

#: Bits of the bitmap that marks orders, for each of them and in all (32 MB). With fewer bits, more rows of other orders are marked.
BITS_PER_ORDER = 16
MOST_BITS = 1 << 28


def _current_years(spark: SparkSession, path: str) -> dict[int | None, int]:
    """Each year of the model, and the refresh that wrote it."""
    return {r["order_year"]: r["refresh"] for r in read_version(spark, f"{path}/years").collect()}


def _store(fact: DataFrame, path: str, kept: dict[int | None, int]) -> None:
    """Write the lines of new or changed years, and let them count along with the years that are kept."""
    spark = fact.sparkSession
    refresh = newest_version(spark, f"{path}/years") + 1
    written = f"{path}/lines/refresh={refresh}"
    publish(fact, written, ["order_year"])
    found = spark.read.schema(fact.schema).parquet(written).select("order_year").distinct()
    years = [(year, number) for year, number in kept.items()] + [(r["order_year"], refresh) for r in found.collect()]
    store_version(spark.createDataFrame(years, "order_year int, refresh int"), f"{path}/years")


def publish_model(fact: DataFrame, path: str) -> None:
    """Publish a model, replacing any earlier one at the same place."""
    _store(fact, path, {})


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the published model. Filters on order_year reach the folders."""
    lines = spark.read.parquet(f"{path}/lines")
    refreshes: dict[int, list[int | None]] = {}
    for year, refresh in _current_years(spark, path).items():
        refreshes.setdefault(refresh, []).append(year)

    def written_by(refresh: int, years: list[int | None]):
        known = F.col("order_year").isin([y for y in years if y is not None])
        return (F.col("refresh") == refresh) & (known | F.col("order_year").isNull() if None in years else known)

    counts = reduce(or_, (written_by(*r) for r in refreshes.items()), F.lit(False))
    return lines.where(counts).drop("refresh")


def refresh_model(arrived: DataFrame, orderdetails: DataFrame, order_headers: DataFrame, customers: DataFrame, products: DataFrame, path: str) -> list[int | None]:
    """Bring the model up to date after rows of ``arrived`` orders came in; returns the years whose lines changed.

    The other tables hold all rows, those that arrived included. Only the lines of orders that arrived are built anew and
    compared with the published ones. A line moves to another year, or out of the unknown one, with its order.
    """
    spark = arrived.sparkSession
    touched = cut_lineage(arrived.select("order_number").distinct())
    marked = _mark(touched)

    def of_touched(rows: DataFrame) -> DataFrame:
        return marked(rows).where("_marked").drop("_marked").join(touched, "order_number", "left_semi")

    model = read_model(spark, path)
    built = cut_lineage(build_sales_fact(of_touched(orderdetails), of_touched(order_headers), customers, products))
    # Orders are summed up before they are matched, so that the published lines aren't shuffled for this.
    published = _by_order(marked(model).where("_marked"), built.columns).join(touched, "order_number", "left_semi")
    before, after = _by_year(published), _by_year(_by_order(built, built.columns))
    changed = [year for year in before | after if before.get(year) != after.get(year)]
    if not changed:
        return []
    in_changed = F.coalesce(F.col("order_year").isin([y for y in changed if y is not None]), F.lit(None in changed))
    lines = marked(model.where(in_changed))
    rest = lines.where("not _marked").unionByName(lines.where("_marked").join(touched, "order_number", "left_anti")).drop("_marked")
    kept = {year: refresh for year, refresh in _current_years(spark, path).items() if year not in changed}
    _store(rest.unionByName(built.where(in_changed)), path, kept)
    return changed


def _mark(orders: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``_marked`` to rows: true for all rows of the given orders and for a few others.

    The marks are a bitmap of hashed order numbers, small enough to broadcast. Rows without a mark need no shuffle to
    tell that their order isn't among the given ones.
    """
    bits = min(MOST_BITS, max(1, orders.count()) * BITS_PER_ORDER)
    place = F.pmod(F.xxhash64("order_number"), F.lit(bits))
    marks = cut_lineage(orders.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))

    def marked(rows: DataFrame) -> DataFrame:
        position = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
        return rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_bucket"), "left").select(*rows.columns, found.alias("_marked"))

    return marked


def _by_order(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Year and number of lines of each order, and two sums of fingerprints that stand for what the lines hold, in any order."""
    # A hash passes over NULLs, so the flags tell in which columns they are.
    held = [*columns, *(F.col(c).isNull() for c in columns)]
    # All lines of an order have its year.
    return lines.groupBy("order_number").agg(F.max("order_year").alias("order_year"), F.count(F.lit(1)).alias("lines"), *(
        F.sum(F.xxhash64(F.lit(seed), *held).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)))


def _by_year(orders: DataFrame) -> dict[int | None, tuple]:
    """The sums of ``_by_order`` for each year."""
    sums = orders.groupBy("order_year").agg(*(F.sum(c).alias(c) for c in ("lines", "sum_1", "sum_2")))
    return {year: tuple(held) for year, *held in sums.collect()}


def refresh_report(spark: SparkSession, path: str, changed: list[int | None]) -> DataFrame:
    """Lines and revenue of each year now in the model, and whether the refresh changed it. Years left empty are listed too."""
    now = read_model(spark, path).groupBy("order_year").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(REVENUE).alias("revenue"))
    marked = spark.createDataFrame([(year, True) for year in changed], "_year int, changed boolean")
    return now.join(marked, F.col("order_year").eqNullSafe(F.col("_year")), "full").select(
        F.coalesce("order_year", "_year").cast("int").alias("order_year"), F.coalesce("lines", F.lit(0)).alias("lines"), "revenue",
        F.coalesce("changed", F.lit(False)).alias("changed"))
