import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import sf_dir
from relsnap.operators.running import sum_before
from relsnap.plans import receivables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_allocation_matches_reference_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same(receivables.payment_allocation_job(spark, folder), duck(folder), receivables.PAYMENT_ALLOCATION_SQL)


def test_paid_amounts_add_up(spark):
    """Each customer's orders receive its money, or all that they cost, refunds taken off before."""
    folder = sf_dir("sf0.01")
    found = receivables.payment_allocation_job(spark, folder).groupBy("customer_number").agg(
        F.sum("paid").alias("paid"), F.sum(F.greatest("total", F.lit(0))).alias("due"))
    money = spark.read.parquet(f"{folder}/payments.parquet").groupBy("customer_number").agg(F.greatest(F.sum("amount"), F.lit(0)).alias("money"))
    wrong = found.join(money, "customer_number", "left").where(F.col("paid") != F.least("due", F.coalesce("money", F.lit(0))))
    assert wrong.count() == 0


def test_sums_of_earlier_rows(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 3), i, Decimal(rng.randint(-5, 9))) for i in range(300)]
    expected = [(k, i, v, sum(x for a, j, x in rows if a == k and j < i)) for k, i, v in rows]
    table = spark.createDataFrame(rows, "k int, i int, v decimal(10,0)").repartition(5)
    found = sum_before(table, "k", ["i"], F.floor(F.col("i") / 40), "v", "before")
    assert sorted(map(tuple, found.select("k", "i", "v", "before").collect())) == sorted(expected)


def _exposure(folder):
    """Goes through every single day of every customer."""
    con = duck(folder)
    debts, limits = defaultdict(Decimal), defaultdict(list)
    orders = con.execute(f"SELECT customer_number, order_date, total FROM ({receivables.PAYMENT_ALLOCATION_SQL})").fetchall()
    for customer, day, amount in orders + con.execute("SELECT customer_number, payment_date, -amount FROM payments").fetchall():
        debts[customer, day] += amount
    for customer, at, limit in con.execute("SELECT DISTINCT customer_number, extracted_at, credit_limit FROM customer_extracts ORDER BY 2").fetchall():
        limits[customer].append((at.date(), limit))
    last = max([d for _, d in debts] + [d for states in limits.values() for d, _ in states]) + timedelta(1)
    found = []
    for customer in {c for c, _ in debts} & limits.keys():
        day, debt, start, peak = min(d for c, d in debts if c == customer), Decimal(0), None, None
        while day <= last:
            debt += debts.get((customer, day), 0)
            limit = ([limit for at, limit in limits[customer] if at <= day] or [limits[customer][0][1]])[-1]
            if limit is not None and debt > limit:
                start, peak = start or day, max(peak or debt - limit, debt - limit)
            elif start:
                found.append((customer, start, day - timedelta(1), peak))
                start = peak = None
            day += timedelta(1)
        if start:
            found.append((customer, start, None, peak))
    return Counter(found)


def test_exposure_equals_going_through_every_day(spark):
    folder = sf_dir("odd")
    found = Counter(map(tuple, receivables.credit_exposure_history_job(spark, folder).collect()))
    assert found == _exposure(folder) and len(found) > 50
