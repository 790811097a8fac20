import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import sf_dir
from relsnap.plans import analytics as a
from relsnap.plans import customers as c


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_basket_pairs_matches_reference_sql(spark, sf):
    assert_same(a.basket_pairs_job(spark, sf_dir(sf)), duck(sf_dir(sf)), a.BASKET_PAIRS_SQL)


def test_basket_pairs_pruning_is_exact(spark):
    # Invented baskets: the pair (A, B) is on 3 orders; C is on one order only.
    rows = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (3, "A"), (3, "B"), (3, "C"), (3, "A")]
    df = spark.createDataFrame(rows, "order_number bigint, product_code string")
    out = a.basket_pairs(df, min_orders=3).collect()
    assert [(r.product_a, r.product_b, r.orders_both, r.orders_a) for r in out] == [("A", "B", 3, 3)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_customers_close_to_exact(spark, sf):
    con = duck(sf_dir(sf))
    exact = dict(con.execute("""
        WITH c AS (SELECT customer_number, min(rtrim(country, ' ')) AS country FROM customers GROUP BY 1)
        SELECT lower(rtrim(c.country, ' ')), count(DISTINCT o.customer_number)
        FROM order_headers o LEFT JOIN c USING (customer_number) GROUP BY 1""").fetchall())
    got = {(r.country.lower() if r.country is not None else None): r.customers_approx
           for r in a.approx_distinct_customers_by_country_job(spark, sf_dir(sf)).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k in exact if abs(got[k] - exact[k]) <= 0.05 * max(exact[k], 1))
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, sf):
    con = duck(sf_dir(sf))
    total, = con.execute("SELECT count(*) FROM orderdetails").fetchall()[0]
    exact = dict(con.execute("SELECT product_code, count(*) FROM orderdetails GROUP BY 1").fetchall())
    got = {r.product_code: r.lines_approx for r in a.approx_top_products_job(spark, sf_dir(sf)).collect()}
    for code, n in exact.items():
        if n > 0.01 * total:
            assert code in got
        if n < 0.005 * total:
            assert code not in got
    for code, n in got.items():
        assert abs(n - exact[code]) <= 0.001 * total


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_error(spark, sf):
    con = duck(sf_dir(sf))
    totals = con.execute(f"SELECT year(order_date), total FROM ({c.ORDER_TOTALS_SQL})").fetchall()
    by_year = {}
    for y, t in totals:
        by_year.setdefault(y, []).append(t)
    got = {r.order_year: r for r in a.order_value_quantiles_job(spark, sf_dir(sf)).collect()}
    assert set(got) == set(by_year)
    for y, vals in by_year.items():
        vals.sort()
        n = len(vals)
        for frac, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = getattr(got[y], name)
            assert v in vals
            lo = sum(1 for x in vals if x < v) / n
            hi = sum(1 for x in vals if x <= v) / n
            assert lo - 0.01 <= frac <= hi + 0.01


def test_segments_cover_every_ordering_customer(spark):
    folder = sf_dir("sf0.01")
    seg = a.customer_segments_job(spark, folder)
    rfm = c.customer_rfm_job(spark, folder)
    assert seg.count() == rfm.count()
    assert seg.where(F.col("segment").isNull()).count() == 0
    assert seg.where((F.col("r_score") < 1) | (F.col("r_score") > 5)).count() == 0


def test_forecast_has_horizon_per_line(spark):
    out = a.revenue_forecast_job(spark, sf_dir("sf0.01"))
    rows = out.collect()
    lines = {r.product_line for r in rows}
    assert len(rows) == 3 * len(lines)
    assert all(r.forecast_revenue is not None and r.forecast_revenue >= 0 for r in rows)


def test_forecast_follows_known_monthly_amounts(spark):
    # Made-up sales: a line that grows by 10 a month, one that stopped, and unknown products.
    months = [datetime.date(2020, m, 15) for m in range(9, 13)]
    rows = [("Ships", d, Decimal(100 + 10 * i)) for i, d in enumerate(months)]
    rows += [("Trains", months[0], Decimal(90)), ("Trains", months[1], Decimal(30))]
    rows += [(None, d, Decimal(50)) for d in months]
    fact = spark.createDataFrame(rows, "product_line string, order_date date, amount decimal(20,2)")
    got = {(r.product_line, r.month.isoformat()): float(r.forecast_revenue) for r in a.revenue_forecast(fact, 2).collect()}
    assert got == {
        ("Ships", "2021-01-01"): 140.0, ("Ships", "2021-02-01"): 150.0,
        # 90, 30, 0, 0 falls below zero.
        ("Trains", "2021-01-01"): 0.0, ("Trains", "2021-02-01"): 0.0,
        (None, "2021-01-01"): 50.0, (None, "2021-02-01"): 50.0}
