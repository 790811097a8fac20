import datetime
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import sf_dir
from relsnap.operators.periods import fold_states
from relsnap.plans import history

JOBS = [
    (history.customer_history_job, history.CUSTOMER_HISTORY_SQL),
    (history.customer_current_records_job, history.CUSTOMER_CURRENT_RECORDS_SQL),
    (history.star_schema_build_job, history.STAR_SCHEMA_BUILD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def _day(n):
    return datetime.datetime(2023, 1, 1) + datetime.timedelta(days=n)


def test_states_of_made_up_records(spark):
    """Unchanged, repeated and returning contents, over many months and in any order of arrival."""
    rng = random.Random(5)
    rows = [(k, rng.choice(("a", "b", "B", None)), rng.choice((1, None)), _day(d)) for k in range(12) for d in sorted(rng.sample(range(500), 25))]
    expected = []
    for k in range(12):
        states = []
        for row in [r for r in rows if r[0] == k]:
            if not states or states[-1][:3] != row[:3]:
                states.append(row)
        ends = [s[3] for s in states[1:]] + [None]
        expected += [(*s, end) for s, end in zip(states, ends, strict=True)]
    arrived = rows + rng.sample(rows, 40)
    rng.shuffle(arrived)
    table = spark.createDataFrame(arrived, "k int, name string, n int, at timestamp_ntz")
    found = fold_states(table, "k", "at")
    assert found.columns == ["k", "name", "n", "valid_from", "valid_to"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_order_refers_to_the_customer_of_its_day(spark):
    """A made-up customer that moved twice; its first order is older than its first record."""
    blank = ["n", "l", "f", "p", "a", None, "c", None, None]
    extracts = spark.createDataFrame(
        [(1, *blank, country, rep, None, _day(d)) for country, rep, d in (("Norway", 7, 10), ("Spain", 8, 20), ("Norway", 7, 30))],
        "customer_number long, customer_name string, contact_last_name string, contact_first_name string, phone string, address_line1 string, "
        "address_line2 string, city string, state string, postal_code string, country string, sales_rep_employee_number long, credit_limit decimal(10,2), extracted_at timestamp_ntz")
    orders = spark.createDataFrame([(n, _day(d).date(), c, _day(40)) for n, d, c in ((1, 5, 1), (2, 10, 1), (3, 19, 1), (4, 20, 1), (5, 99, 1), (6, 20, 2))],
                                   "order_number long, order_date date, customer_number long, extracted_at timestamp_ntz")
    lines = spark.createDataFrame([(n, 1, "P1 ", 2) for n in (1, 2, 3, 4, 5, 6, 7, 7)], "order_number long, order_line_number short, product_code string, quantity_ordered int")
    lines = lines.withColumn("price_each", F.lit("1.50").cast("decimal(10,2)"))
    products = spark.createDataFrame([("p1", "small"), ("P1", "Big")], "product_code string, product_line string")
    facts = history.order_line_facts(lines, orders, history.customer_history(extracts), history.product_dimension(products))
    found = sorted((r["order_number"], r["country"], r["customer_valid_from"], r["product_line"]) for r in facts.where("order_number < 6").collect())
    assert found == [(1, "Norway", _day(10), "Big"), (2, "Norway", _day(10), "Big"), (3, "Norway", _day(10), "Big"), (4, "Spain", _day(20), "Big"), (5, "Norway", _day(30), "Big")]
    assert facts.where("order_number >= 6 and country is null").count() == 3


def test_a_doubled_dimension_row_is_refused(spark):
    products = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "product_key string")
    with pytest.raises(ValueError, match="product_key"):
        history.require_unique(products, "product_key")
