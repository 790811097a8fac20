import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import sf_dir
from relsnap.operators import hierarchy
from relsnap.operators.hierarchy import place_in_tree, subtree_totals
from relsnap.plans import people
from relsnap.session import stored_step


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (people.sales_rep_performance_job, people.SALES_REP_PERFORMANCE_SQL),
    (people.office_territory_sales_job, people.OFFICE_TERRITORY_SALES_SQL),
], ids=["sales_rep_performance", "office_territory_sales"])
def test_report_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def walk(parents):
    """Brute force: follow each chain step by step."""
    out = {}
    for e in parents:
        seen, cur, steps = [e], e, 0
        while True:
            p = parents[cur]
            if p is None:
                out[e] = (cur, steps, False)
                break
            if p not in parents:
                out[e] = (cur, steps, True)
                break
            if p in seen:
                out[e] = (None, None, True)
                break
            seen.append(p)
            cur, steps = p, steps + 1
    return out


def subtree(parents, own):
    res = {}
    for e in parents:
        members = set()
        for x in parents:
            cur, seen = x, set()
            while cur is not None and cur in parents and cur not in seen:
                if cur == e:
                    members.add(x)
                    break
                seen.add(cur)
                cur = parents[cur]
        res[e] = (sum(own.get(m, 0) for m in members), len(members) - 1)
    return res


# Made-up reporting lines for the test: a tree, a dangling reference, a
# two-node cycle with a node hanging off it, and a self-reference.
INVENTED = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 99, 7: 6, 8: 9, 9: 8, 10: 9, 11: 11}


@pytest.mark.parametrize("case", ["invented", "sf0.01", "odd"])
def test_tree_placement_and_rollup_match_brute_force(spark, case):
    if case == "invented":
        parents = INVENTED
    else:
        parents = dict(duckdb.sql(
            f"SELECT employee_number, reports_to FROM "
            f"read_parquet('{sf_dir(case)}/employees.parquet')").fetchall())
    df = spark.createDataFrame(list(parents.items()), "employee_number bigint, reports_to bigint")
    got = {r.employee_number: (r.top, r.depth, r.broken)
           for r in place_in_tree(df, "employee_number", "reports_to").collect()}
    assert got == walk(parents)
    own = {e: e * 10 for e in parents}
    vals = spark.createDataFrame(list(own.items()), "employee_number bigint, revenue bigint")
    tot = {r.employee_number: (r.subtree, r.team_size)
           for r in subtree_totals(df, "employee_number", "reports_to", vals, "revenue").collect()}
    assert tot == subtree(parents, own)


def test_totals_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    # A made-up chain of 600 employees, each reporting to the one before.
    parents = {e: e - 1 if e else None for e in range(600)}
    df = spark.createDataFrame(list(parents.items()), "employee_number bigint, reports_to bigint")
    vals = spark.createDataFrame([(e, 1) for e in parents], "employee_number bigint, revenue bigint")
    rounds = []
    monkeypatch.setattr(hierarchy, "stored_step", lambda step: rounds.append(1) or stored_step(step))
    got = {r.employee_number: (r.subtree, r.team_size) for r in subtree_totals(df, "employee_number", "reports_to", vals, "revenue").collect()}
    assert got == {e: (600 - e, 599 - e) for e in parents}
    assert len(rounds) <= 26


def test_manager_rollup_job_runs(spark):
    out = people.manager_rollup_sales_job(spark, sf_dir("sf0.01"))
    n_emp = duckdb.sql(
        f"SELECT count(DISTINCT employee_number) FROM read_parquet('{sf_dir('sf0.01')}/employees.parquet')"
    ).fetchall()[0][0]
    rows = out.collect()
    assert len(rows) == n_emp
    assert all(r.subtree_revenue >= r.own_revenue for r in rows)
