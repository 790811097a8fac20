import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import sf_dir
from relsnap.operators import audit
from relsnap.plans import quality as q

JOBS = [
    (q.table_row_counts_job, q.TABLE_ROW_COUNTS_SQL),
    (q.not_null_audit_job, q.NOT_NULL_AUDIT_SQL),
    (q.primary_key_audit_job, q.PRIMARY_KEY_AUDIT_SQL),
    (q.foreign_key_audit_job, q.FOREIGN_KEY_AUDIT_SQL),
    (q.domain_audit_job, q.DOMAIN_AUDIT_SQL),
    (q.charset_audit_job, q.CHARSET_AUDIT_SQL),
    (q.full_constraint_audit_job, q.FULL_CONSTRAINT_AUDIT_SQL),
    (q.duplicate_rows_report_job, q.DUPLICATE_ROWS_REPORT_SQL),
    (q.conflicting_customer_records_job, q.CONFLICTING_CUSTOMER_RECORDS_SQL),
    (q.email_repeat_audit_job, q.EMAIL_REPEAT_AUDIT_SQL),
    (q.collated_key_job, q.COLLATED_KEY_SQL),
    (q.order_line_numbering_audit_job, q.ORDER_LINE_NUMBERING_AUDIT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_audit_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def test_primary_key_audit_on_invented_rows(spark):
    df = spark.createDataFrame(
        [("A", 1), ("a  ", 1), ("b", 2), (None, 3), ("b", 2)], "code string, x int")
    r = audit.audit_primary_key(df, "t", ("code",)).collect()[0]
    assert (r.rows, r.null_keys, r.repeated_keys, r.excess_rows) == (5, 1, 2, 2)


def test_foreign_key_null_reference_is_valid(spark):
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 9), (4, 9)], "e bigint, boss bigint")
    r = audit.audit_foreign_key(emp, "emp", "boss", emp, "emp", "e").collect()[0]
    assert (r.orphan_rows, r.orphan_values) == (2, 1)


def test_charset_uses_windows_1252(spark):
    # Invented values: U+2019 and U+20AC are in Windows-1252, U+0141 is not.
    df = spark.createDataFrame([("it’s",), ("5 €",), ("Łódź",), (None,), ("plain",)], "v string")
    bad = df.where(audit.has_char_outside_cp1252("v")).count()
    assert bad == 1


def test_conflicting_records_names_differing_columns(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", 5), (1, "a", 5), (2, "b", 1), (2, "b", 1)],
        "k bigint, name string, credit int")
    out = audit.conflicting_records(df, "k").collect()
    assert len(out) == 1
    assert out[0].versions == 2 and out[0].rows == 3 and out[0].columns_differing == ["credit"]


def test_domain_range_of_declared_smallint(spark):
    from relsnap.spec import PRODUCTS
    df = spark.createDataFrame([(40000,), (-32768,), (None,)], "quantity_in_stock int")
    rules = audit.column_rules(PRODUCTS, df, ("range",))
    r = audit.rule_counts(df, "products", rules).collect()[0]
    assert r.violations == 1


def test_line_numbering_flags_each_kind_of_problem(spark):
    rows = (
        [(1, 1), (1, 2), (1, 3)]                  # clean: not reported
        + [(2, 1), (2, 2), (2, 2), (2, 2)]        # number 2 on three rows
        + [(3, 1), (3, 4)]                        # 2 and 3 missing
        + [(4, 0), (4, 1), (4, -5)]               # two rows below one
        + [(5, None), (5, 1)]                     # a row with no number
        + [(6, 1)] * 5000 + [(6, 3)]              # hot order: repeats and a gap
    )
    lines = spark.createDataFrame(rows, "order_number bigint, order_line_number int").repartition(7)
    got = {r.order_number: tuple(r)[1:] for r in audit.line_numbering(lines).collect()}
    assert got == {
        2: (4, 2, 2, 1, 0, 0, 0),
        3: (2, 2, 4, 0, 2, 0, 0),
        4: (3, 3, 1, 0, 0, 2, 0),
        5: (2, 1, 1, 0, 0, 0, 1),
        6: (5001, 2, 3, 1, 1, 0, 0),
    }


def test_reconcile_reports_ok_fail_and_missing_with_an_empty_table(spark):
    from relsnap.operators.reconcile import reconcile, row_count, summarize
    empty = spark.createDataFrame([], "x int")
    three = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    counts = row_count(empty, "empty").unionByName(row_count(three, "three"))
    manifest = spark.createDataFrame(
        [("empty", 0), ("three", 4), ("absent", 7)], "table_name string, expected bigint")
    report = {r.table_name: (r.actual, r.status)
              for r in reconcile(counts, manifest, ["table_name"]).collect()}
    assert report == {"empty": (0, "ok"), "three": (3, "fail"), "absent": (None, "missing")}
    s = summarize(reconcile(counts, manifest, ["table_name"])).collect()[0]
    assert (s.passed, s.total, s.all_ok) == (1, 3, False)


def test_composite_key_with_a_null_part(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "A "), (1, None), (None, "b"), (2, "b")], "n bigint, code string")
    r = audit.audit_primary_key(df, "t", ("n", "code")).collect()[0]
    assert (r.rows, r.null_keys, r.repeated_keys, r.excess_rows) == (5, 2, 1, 1)


def test_rare_groups_are_spread_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 100)
    lines = spark.range(0, 1000, 1, 1).select((F.col("id") % 500).alias("order_number"), (F.col("id") % 5 + 1).alias("order_line_number"))
    counted = audit.count_groups(lines, "order_number", "order_line_number")
    assert counted.rdd.getNumPartitions() == 11
    assert {r["_n"] for r in counted.collect()} == {2} and counted.count() == 500
    assert audit.duplicate_rows(lines, "lines").first()[1:] == (1000, 500, 500)
    assert audit.line_numbering(lines).where("lines = 2 and repeated_numbers = 1").count() == 500
