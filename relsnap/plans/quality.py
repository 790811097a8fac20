"""Data-quality jobs over the eight typed extract tables.

Each job reads the tables it needs from a folder of parquet extracts and
returns a report DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relsnap.functions.text import OUTSIDE_CP1252_PATTERN
from relsnap.operators import audit
from relsnap.operators.reconcile import row_counts
from relsnap.sources.tables import read_table, read_tables
from relsnap.spec import SOURCE_TABLES

# The tables whose row counts a load is checked against.
COUNTED_TABLES = [
    "customers", "employees", "offices", "order_headers", "orderdetails", "payments",
    "productlines", "products", "dump_lines", "dump_manifest",
]


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(spark, folder, COUNTED_TABLES)


def not_null_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_not_null(read_tables(spark, folder))


def primary_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_primary_keys(read_tables(spark, folder))


def foreign_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_foreign_keys(read_tables(spark, folder))


def domain_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_domain(read_tables(spark, folder, sorted(audit.DOMAIN_AUDITED)))


def charset_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_charset(read_tables(spark, folder, sorted(audit.CHARSET_AUDITED)))


def full_constraint_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.full_constraint_audit(read_tables(spark, folder))


def duplicate_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_rows_report(read_tables(spark, folder))


def conflicting_customer_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.conflicting_records(read_table(spark, folder, "customers"), "customer_number")


def email_repeat_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    rep = audit.repeated_values(read_table(spark, folder, "employees"), "email", "employee_number")
    return rep.select("email", F.col("_n").alias("employees"),
                      F.col("_ids").alias("employee_numbers"))


def order_line_numbering_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose order_line_number values are not exactly 1..n."""
    return audit.line_numbering(read_table(spark, folder, "orderdetails"))


def collated_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.collated_groups(read_table(spark, folder, "customers"), "country")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), generated from the same table specs.


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _duck_key(spec, c, prefix=""):
    ref = prefix + c
    return f"lower(rtrim({ref}, ' '))" if isinstance(spec.column(c).dtype, T.StringType) else ref


def _not_null_sql() -> str:
    parts = []
    for name, spec in SOURCE_TABLES.items():
        for c in spec.required:
            parts.append(f"SELECT {_sql_str(name)} AS table_name, {_sql_str(c)} AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _primary_key_sql() -> str:
    parts = []
    for name, spec in SOURCE_TABLES.items():
        keys = [_duck_key(spec, k) for k in spec.key]
        null_any = " OR ".join(f"k{i} IS NULL" for i in range(len(keys)))
        sel = ", ".join(f"{k} AS k{i}" for i, k in enumerate(keys))
        grp = ", ".join(f"k{i}" for i in range(len(keys)))
        parts.append(
            f"SELECT {_sql_str(name)} AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, "
            f"CAST(coalesce(sum(n) FILTER (WHERE {null_any}), 0) AS BIGINT) AS null_keys, "
            f"count(*) FILTER (WHERE NOT ({null_any}) AND n > 1) AS repeated_keys, "
            f"CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ({null_any}) AND n > 1), 0) AS BIGINT) "
            f"AS excess_rows "
            f"FROM (SELECT {grp}, count(*) AS n FROM (SELECT {sel} FROM {name}) GROUP BY {grp})")
    return "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    parts = []
    for name, spec in SOURCE_TABLES.items():
        for fk in spec.foreign_keys:
            ck = _duck_key(spec, fk.column)
            pk = _duck_key(SOURCE_TABLES[fk.parent], fk.parent_column, "p.")
            parts.append(
                f"SELECT {_sql_str(name)} AS child_table, {_sql_str(fk.column)} AS child_column, "
                f"{_sql_str(fk.parent)} AS parent_table, count(*) AS orphan_rows, "
                f"count(DISTINCT ref) AS orphan_values FROM (SELECT {ck} AS ref FROM {name} "
                f"WHERE {fk.column} IS NOT NULL) c WHERE NOT EXISTS "
                f"(SELECT 1 FROM {fk.parent} p WHERE {pk} = c.ref)")
    return "\nUNION ALL\n".join(parts)


def _domain_sql() -> str:
    parts = []
    for name in sorted(audit.DOMAIN_AUDITED):
        spec = SOURCE_TABLES[name]
        for col in spec.columns:
            if col.width is not None:
                parts.append(
                    f"SELECT {_sql_str(name)} AS table_name, {_sql_str(col.name)} AS column_name, "
                    f"'width' AS rule, count(*) FILTER (WHERE length({col.name}) > {col.width}) "
                    f"AS violations FROM {name}")
            if col.declared == "smallint":
                cond = f"{col.name} < -32768 OR {col.name} > 32767"
            elif col.declared == "int":
                cond = f"{col.name} < -2147483648 OR {col.name} > 2147483647"
            elif col.declared.startswith("decimal"):
                cond = (f"TRY_CAST({col.name} AS {col.declared.upper()}) IS NULL "
                        f"OR TRY_CAST({col.name} AS {col.declared.upper()}) <> {col.name}")
            else:
                continue
            parts.append(
                f"SELECT {_sql_str(name)} AS table_name, {_sql_str(col.name)} AS column_name, "
                f"'range' AS rule, count(*) FILTER (WHERE {col.name} IS NOT NULL AND ({cond})) "
                f"AS violations FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _charset_sql() -> str:
    parts = []
    for name in sorted(audit.CHARSET_AUDITED):
        for c in SOURCE_TABLES[name].text_columns:
            parts.append(
                f"SELECT {_sql_str(name)} AS table_name, {_sql_str(c)} AS column_name, "
                f"count(*) FILTER (WHERE regexp_matches({c}, {_sql_str(OUTSIDE_CP1252_PATTERN)})) "
                f"AS violations FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _duplicate_rows_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        parts.append(
            f"SELECT {_sql_str(name)} AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
            f"AS repeated_rows")
    return "\nUNION ALL\n".join(parts)


def _full_audit_sql() -> str:
    return f"""
WITH nn AS ({_not_null_sql()}),
pk AS ({_primary_key_sql()}),
fk AS ({_foreign_key_sql()}),
dm AS ({_domain_sql()}),
cs AS ({_charset_sql()}),
t AS (SELECT * FROM (VALUES {", ".join(f"({_sql_str(n)})" for n in SOURCE_TABLES)}) v(table_name)),
agg AS (
  SELECT t.table_name,
    CAST(coalesce((SELECT sum(violations) FROM nn WHERE nn.table_name = t.table_name), 0) AS BIGINT) AS nulls,
    CAST(coalesce((SELECT sum(excess_rows + null_keys) FROM pk WHERE pk.table_name = t.table_name), 0) AS BIGINT) AS key_excess,
    CAST(coalesce((SELECT sum(orphan_rows) FROM fk WHERE fk.child_table = t.table_name), 0) AS BIGINT) AS orphans,
    CAST(coalesce((SELECT sum(violations) FROM dm WHERE dm.table_name = t.table_name), 0) AS BIGINT) AS too_wide,
    CAST(coalesce((SELECT sum(violations) FROM cs WHERE cs.table_name = t.table_name), 0) AS BIGINT) AS bad_chars
  FROM t)
SELECT *, nulls = 0 AND key_excess = 0 AND too_wide = 0 AS passed FROM agg
"""


def _conflicting_sql() -> str:
    spec = SOURCE_TABLES["customers"]
    others = sorted(c for c in spec.names if c != "customer_number")
    differs = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN {_sql_str(c)} END" for c in others)
    return f"""
WITH d AS (SELECT *, count(*) AS n FROM customers GROUP BY ALL)
SELECT customer_number, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows,
       list_filter([{differs}], lambda x: x IS NOT NULL) AS columns_differing
FROM d GROUP BY customer_number HAVING count(*) >= 2
"""


NOT_NULL_AUDIT_SQL = _not_null_sql()
PRIMARY_KEY_AUDIT_SQL = _primary_key_sql()
FOREIGN_KEY_AUDIT_SQL = _foreign_key_sql()
DOMAIN_AUDIT_SQL = _domain_sql()
CHARSET_AUDIT_SQL = _charset_sql()
FULL_CONSTRAINT_AUDIT_SQL = _full_audit_sql()
DUPLICATE_ROWS_REPORT_SQL = _duplicate_rows_sql()
CONFLICTING_CUSTOMER_RECORDS_SQL = _conflicting_sql()

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_sql_str(n)} AS table_name, count(*) AS actual FROM {n}" for n in COUNTED_TABLES)

EMAIL_REPEAT_AUDIT_SQL = """
SELECT lower(trim(email)) AS email, count(*) AS employees,
       list_sort(list(employee_number)) AS employee_numbers
FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

COLLATED_KEY_SQL = """
SELECT lower(rtrim(country, ' ')) AS country_key, min(rtrim(country, ' ')) AS label,
       count(DISTINCT country) AS spellings, count(*) AS rows
FROM customers GROUP BY 1
"""

ORDER_LINE_NUMBERING_AUDIT_SQL = """
WITH per_number AS (
  SELECT order_number, order_line_number, count(*) AS n FROM orderdetails GROUP BY ALL),
per_group AS (
  SELECT order_number, CAST(sum(n) AS BIGINT) AS lines, count(order_line_number) AS numbers,
         CAST(max(order_line_number) AS INTEGER) AS max_number,
         count(*) FILTER (WHERE order_line_number IS NOT NULL AND n > 1) AS repeated_numbers,
         count(*) FILTER (WHERE order_line_number >= 1) AS in_range,
         CAST(coalesce(sum(n) FILTER (WHERE order_line_number < 1), 0) AS BIGINT) AS below_one,
         CAST(coalesce(sum(n) FILTER (WHERE order_line_number IS NULL), 0) AS BIGINT) AS null_numbers
  FROM per_number GROUP BY order_number)
SELECT order_number, lines, numbers, max_number, repeated_numbers,
       CAST(greatest(coalesce(max_number, 0), 0) - in_range AS BIGINT) AS missing_numbers,
       below_one, null_numbers
FROM per_group
WHERE repeated_numbers > 0 OR greatest(coalesce(max_number, 0), 0) - in_range > 0
   OR below_one > 0 OR null_numbers > 0
"""
