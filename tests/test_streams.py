from datetime import date, datetime

from relsnap.session import scratch_dir
from relsnap.streaming import dump_stream, orders_stream

ORDERS = "order_number bigint, order_date date, shipped_date date, status string, extracted_at timestamp_ntz"


def test_daily_orders_count_newest_versions_across_restarts(spark):
    # Made-up extracts: order 1 moves to another day, order 2 comes twice and then late in an older version.
    first, second = date(2024, 1, 1), date(2024, 1, 2)
    batches = [
        [(1, first, None, "In Process", datetime(2024, 1, 3)), (2, first, second, "SHIPPED ", datetime(2024, 1, 5)), (3, first, None, None, datetime(2024, 1, 3))],
        [(1, second, second, "Shipped", datetime(2024, 1, 4)), (2, first, second, "SHIPPED ", datetime(2024, 1, 5)), (2, second, None, "On Hold", datetime(2024, 1, 2))],
    ]
    root = scratch_dir(spark, "test-daily")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ORDERS).write.parquet(f"{root}/landing/batch={i}")
        query = orders_stream.start_daily_orders(spark, f"{root}/landing", spark.createDataFrame([], ORDERS).schema, f"{root}/out", f"{root}/checkpoint")
        query.processAllAvailable()
        query.stop()
    got = {tuple(r) for r in orders_stream.daily_orders(spark, f"{root}/out").collect()}
    assert got == {(first, 2, 1, 1), (second, 1, 1, 0)}


def test_order_versions_are_kept_without_calling_python(spark):
    orders = spark.createDataFrame([], ORDERS)
    plan = orders_stream.current_versions(orders)._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_a_batch_of_dump_files_is_scanned_once(spark, monkeypatch):
    # Two made-up dump files, one with a tuple that has a value too many.
    texts = {"a": ["CREATE TABLE `t` (", "  `x` int,", "  `y` int", ");", "INSERT INTO `t` VALUES", "(1,2),", "(3,4,5);"], "b": ["INSERT INTO `t` (`x`) VALUES", "(7);"]}
    rows = [(name, i, bytearray(line.encode())) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
    stored, keep = [], dump_stream.cut_lineage
    monkeypatch.setattr(dump_stream, "cut_lineage", lambda df: stored.append(1) or keep(df))
    out = scratch_dir(spark, "test-dump")
    dump_stream.ingest_batch(spark.createDataFrame(rows, "dump_file string, line_no bigint, raw binary"), out)
    assert {tuple(r) for r in dump_stream.ingested_values(spark, out).select("dump_file", "column_name", "value").collect()} == {("a", "x", "1"), ("a", "y", "2"), ("b", "x", "7")}
    assert [(r.dump_file, r.reason) for r in dump_stream.quarantined_tuples(spark, out).collect()] == [("a", "arity")]
    assert stored == [1]
