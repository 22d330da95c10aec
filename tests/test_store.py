"""The metrics store: create-if-absent, append, read back, merge, rewrite."""

from __future__ import annotations

import pytest
from conftest import rows_of, ts

from paystream.operators.stored import (
    distinct_metrics, lost_payments, merge_metrics, resolved_metrics, row_count, stored_duplicates,
)
from paystream.schemas import METRICS_SCHEMA
from paystream.sources.folders import committed_paths, compact_folder
from paystream.sources.store import (
    JdbcTable, ParquetTable, append_metrics, compact_metrics, ensure_metrics_table, read_metrics, read_metrics_by_day,
    write_metrics_table,
)

W0, W10, W20 = ts("2026-03-02 00:00:00"), ts("2026-03-02 00:00:10"), ts("2026-03-02 00:00:20")

# Stored rows made up for the test: replays, a NULL bank, odd codes.
STORED = [
    ("HDFC", W0, W10, 100.0, 2, 0),
    ("HDFC", W0, W10, 100.0, 2, 0),
    ("HDFC", W0, W10, 150.0, 3, 0),
    (None, W0, W10, 5.0, 1, 0),
    (None, W0, W10, 5.0, 1, 0),
    ("ÅLBK", W10, W20, None, 0, 0),
    ("sbi ", W10, W20, 7.5, 0, 1),
]


def test_ensure_creates_once_and_leaves_rows(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, table)
    assert read_metrics(spark, table).count() == 0
    assert read_metrics(spark, table).schema == METRICS_SCHEMA
    append_metrics(spark.createDataFrame(STORED, METRICS_SCHEMA), table)
    ensure_metrics_table(spark, table)
    assert rows_of(read_metrics(spark, table)) == rows_of(spark.createDataFrame(STORED, METRICS_SCHEMA))


def test_append_round_trip_keeps_values(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, table)
    rows = spark.createDataFrame(STORED, METRICS_SCHEMA)
    append_metrics(rows, table)
    assert rows_of(read_metrics(spark, table)) == rows_of(rows)
    assert row_count(read_metrics(spark, table)).first().row_count == len(STORED)


def test_tagged_append_replaces_itself(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, table)
    rows = spark.createDataFrame(STORED[:2], METRICS_SCHEMA)
    append_metrics(rows, table, batch_tag="run-1")
    append_metrics(rows, table, batch_tag="run-1")
    append_metrics(rows, table, batch_tag="run-2")
    assert read_metrics(spark, table).count() == 4


def test_duplicates_audit(spark):
    got = {tuple(r) for r in stored_duplicates(spark.createDataFrame(STORED, METRICS_SCHEMA)).collect()}
    assert got == {("HDFC", W0, W10, 3, 2), (None, W0, W10, 2, 1)}


def test_distinct_is_idempotent(spark):
    once = distinct_metrics(spark.createDataFrame(STORED, METRICS_SCHEMA))
    assert once.count() == 5
    assert rows_of(distinct_metrics(once)) == rows_of(once)


def test_merge_replaces_matching_windows(spark):
    stored = spark.createDataFrame(STORED, METRICS_SCHEMA)
    fresh = spark.createDataFrame([
        ("HDFC", W0, W10, 175.0, 4, 0),
        (None, W0, W10, 6.0, 2, 0),
        ("AXIS", W10, W20, 1.0, 1, 0),
    ], METRICS_SCHEMA)
    merged = merge_metrics(stored, fresh)
    expected = rows_of(spark.createDataFrame([
        ("ÅLBK", W10, W20, None, 0, 0),
        ("sbi ", W10, W20, 7.5, 0, 1),
        ("HDFC", W0, W10, 175.0, 4, 0),
        (None, W0, W10, 6.0, 2, 0),
        ("AXIS", W10, W20, 1.0, 1, 0),
    ], METRICS_SCHEMA))
    assert rows_of(merged) == expected
    assert rows_of(merge_metrics(merged, fresh)) == expected


def test_rewrite_goes_to_a_new_table(spark, tmp_path):
    old = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, old)
    append_metrics(spark.createDataFrame(STORED, METRICS_SCHEMA), old)
    new = ParquetTable(str(tmp_path / "metrics-distinct"))
    write_metrics_table(spark, distinct_metrics(read_metrics(spark, old)), new)
    assert read_metrics(spark, new).count() == 5
    assert read_metrics(spark, old).count() == len(STORED)
    with pytest.raises(ValueError):
        write_metrics_table(spark, read_metrics(spark, old), new)


def test_uncommitted_write_is_ignored_and_retried(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, table)
    # A sub-folder left by a write that died before its commit, made up for the test.
    (tmp_path / "metrics" / "batch-run-7").mkdir()
    (tmp_path / "metrics" / "batch-run-7" / "part-0.parquet").write_bytes(b"not committed")
    rows = spark.createDataFrame(STORED[:3], METRICS_SCHEMA)
    append_metrics(rows, table, batch_tag="run-7")
    append_metrics(rows, table, batch_tag="run-7")
    assert rows_of(read_metrics(spark, table)) == rows_of(rows)


def test_jdbc_target_options():
    # Host, user and password are made up for the test.
    table = JdbcTable("jdbc:postgresql://db:5432/payments", "payment_metrics",
                      {"user": "u", "password": "p", "driver": "org.postgresql.Driver"})
    from paystream.sources.store import _jdbc_options, _jdbc_read_options, _jdbc_write_options
    options = _jdbc_options(table)
    assert options["dbtable"] == "payment_metrics" and options["driver"] == "org.postgresql.Driver"
    writes = _jdbc_write_options(table)
    assert writes["numPartitions"] == "8" and writes["batchsize"] == "1000"
    reads = _jdbc_read_options(table)
    assert reads["pushDownPredicate"] == "true" and reads["preferTimestampNTZ"] == "true"


def test_table_written_by_plain_spark_is_read_whole(spark, tmp_path):
    rows = spark.createDataFrame(STORED, METRICS_SCHEMA)
    path = str(tmp_path / "partitioned")
    rows.write.partitionBy("failed_count").parquet(path)
    got = read_metrics(spark, ParquetTable(path))
    assert rows_of(got.select(*sorted(got.columns))) == rows_of(rows.select(*sorted(rows.columns)))


def test_resolved_keeps_the_most_complete_copy(spark):
    rows = STORED + [("AXIS", W0, W10, None, 1, 1), ("AXIS", W0, W10, 3.0, 1, 1),
                     ("AXIS", W0, W10, 9.0, 2, 0)]
    got = {tuple(r) for r in resolved_metrics(spark.createDataFrame(rows, METRICS_SCHEMA)).collect()}
    assert got == {
        ("HDFC", W0, W10, 150.0, 3, 0),
        (None, W0, W10, 5.0, 1, 0),
        ("ÅLBK", W10, W20, None, 0, 0),
        ("sbi ", W10, W20, 7.5, 0, 1),
        ("AXIS", W0, W10, 9.0, 2, 0),
    }


def test_lost_payments_of_late_and_open_windows(spark):
    complete = [("HDFC", W0, W10, 170.0, 3, 1), (None, W0, W10, 5.0, 1, 0), ("ÅLBK", W10, W20, None, 0, 0),
                ("sbi ", W10, W20, 9.5, 0, 1), ("AXIS", W10, W20, 4.0, 1, 0)]
    got = {tuple(r) for r in lost_payments(spark.createDataFrame(STORED, METRICS_SCHEMA),
                                           spark.createDataFrame(complete, METRICS_SCHEMA)).collect()}
    assert got == {
        ("HDFC", W0, W10, True, 0, 1, 20.0),
        ("sbi ", W10, W20, True, 0, 0, 2.0),
        ("AXIS", W10, W20, False, 1, 0, 4.0),
    }


def test_new_table_shows_its_columns_to_any_reader(spark, tmp_path):
    path = str(tmp_path / "new")
    ensure_metrics_table(spark, ParquetTable(path))
    plain = spark.read.parquet(path)
    assert plain.columns == [f.name for f in METRICS_SCHEMA.fields] and plain.count() == 0


def test_compaction_switches_readers_at_once_and_keeps_every_row(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, table)
    late = [("HDFC", ts("2026-03-01 23:59:55"), ts("2026-03-02 00:00:05"), 1.0, 1, 0)]
    rows = spark.createDataFrame(STORED + late, METRICS_SCHEMA)
    for tag in ("a", "b"):
        append_metrics(rows, table, batch_tag=tag)
    expected = rows_of(rows.union(rows))

    def fail(folder):
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
        raise RuntimeError("stopped before the switch")

    with pytest.raises(RuntimeError):
        compact_folder(spark, table.path, fail)
    assert rows_of(read_metrics(spark, table)) == expected

    compact_metrics(spark, table)
    paths = committed_paths(spark, table.path)
    assert len(paths) == 1 and rows_of(read_metrics(spark, table)) == expected
    compact_metrics(spark, table)
    assert committed_paths(spark, table.path) == paths

    # A replayed batch is known although its first write has been replaced; a new one is added.
    append_metrics(rows, table, batch_tag="b")
    append_metrics(spark.createDataFrame(late, METRICS_SCHEMA), table, batch_tag="c")
    days = {str(r.window_date): r["count"] for r in read_metrics_by_day(spark, table).groupBy("window_date").count().collect()}
    assert days == {"2026-03-01": 3, "2026-03-02": 2 * len(STORED)}
    compact_metrics(spark, table)
    assert len(committed_paths(spark, table.path)) == 1 and read_metrics(spark, table).count() == 2 * len(STORED) + 3
