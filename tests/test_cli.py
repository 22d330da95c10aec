"""The command line: publish, stream to completion, load check, backfill."""

from __future__ import annotations

from conftest import assert_matches_sql, rows_of

from paystream.cli import run
from paystream.plans import raw
from paystream.sources.store import ParquetTable, read_metrics
from paystream.streaming import jobs as stream_jobs


def test_publish_stream_and_load_check(spark, data_root, tmp_path):
    folder = data_root / "sf0.01"
    raw_topic, alerts, metrics = tmp_path / "raw", tmp_path / "alerts", tmp_path / "metrics"
    run(spark, ["publish", "--payments", str(folder / "payments.parquet"), "--raw-folder", str(raw_topic)])
    run(spark, ["stream", "--raw-folder", str(raw_topic), "--alerts-folder", str(alerts),
                "--metrics-path", str(metrics), "--checkpoint", str(tmp_path / "checkpoint"),
                "--trigger", "available-now"])
    count = run(spark, ["load-check", "--metrics-path", str(metrics)])
    assert_matches_sql(count, folder, stream_jobs.CLOSED_WINDOW_COUNT_10S_SQL)


def test_backfill_command(spark, data_root, tmp_path):
    folder = data_root / "sf0.01"
    out = run(spark, ["backfill", "--folder", str(folder), "--metrics-path", str(tmp_path / "metrics"),
                      "--alerts-folder", str(tmp_path / "alerts")])
    assert_matches_sql(out, folder, raw.DECODED_WINDOW_METRICS_SQL)
    assert rows_of(read_metrics(spark, ParquetTable(str(tmp_path / "metrics")))) == rows_of(out)


def test_commands_need_a_target(spark, tmp_path):
    import pytest
    with pytest.raises(SystemExit):
        run(spark, ["load-check"])
    with pytest.raises(SystemExit):
        run(spark, ["publish", "--payments", str(tmp_path / "p.parquet")])
    with pytest.raises(SystemExit):
        run(spark, ["stream", "--checkpoint", str(tmp_path / "c"), "--metrics-path", str(tmp_path / "m")])
