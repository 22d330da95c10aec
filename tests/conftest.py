from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest

from paystream.session import build_session

TABLES = ("payment_messages", "payments", "payment_metrics", "events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", "paystream-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def ts(text: str) -> datetime:
    """A zone-less timestamp from 'YYYY-MM-DD HH:MM:SS[.fff]'."""
    return datetime.fromisoformat(text)


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_result(folder: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


def assert_matches_sql(df, folder: Path, sql: str):
    columns, expected = duckdb_result(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = rows_of(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(expected.values())}; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
