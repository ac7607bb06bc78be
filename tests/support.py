"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import json
import os
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallylog import definitions, schema
from rallylog.files import SharedPath

START = datetime(2025, 1, 6, 12, tzinfo=UTC)
SHORT_SEGMENT_ROWS = 150


@contextmanager
def setting(spark, name: str, value: object):
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_jobs_concurrently(
    request, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` for the ``job`` of each selected test that uses the requesting fixture.

    Query planning dominates the runtime of small jobs, so running them concurrently is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = sorted({test.callspec.params["job"] for test in tests})
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def shuffled_bytes(rows: DataFrame) -> int:
    """Execute ``rows`` and return its total uncompressed shuffle size in bytes."""
    with setting(rows.sparkSession, "spark.sql.adaptive.enabled", False):
        rows = rows.select("*")
        rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


@contextmanager
def stop_at_commit(nth: int):
    """Inject a failure just before the ``nth`` table commit within this context."""
    commit_counter = count(1)

    def patch_publish(method_name: str):
        original_publish = getattr(SharedPath, method_name)

        def publish_or_fail(path: SharedPath, content: object) -> None:
            if next(commit_counter) == nth:
                raise InterruptedError
            original_publish(path, content)

        return patch.object(SharedPath, method_name, publish_or_fail)

    with patch_publish("publish_text"), patch_publish("publish_folder"):
        yield


def uncommit_last_batch(output_dir: Path) -> None:
    """Simulate a stream failing after writing a batch but before committing its checkpoint."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_arrow_table(rows, table_schema: StructType) -> pa.Table:
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def make_df(spark, rows, table_schema: StructType | str) -> DataFrame:
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def write_parquet(path: Path, rows, table_schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_schema), path)


def write_export(path: Path, records: list[tuple], modified: int | None = None) -> None:
    """Write (match id, message id, document) records as a CSV export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(["", "match_id", "message_id", "match_element"])
        for index, (*ids, document) in enumerate(records):
            writer.writerow([index, *ids, json.dumps(document)])
    if modified is not None:
        os.utime(path, (modified, modified))


def format_event_time(seconds: float) -> str:
    """Return :data:`START` plus ``seconds`` in the console's timestamp format."""
    event_time = START + timedelta(seconds=seconds)
    return event_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_event(event_type: str, **fields) -> dict:
    return {"eventElementType": event_type, **fields}


def make_serve(team: str = "TeamA", **fields) -> dict:
    return make_event("PointStarted", server={"team": team}, **fields)


def make_point(
    scored_by: str | None, point_type: str = "Rally", server: str = "TeamA", **fields
):
    details = {"scoredBy": scored_by, "pointType": point_type}
    return make_event("PointScored", details=details, server={"team": server}, **fields)


def make_arrival(player_a: str = "Ann", player_b: str = "Bea", **fields) -> dict:
    """Build an arrival event for two fictional players, using their names as player ids."""
    status = {
        "matchState": {"state": "PlayersArriveOnCourt"},
        "teamAPlayer1": player_a,
        "teamBPlayer1": player_b,
        "teamAPlayersDetails": {"player1Id": player_a},
        "teamBPlayersDetails": {"player1Id": player_b},
    }
    return make_event("MatchStatusUpdate", matchStatus=status, **fields)


FAULT = make_event("PointFault")
LET = make_event("PointLet")
PHYSIO = make_event("PhysioCalled")


def make_log(spark, events_by_match: dict[int, list[dict]]) -> DataFrame:
    """Build a clean log with sequential message ids starting at 1 for each match."""
    rows = [
        (match_id, message_id, json.dumps({"seqNum": message_id, **document}))
        for match_id, documents in events_by_match.items()
        for message_id, document in enumerate(documents, start=1)
    ]
    return make_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema.LOG_SCHEMA
    )


def make_log_from_texts(spark, texts: list[str | None]) -> DataFrame:
    """Build a single-match log with ``texts`` as raw payloads and rows numbered from 0."""
    return make_df(
        spark, [(i, 1, i, text) for i, text in enumerate(texts)], schema.LOG_SCHEMA
    )


def collect_column(rows: DataFrame, name: str, *order_by: str) -> list:
    return [row[0] for row in rows.orderBy(*order_by).select(name).collect()]


@cache
def _connect_duckdb(data_folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_sql(
    data_folder: str, name: str, select_sql: str = "SELECT * FROM result"
) -> pa.Table:
    """Run ``select_sql`` over a SQL definition's ``result``. Shared views are materialized once."""
    connection = _connect_duckdb(str(data_folder))
    for view in definitions.resolve_view_dependencies(name):
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {view} AS {definitions.read_sql(view)}"
        )
    query = f"WITH result AS ({definitions.read_sql(name)}) {select_sql}"
    return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicate counts but ignoring row order.

    Floating-point columns are compared with a tolerance.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = _rows(actual.drop_columns(float_columns))
    expected_rows = _rows(expected.drop_columns(float_columns))
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (sorted(unexpected, key=repr)[:4], sorted(missing, key=repr)[:4]) == ([], [])
    for name in float_columns:
        expected_values = pytest.approx(
            dict(zip(expected_rows, expected[name].to_numpy())), rel=1e-9, nan_ok=True
        )
        assert dict(zip(actual_rows, actual[name].to_numpy())) == expected_values
        assert actual[name].null_count == expected[name].null_count


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_date(column.type):
            return column.cast(pa.int32()).to_pylist()
        values = column.to_pylist()
        return list(map(repr, values)) if pa.types.is_nested(column.type) else values

    return list(zip(*map(normalize_column, table.columns)))
