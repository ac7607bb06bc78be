"""Tests for export and correction audits and for raw data lake compaction."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import count

import pytest

from rallylog import schema
from rallylog.files import SharedPath
from rallylog.plans.deliveries import audit_export_deliveries, corrected_fields
from rallylog.streaming.append import stream_land_raw
from rallylog.streaming.compaction import compact_raw_lake
from tests.support import (
    FAULT,
    LET,
    START,
    collect_column,
    make_df,
    write_export,
    write_parquet,
)


def test_audit_distinguishes_exports_with_arbitrary_file_names(spark, tmp_path):
    first_records = [(7, 1, FAULT), (7, 1, FAULT), ("n/a", 2, LET)]
    exports = {
        "a+b 6.csv": first_records,
        "é%20 6.csv": [(7, 1, LET), (7, 2, LET)],
        "again.csv": first_records,
    }
    for name, records in exports.items():
        write_export(tmp_path / name, records)
    for name in ("empty.csv", "void.csv"):
        (tmp_path / name).touch()
    indexed_names = enumerate([*exports, "empty.csv", "void.csv"])
    delivery_rows = [(name, -n, START + timedelta(days=n)) for n, name in indexed_names]
    deliveries_df = make_df(
        spark, delivery_rows, "file_name string, file_id bigint, delivered_at timestamp"
    )
    assert sorted(
        audit_export_deliveries(spark, tmp_path, deliveries_df).collect(), reverse=True
    ) == [
        (0, "a+b 6.csv", 3, 1, 1, 1, 0, None),
        (-1, "é%20 6.csv", 2, 0, 1, 0, 1, None),
        (-2, "again.csv", 3, 1, 0, 1, 1, 0),
        (-3, "empty.csv", 0, 0, 0, 0, 0, None),
        (-4, "void.csv", 0, 0, 0, 0, 0, -3),
    ]


def test_corrected_fields_reports_only_changed_values(spark):
    score = {"previousSetsScore": [None, {"tieBreakScore": {"pointsA": 7}}]}
    # The truncated JSON is synthetic test data.
    texts = [
        '{"seqNum": 1}',
        "{'seqNum':1,'new':2}",
        "{",
        json.dumps({"seqNum": "1", "score": score}),
    ]
    log_df = make_df(
        spark,
        [(n, 1, 1, text) for n, text in enumerate([*texts, texts[0]])],
        schema.LOG_SCHEMA,
    )
    assert sorted(row[2:] for row in corrected_fields(spark, log_df).collect()) == [
        (3, 1, "score.previousSetsScore[2].tieBreakScore.pointsA", None, "7"),
        (3, 1, "seqNum", "1", None),
        (4, 3, "score.previousSetsScore[2].tieBreakScore.pointsA", "7", None),
        (4, 3, "seqNum", None, "1"),
    ]


def deliver(data_dir, name: str, *record_ids: int) -> None:
    """Append records to the feed, each arriving ``record_id // 10`` days after ``START``."""
    rows = [
        (n, "s", START + timedelta(days=n // 10), None, None, "") for n in record_ids
    ]
    write_parquet(
        data_dir / f"feed_records.parquet/{name}.parquet", rows, schema.FEED_SCHEMA
    )


def test_compaction_rewrites_only_closed_partitions_that_changed(spark, tmp_path):
    def compact_and_list_files() -> list[set]:
        compact_raw_lake(spark, tmp_path, tmp_path, rows_per_file=2)
        return [
            set(partition.glob("*.parquet"))
            for partition in sorted(tmp_path.glob("lake/arrival_date=*"))
        ]

    deliver(tmp_path, "first", 1, 1, 2, 3, 10, 10, 20, 20)
    files_before = compact_and_list_files()
    assert list(map(len, files_before)) == [2, 1, 1]
    deliver(tmp_path, "late", 10, 11)
    assert [old == new for old, new in zip(files_before, compact_and_list_files())] == [
        True,
        False,
        True,
    ]
    lake_df = spark.read.parquet(f"{tmp_path}/lake")
    assert collect_column(lake_df, "record_id", "record_id") == [
        1,
        2,
        3,
        10,
        11,
        20,
        20,
    ]


@pytest.mark.parametrize("nth", [1, 3, 5, 7])
def test_interrupted_compaction_recovers_without_data_loss_or_duplication(
    spark, tmp_path, monkeypatch, nth
):
    original_move = SharedPath.move_to
    move_counter = count(1)

    def fail_on_nth_move(path: SharedPath, target: SharedPath) -> None:
        if next(move_counter) == nth:
            raise InterruptedError("stopped")
        original_move(path, target)

    deliver(tmp_path, "first", 1, 2, 10)
    stream_land_raw(spark, tmp_path, tmp_path)
    deliver(tmp_path, "second", 2, 20, 20)
    monkeypatch.setattr(SharedPath, "move_to", fail_on_nth_move)
    with pytest.raises(Exception, match="stopped"):
        compact_raw_lake(spark, tmp_path, tmp_path)
    lake_df = compact_raw_lake(spark, tmp_path, tmp_path)
    assert collect_column(lake_df, "record_id", "record_id") == [1, 2, 10, 20, 20]
