"""Tests for table storage and scratch directories."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rallylog.files import SharedPath
from rallylog.scratch import IterationCheckpointer, scratch_folder, scratch_scope, stage
from rallylog.sources.keyed import KeyedTable, build_key_range_filter
from rallylog.sources.tables import (
    append_batch,
    read_table,
    replace_partitions,
    replace_table,
)
from tests.support import make_df, stop_at_commit

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
DATED_SCHEMA = "value bigint, day date"
KEYED_SCHEMA = "match_id bigint, message_id bigint, text string"


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def keyed(spark, table_dir: Path) -> KeyedTable:
    return KeyedTable(spark, table_dir, KEYED_SCHEMA, ["match_id", "message_id"])


def test_replace_partitions_overwrites_only_incoming_partitions(spark, tmp_path):
    path = f"{tmp_path}/table"
    replace_partitions(
        make_df(spark, [(1, MONDAY), (2, TUESDAY), (3, None)], DATED_SCHEMA),
        path,
        "day",
    )
    replace_partitions(
        make_df(spark, [(4, TUESDAY), (5, None)], DATED_SCHEMA), path, "day"
    )
    assert collect_sorted_rows(spark.read.parquet(path)) == [
        (1, MONDAY),
        (4, TUESDAY),
        (5, None),
    ]
    (backup_dir,) = tmp_path.glob("_replaced/*")
    assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == [
        (2, TUESDAY),
        (3, None),
    ]


def test_replace_table_supports_self_overwrite_and_preserves_data_on_failure(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    df = replace_table(
        replace_table(spark.range(2), path).selectExpr("id + 10 AS id"), path
    )
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            df.select(F.raise_error("stopped").cast("long").alias("id")), path
        )
    assert collect_sorted_rows(spark.read.parquet(path)) == [(10,), (11,)]
    assert {entry.name for entry in tmp_path.iterdir()} == {"table", "_replaced"}


def test_replayed_batch_is_skipped_and_stale_batch_id_is_rejected(spark, tmp_path):
    table = keyed(spark, tmp_path / "keyed")
    append_path = f"{tmp_path}/appended"
    for write in (
        table.upsert,
        lambda df, batch_id: append_batch(df, append_path, batch_id),
    ):
        for message_id, batch_id in enumerate((0, 1, 1)):
            write(make_df(spark, [(1, message_id, "")], KEYED_SCHEMA), batch_id)
        with pytest.raises(ValueError, match="ahead of the stream"):
            write(make_df(spark, [], KEYED_SCHEMA), 0)
    expected = [(1, 0, ""), (1, 1, "")]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_table(spark, append_path, KEYED_SCHEMA))
        == expected
    )


def test_empty_and_missing_tables(spark, tmp_path):
    empty_df = replace_partitions(
        make_df(spark, [], DATED_SCHEMA), f"{tmp_path}/empty", "day"
    )
    assert empty_df.columns == ["value", "day"]
    assert (
        collect_sorted_rows(empty_df)
        == collect_sorted_rows(keyed(spark, tmp_path / "new").read())
        == []
    )


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, tmp_path) / "note"
    path.publish_text("é")
    with pytest.raises(FileExistsError):
        path.publish_text("other")
    assert path.read_text() == "é"


def test_upsert_interrupted_before_commit_leaves_table_unchanged(spark, tmp_path):
    table = keyed(spark, tmp_path)
    table.upsert(make_df(spark, [(1, 1, "old")], KEYED_SCHEMA))
    snapshot_df = table.read()
    with stop_at_commit(1), pytest.raises(InterruptedError):
        table.upsert(make_df(spark, [(1, 1, "lost")], KEYED_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 1, "old")]
    table.upsert(make_df(spark, [(1, 1, "new")], KEYED_SCHEMA))
    assert collect_sorted_rows(KeyedTable.open(spark, tmp_path).read()) == [
        (1, 1, "new")
    ]
    assert collect_sorted_rows(snapshot_df) == [(1, 1, "old")]
    assert len(table.superseded()) == 1


def test_upsert_write_size_stays_bounded_as_history_grows(spark, tmp_path):
    rng, table = Random(0), keyed(spark, tmp_path)
    expected = {(1000 * n, 1): str(rng.random()) for n in range(20_000)}
    table.upsert(
        make_df(spark, [(*key, text) for key, text in expected.items()], KEYED_SCHEMA)
    )
    (initial_dir,) = dir_sizes = {
        path: SharedPath(spark, path).size() for path in tmp_path.glob("changes-*")
    }
    for _ in range(24):
        *upserted_keys, deleted_key = [(500 * n, 1) for n in rng.sample(range(30), 4)]
        rows = [(*key, str(rng.random())) for key in upserted_keys]
        table.upsert(
            make_df(spark, rows, KEYED_SCHEMA),
            outdated=make_df(spark, [(*deleted_key, ""), rows[0]], KEYED_SCHEMA),
        )
        expected |= {row[:2]: row[2] for row in rows}
        expected.pop(deleted_key, None)
        change_dirs = list(tmp_path.glob("changes-*"))
        new_dir_sizes = {
            path: SharedPath(spark, path).size()
            for path in change_dirs
            if path not in dir_sizes
        }
        dir_sizes |= new_dir_sizes
        assert sum(new_dir_sizes.values()) < dir_sizes[initial_dir] / 20
        assert len(change_dirs) <= 16
    assert initial_dir.exists()
    assert {row[:2]: row[2] for row in table.read().collect()} == expected


def test_keyed_table_supports_key_lookups_and_range_scans(spark, tmp_path):
    table = keyed(spark, tmp_path)
    rows = [(-9, 1, "a"), (1, -4, "b"), (1, 2**40, "c"), (2, 1, "d")]
    table.upsert(make_df(spark, rows, KEYED_SCHEMA))
    keys_df = make_df(spark, [(1, 0, ""), (2, 1, "")], KEYED_SCHEMA)
    assert collect_sorted_rows(table.lookup(keys_df)) == rows[3:]
    assert collect_sorted_rows(table.since(keys_df)) == rows[2:]
    assert collect_sorted_rows(table.since(keys_df.select("match_id"))) == rows[1:]


def test_lookup_accepts_narrower_key_types(spark, tmp_path):
    table = keyed(spark, tmp_path)
    table.upsert(make_df(spark, [(1, 1, "a"), (2, 1, "b")], KEYED_SCHEMA))
    keys_df = make_df(spark, [(2, 1)], "match_id int, message_id int")
    assert collect_sorted_rows(table.lookup(keys_df)) == [(2, 1, "b")]


def test_key_range_filter_prunes_other_matches_and_earlier_messages(spark):
    keys_df = make_df(
        spark, [(9999, 70_000, ""), (500_000, 3, ""), (500_010, 2, "")], KEYED_SCHEMA
    )
    out_of_range_df = make_df(spark, [(9999, 3, ""), (400_000, 2, "")], KEYED_SCHEMA)
    assert collect_sorted_rows(
        keys_df.union(out_of_range_df).where(build_key_range_filter(keys_df))
    ) == collect_sorted_rows(keys_df)


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.stage(spark.range(2))
    assert checkpointer.stage(first_df.union(first_df)).count() == 4
    assert not SharedPath(spark, first_df.inputFiles()[0]).exists()


def test_stage_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(2)).inputFiles())


def test_scratch_scope_deletes_only_paths_created_in_scope(spark):
    outer_df = stage(spark.range(2))
    with scratch_scope():
        scoped_dir = SharedPath(spark, scratch_folder(spark))
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert outer_df.count() == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
