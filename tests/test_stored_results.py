"""Tests for batch job outputs, idempotent reruns and recovery after interruption."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rallylog import schema
from rallylog.jobs import JOBS
from rallylog.plans.corrections import merge_feed_into_log, refresh_serve_numbers
from rallylog.plans.loading import (
    ingest_new_exports,
    land_raw_events,
    read_event_csv_typed,
)
from rallylog.plans.outcomes import SERVE_NUMBER_COLUMNS, one_hot_seen_values
from rallylog.plans.points import points_table
from rallylog.plans.publishing import run_all
from rallylog.plans.validation import enforce_contract
from rallylog.sources.inputs import find_archive, read_feed, read_log
from tests.support import (
    FAULT,
    LET,
    START,
    assert_same_rows,
    collect_column,
    uncommit_last_batch,
    make_df,
    format_event_time,
    make_log,
    make_point,
    make_serve,
    setting,
    shuffled_bytes,
    run_reference_sql,
    stop_at_commit,
    write_export,
)


@pytest.mark.parametrize(
    "job, commit",
    [
        ("run_all", 2),
        ("publish_match_tables", 3),
        ("enforce_contract", 2),
        ("land_raw_events", 1),
        ("merge_feed_into_log", 2),
        ("refresh_serve_numbers", 2),
        ("refresh_serve_numbers", 4),
    ],
)
def test_reruns_after_interruption_are_idempotent(
    spark, messy_data, tmp_path, job, commit
):
    with stop_at_commit(commit), pytest.raises(InterruptedError):
        JOBS[job](spark, messy_data, tmp_path)
    for _ in range(2):
        assert_same_rows(
            JOBS[job](spark, messy_data, tmp_path), run_reference_sql(messy_data, job)
        )


@pytest.mark.parametrize("job", ["land_raw_events", "run_all", "publish_match_tables"])
def test_plain_parquet_read_returns_same_rows_after_rerun(
    spark, messy_data, tmp_path, job
):
    JOBS[job](spark, messy_data, tmp_path)
    tables = {
        path: spark.read.parquet(str(path)).toArrow() for path in tmp_path.iterdir()
    }
    JOBS[job](spark, messy_data, tmp_path)
    for path, expected in tables.items():
        # Exclude row_id: for an extracted archive it is derived from a temporary file path.
        columns = [name for name in expected.column_names if name != "row_id"]
        assert_same_rows(
            spark.read.parquet(str(path)).select(columns), expected.select(columns)
        )
    assert len(list(tmp_path.glob("_replaced/*"))) == len(tables) > 0


def test_redelivered_file_is_accepted_once(spark, tmp_path):
    for month in (1, 2, 3):
        write_export(
            tmp_path / f"in/export-2025-0{month}-06.csv", [(7, 1, FAULT), (7, 2, LET)]
        )
    verdicts = enforce_contract(spark, tmp_path / "in").collect()
    assert len({row.row_id for row in verdicts}) == len(verdicts) == 6
    accepted = [
        (row.message_id, row.row_id.file[-9:])
        for row in verdicts
        if row[-1] == "accepted"
    ]
    assert sorted(accepted) == [(1, "03-06.csv"), (2, "03-06.csv")]
    with_path_df = JOBS["read_event_csv"](spark, tmp_path / "in", with_path=True)
    assert with_path_df.select("file").distinct().count() == 3


@pytest.mark.parametrize("source", ["", "match.csv"])
def test_repeated_and_invalid_indexes_do_not_drop_or_duplicate_records(
    spark, tmp_path, source
):
    (tmp_path / "match.csv").write_text(
        ",a,b,c\n" + "0,7,1,{}\n" * 2 + "x,7,2,{}\n" * 2
    )
    verdicts = collect_column(
        enforce_contract(spark, tmp_path / source), "verdict", "message_id", "row_id"
    )
    assert verdicts == ["duplicate_key", "accepted"] * 2


def test_reloading_a_date_overwrites_only_its_partition(spark, tmp_path):
    monday = make_serve(timestamp=format_event_time(0))
    tuesday = make_serve(timestamp="2025-01-06T23:30:00.000-05:00")
    land_raw_events(
        spark, make_log(spark, {1: [monday, tuesday, make_serve()]}), tmp_path
    )
    lake_df = land_raw_events(spark, make_log(spark, {2: [tuesday]}), tmp_path)
    assert set(lake_df.select("match_id", "event_date").collect()) == {
        (1, date(2025, 1, 6)),
        (2, date(2025, 1, 7)),
        (1, None),
    }
    assert len(list(tmp_path.glob("lake/event_date=*"))) == 3


@pytest.mark.parametrize("job", [merge_feed_into_log, refresh_serve_numbers])
def test_out_of_order_feed_batches_match_reference(spark, messy_data, tmp_path, job):
    feed = read_feed(spark, messy_data)
    is_early = F.col("arrived_at") < START + timedelta(hours=10)
    job(spark, messy_data, tmp_path, feed=feed.where(~is_early))
    result_df = job(spark, messy_data, tmp_path, feed=feed.where(is_early)).drop(
        "outcome"
    )
    assert_same_rows(
        result_df, run_reference_sql(messy_data, job.__name__).select(result_df.columns)
    )


def test_merge_shuffles_payloads_of_unaffected_matches_once(
    spark, tmp_path, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_parquet(writer, path),
    )
    large_event = make_serve(reason="x" * 2000)
    log = make_log(spark, {match_id: [large_event] * 5 for match_id in range(128, 228)})
    boundary_keys = enumerate(
        (match_id, n) for match_id in (128, 227) for n in range(1, 6)
    )
    feed = make_df(
        spark,
        [(n, "s", START, *key, "{}") for n, key in boundary_keys],
        schema.FEED_SCHEMA,
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        merged_df = merge_feed_into_log(spark, log, tmp_path, feed=feed)
        assert (
            500 * 2000
            < sum(map(shuffled_bytes, [*written_dfs, merged_df]))
            < 1.3 * 500 * 2000
        )
    assert dict(merged_df.groupBy("outcome").count().collect()) == {
        "kept": 490,
        "updated": 10,
    }


def test_heavily_duplicated_message_keeps_latest_parseable_payload(
    spark, short_segments
):
    # The truncated JSON payload is synthetic test data.
    payloads = list(
        enumerate([*(json.dumps({"seqNum": n}) for n in range(400)), '{"seqNum":'])
    )
    log = make_df(
        spark,
        [
            (n, 1, message_id, payload)
            for message_id in (1, 2)
            for n, payload in payloads
        ],
        schema.LOG_SCHEMA,
    )
    resent_rows = [
        (1000 * message_id + n, "s", START, 1, message_id, payload)
        for message_id in (2, 3)
        for n, payload in payloads
    ]
    merged_df = merge_feed_into_log(
        spark, log, feed=make_df(spark, resent_rows, schema.FEED_SCHEMA)
    )
    outcomes = enumerate(["kept", "unchanged", "inserted"], start=1)
    assert sorted(merged_df.collect()) == [
        (1, n, '{"seqNum": 399}', outcome) for n, outcome in outcomes
    ]


def test_refresh_rewrites_only_affected_matches(spark, tmp_path):
    log = make_log(spark, {1: [FAULT, LET, make_point("TeamA")], 5000: [FAULT]})
    refresh_serve_numbers(
        spark, log, tmp_path, feed=make_df(spark, [], schema.FEED_SCHEMA)
    )
    existing_dirs = set(tmp_path.glob("serve_numbers/changes-*"))
    correction_df = make_df(
        spark, [(1, "s", START, 1, 1, json.dumps(make_serve()))], schema.FEED_SCHEMA
    )
    refreshed_df = refresh_serve_numbers(spark, log, tmp_path, feed=correction_df)
    assert sorted(refreshed_df.collect()) == [
        (1, 2, "PointLet", 1, 1, True),
        (1, 3, "PointScored", 2, 1, True),
        (5000, 1, "PointFault", 1, 1, False),
    ]
    (new_dir,) = set(tmp_path.glob("serve_numbers/changes-*")) - existing_dirs
    assert {row.match_id for row in spark.read.parquet(str(new_dir)).collect()} == {1}


def test_each_export_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_export(
        input_dir / "export-1.csv", [(7, 1, FAULT), (7, 2, LET)], modified=2_000_000_000
    )
    ingest_new_exports(spark, input_dir, output_dir)
    uncommit_last_batch(output_dir)
    write_export(
        input_dir / "late" / "export-2.csv", [(7, 2, FAULT)], modified=1_000_000_000
    )
    ingest_new_exports(spark, input_dir, output_dir)
    write_export(input_dir / "export-1.csv", [(8, 1, FAULT)])
    assert sorted(ingest_new_exports(spark, input_dir, output_dir).collect()) == [
        (7, 1, json.dumps(FAULT), 1, 1),
        (7, 2, json.dumps(LET), 1, 2),
    ]


def test_out_of_order_archive_ingestion_is_idempotent(spark, messy_data, tmp_path):
    archive = find_archive(spark, messy_data)
    ingest_new_exports(spark, archive.where(F.col("delivered_at") > START), tmp_path)
    for _ in range(2):
        events = ingest_new_exports(spark, archive, tmp_path)
        assert_same_rows(events, run_reference_sql(messy_data, "ingest_new_exports"))


def test_rejected_records_preserve_raw_ids(spark, tmp_path):
    write_export(tmp_path / "in" / "3.csv", [("0017", 1, LET), ("17.0", "n/a", LET)])
    read_event_csv_typed(spark, tmp_path / "in", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/records").collect() == [
        (3, 0, 17, 1, json.dumps(LET))
    ]
    (rejected,) = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert (rejected.sent_match_id, rejected.sent_message_id) == ("17.0", "n/a")
    assert rejected.status == "bad_match_id"
    assert rejected.file.endswith("/3.csv")


def test_run_all_writes_serves_and_scores_from_csv_directory(spark, tmp_path):
    score = {"previousSetsScore": [{"gamesA": 6, "gamesB": 6}]}
    write_export(tmp_path / "in" / "10.csv", [(1, 5, make_point("TeamA", score=score))])
    write_export(tmp_path / "in" / "9.csv", [(1, 5, FAULT)])
    run_all(spark, tmp_path / "in", tmp_path)
    serves_df = spark.read.parquet(f"{tmp_path}/serves")
    assert serves_df.columns == list(SERVE_NUMBER_COLUMNS)
    assert collect_column(serves_df, "serve_number", "serve_id") == [1, 2]
    assert spark.read.parquet(f"{tmp_path}/scores").collect() == [
        (1, 5, 2, [(6, 6, None)], 0, 1)
    ]


def test_accepted_table_is_valid_input_and_quarantine_preserves_payloads(
    spark, messy_data, tmp_path
):
    verdicts = enforce_contract(spark, messy_data, tmp_path).select("row_id", "verdict")
    validated_df = read_log(spark, messy_data).join(verdicts, "row_id")
    is_accepted = "verdict = 'accepted'"
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine_df,
        validated_df.where(f"NOT {is_accepted}").select(quarantine_df.columns),
    )
    expected_df = points_table(spark, validated_df.where(is_accepted).drop("verdict"))
    assert_same_rows(points_table(spark, tmp_path / "accepted"), expected_df)


def test_one_hot_indicators_are_written_as_named_columns(spark, tmp_path):
    log = make_log(
        spark, {1: [make_point("TeamB"), make_point("teamb"), make_point("a.b"), LET]}
    )
    one_hot_seen_values(spark, log, tmp_path)
    second_row = (
        spark.read.parquet(f"{tmp_path}/indicators")
        .where("row_id = 1")
        .first()
        .asDict()
    )
    assert list(second_row.items())[3:] == [
        ("eventElementType_PointLet", 0),
        ("eventElementType_PointScored", 1),
        ("details_scoredBy_TeamB", 0),
        ("details_scoredBy_a.b", 0),
        ("details_scoredBy_teamb#2", 1),
    ]
