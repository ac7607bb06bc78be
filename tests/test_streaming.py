"""Test that streaming job output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rallylog.jobs import JOBS
from rallylog.schema import FEED_SCHEMA, FEED_ORDER
from rallylog.sources.kafka import feed_from_kafka
from rallylog.sources.keyed import KeyedTable
from tests.support import (
    FAULT,
    LET,
    START,
    make_arrival,
    make_arrow_table,
    assert_same_rows,
    collect_column,
    make_df,
    make_serve,
    run_reference_sql,
    stop_at_commit,
)

LIVE_JOBS = [name for name in JOBS if name.startswith("stream_")]
# These jobs depend on arrival order, so their batches must be delivered in that order.
ORDERED_JOBS = ["stream_enforce_contract", "stream_sequence_state"]
# (job, n): the job is interrupted just before the nth commit of a micro-batch.
RESTART_CASES = [
    ("stream_enforce_contract", 2),
    ("stream_enforce_contract", 3),
    ("stream_enforce_contract", 4),
    ("stream_feed_latency", 2),
    ("stream_feed_sessions", 1),
    ("stream_live_scoreboard", 2),
    ("stream_match_totals", 2),
    ("stream_sequence_state", 2),
    ("stream_sequence_state", 3),
    ("stream_serves_table", 2),
    ("stream_serves_table", 3),
]


class LiveFeed:
    """Test harness that writes feed files incrementally and runs a streaming job on them."""

    def __init__(self, spark, job: str, messy_data: str, data_dir: Path):
        self.records = pq.read_table(f"{messy_data}/feed_records.parquet")
        self.output = data_dir / "output"
        self._feed = data_dir / "feed_records.parquet"
        self._feed.mkdir()
        shutil.copy(f"{messy_data}/keystrokes.parquet", data_dir)
        self.run = lambda **options: JOBS[job](
            spark, str(data_dir), str(self.output), **options
        )

    def pieces(self, num_batches: int, in_order: bool) -> list[pa.Table]:
        """Split the feed into batches of roughly equal size.

        If `in_order` is set, sort by arrival order and place each batch boundary between a
        record and its redelivery.
        """
        records, num_rows = self.records, self.records.num_rows
        boundaries = [num_rows * n // num_batches for n in range(1, num_batches)]
        if in_order:
            records = records.sort_by([(name, "ascending") for name in FEED_ORDER])
            ids = records["record_id"].to_pylist()
            boundaries = [
                next(i for i in range(boundary, num_rows) if ids[i] == ids[i - 1])
                for boundary in boundaries
            ]
        return [
            records[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, num_rows])
        ]

    def deliver(self, batch: pa.Table) -> None:
        staging_path = self._feed / ".draft"
        pq.write_table(batch, staging_path)
        staging_path.rename(self._feed / f"{len(list(self._feed.iterdir()))}.parquet")


def make_let_records(*records: tuple[int, int, int]) -> pa.Table:
    """Build let records for one match from (record ID, arrival day offset, message ID) tuples."""
    payload = json.dumps(LET)
    rows = [
        (record_id, "s", START + timedelta(days=day), 1, message_id, payload)
        for record_id, day, message_id in records
    ]
    return make_arrow_table(rows, FEED_SCHEMA)


@pytest.fixture
def live(spark, job, messy_data, tmp_path) -> LiveFeed:
    return LiveFeed(spark, job, messy_data, tmp_path)


@pytest.mark.parametrize("job", [*ORDERED_JOBS, "stream_feed_latency"])
def test_bulk_redeliveries_do_not_change_output(live, job, messy_data):
    first, second = live.pieces(2, in_order=True)
    live.deliver(first)
    live.run()
    for batch in (first, second, second.take([7] * 2000), second):
        live.deliver(batch)
    assert_same_rows(live.run(), run_reference_sql(messy_data, job))


@pytest.mark.parametrize("job, commit", RESTART_CASES)
def test_failure_between_table_commits_does_not_drop_or_duplicate_rows(
    live, job, commit, messy_data
):
    first, second = live.pieces(2, in_order=True)
    live.deliver(first)
    live.run()
    live.deliver(second)
    with stop_at_commit(commit), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        live.run()
    assert_same_rows(live.run(), run_reference_sql(messy_data, job))


@pytest.mark.parametrize("job", ["stream_feed_sessions", "stream_match_totals"])
def test_backlog_can_be_processed_one_file_per_micro_batch(live, job, messy_data):
    for batch in live.pieces(6, in_order=False):
        live.deliver(batch)
    assert_same_rows(live.run(files_per_batch=1), run_reference_sql(messy_data, job))
    assert len(list(live.output.glob("progress/commits/[0-9]*"))) == 6


@pytest.mark.parametrize("job", ["stream_sequence_state"])
def test_out_of_order_record_is_counted_as_dropped(live):
    for batch in (
        make_let_records((1, 2, 5)),
        make_let_records((2, 1, 4)),
        make_let_records((2, 1, 4), (3, 3, 6)),
    ):
        live.deliver(batch)
        result_df = live.run()
    assert collect_column(result_df, "dropped_before", "ordinal") == [0, 1]


@pytest.mark.parametrize("job", ["stream_serves_table"])
def test_appending_to_long_match_reads_only_trailing_rows(live, monkeypatch):
    events = [make_arrival(), *[make_serve(), FAULT] * 500]
    records = [
        (n, "s", START, 1, n, json.dumps(event)) for n, event in enumerate(events)
    ]
    live.deliver(make_arrow_table(records[:-3], FEED_SCHEMA))
    live.run()
    row_counts, original_since = [], KeyedTable.since

    def spy_since(table, start_keys):
        row_counts.append(original_since(table, start_keys).count())
        return original_since(table, start_keys)

    monkeypatch.setattr(KeyedTable, "since", spy_since)
    live.deliver(make_arrow_table(records[-3:], FEED_SCHEMA))
    assert collect_column(
        live.run().where("PointFault = 1"), "serveid", "serveid"
    ) == list(range(1, 501))
    assert sum(row_counts) == 4


@pytest.mark.parametrize(
    "job", ["stream_feed_latency", "stream_feed_sessions", "stream_enforce_contract"]
)
def test_running_query_keeps_record_five_days_late(spark, live):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(live.run, every="100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for batch in (
                make_let_records((1, 5, 1)),
                make_let_records((2, 6, 2)),
                make_let_records((3, 0, 3), (1, 5, 1)),
            ):
                live.deliver(batch)
                query.processAllAvailable()
            assert not query.lastProgress["stateOperators"]
        finally:
            query.stop()
    assert future.result().count() == 3


def test_kafka_messages_are_parsed_as_feed_records(spark, tmp_path):
    envelope = json.dumps(
        {"match_id": 7, "message_id": 1, "match_element": "{'seqNum': 1}"}
    )
    # The corrupt value is synthetic test data.
    messages = [
        (0, 5, envelope.encode()),
        (1, 5, envelope.encode()),
        (0, 6, b"\xff"),
        (1, 6, None),
    ]
    kafka_schema = (
        "topic string, timestamp timestamp, partition int, offset bigint, value binary"
    )
    topic_path = str(tmp_path / "topic")
    make_df(
        spark, [("scores", START, *message) for message in messages], kafka_schema
    ).write.parquet(topic_path)
    feed = feed_from_kafka(spark.readStream.schema(kafka_schema).parquet(topic_path))
    verdicts = JOBS["stream_enforce_contract"](spark, feed).orderBy("record_id")
    assert [row[1:] for row in verdicts.collect()] == [
        (7, 1, "accepted"),
        (7, 1, "resent"),
        (None, None, "unreadable"),
        (None, None, "unreadable"),
    ]
