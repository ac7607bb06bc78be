"""Monitor the feed: latency per shard and activity sessions per match.

Each micro-batch is merged into the stored table, so late records are never dropped and no state is
kept in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylog.plans.events import get_field, with_documents
from rallylog.schema import FEED_ORDER
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, stream_feed
from rallylog.sources.keyed import KeyedTable
from rallylog.streaming.runner import for_each_batch, for_each_deduplicated_batch

LATENCY_WINDOW_SECONDS = 300
LATE_AFTER_MS = 60_000
SESSION_GAP_SECONDS = 300

_GAP_MICROS = SESSION_GAP_SECONDS * 1_000_000
_LATENCY_SCHEMA = """start_micros bigint, shard string, window_start timestamp, records bigint,
    unreadable bigint, late bigint, mean_delay_ms double, max_delay_ms double, timed bigint"""
_SESSIONS_SCHEMA = """match_id bigint, end_micros bigint, first_arrived_at timestamp,
    last_arrived_at timestamp, deliveries bigint, last_message_id bigint"""


def stream_feed_latency(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track volume, unreadable records and delay per shard and five-minute window in ``latency``.

    Delay is arrival time minus event time, and can be negative due to clock skew.
    """
    parsed = with_documents(stream_feed(spark, source, files_per_batch), "event_time")
    delay_ms = (
        F.unix_micros("arrived_at") - F.unix_micros(get_field("event_time"))
    ) / 1000
    record_metrics = parsed.select(
        *FEED_ORDER,
        _window_start(LATENCY_WINDOW_SECONDS * 1_000_000).alias("start_micros"),
        "shard",
        F.lit(1).alias("records"),
        F.col("match_element").isNull().cast("int").alias("unreadable"),
        (delay_ms > LATE_AFTER_MS).eqNullSafe(True).cast("int").alias("late"),
        delay_ms.alias("mean_delay_ms"),
        delay_ms.alias("max_delay_ms"),
        delay_ms.isNotNull().cast("int").alias("timed"),
    )
    folder = resolve_output_folder(spark, output)
    latency = KeyedTable(
        spark, f"{folder}/latency", _LATENCY_SCHEMA, ["start_micros", "shard"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        combined = latency.lookup(batch).unionByName(batch, allowMissingColumns=True)
        total_delay = F.sum(F.col("mean_delay_ms") * F.col("timed"))
        window_metrics = combined.groupBy(latency.key).agg(
            F.timestamp_micros("start_micros").alias("window_start"),
            *[
                F.sum(name).alias(name)
                for name in ("records", "unreadable", "late", "timed")
            ],
            F.try_divide(total_delay, F.sum("timed")).alias("mean_delay_ms"),
            F.max("max_delay_ms").alias("max_delay_ms"),
        )
        latency.upsert(window_metrics, batch_id)

    for_each_deduplicated_batch(record_metrics, process_batch, folder, every)
    return latency.read().drop("start_micros", "timed")


def stream_feed_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each match's records into ``sessions``; a gap of over five minutes ends a session.

    Spark's session windows emit a session only after it closes, and process a whole match in one
    task. Instead, each batch is pre-aggregated into tumbling windows the length of the session gap.
    No window can contain a session boundary, and a match has at most 288 per day. The windows are
    then merged with the stored sessions they could extend.
    """
    records = stream_feed(spark, source, files_per_batch).dropna(subset="match_id")
    arrivals = records.select(
        "match_id",
        _window_start(_GAP_MICROS).alias("slot"),
        F.col("arrived_at").alias("first_arrived_at"),
        F.col("arrived_at").alias("last_arrived_at"),
        F.lit(1).alias("deliveries"),
        F.col("message_id").alias("last_message_id"),
    )
    folder = resolve_output_folder(spark, output)
    sessions = KeyedTable(
        spark, f"{folder}/sessions", _SESSIONS_SCHEMA, ["match_id", "end_micros"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = stage(_aggregate_sessions(batch, "slot"))
        min_end_micros = F.unix_micros(F.min("first_arrived_at")) - _GAP_MICROS
        affected = sessions.since(
            partial_sessions.groupBy("match_id").agg(min_end_micros.alias("end_micros"))
        )
        sessions.upsert(
            _merge_sessions(affected.unionByName(partial_sessions)),
            batch_id,
            outdated=affected,
        )

    for_each_batch(arrivals, process_batch, folder, every)
    return sessions.read().drop("end_micros")


def _window_start(window_micros: int) -> Column:
    arrival_micros = F.unix_micros("arrived_at")
    return arrival_micros - F.pmod(arrival_micros, F.lit(window_micros))


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    window = Window.partitionBy("match_id").orderBy("first_arrived_at")
    previous_end = F.max("end_micros").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_arrived_at") - previous_end
    flagged = partial_sessions.withColumn("after_break", gap_micros > _GAP_MICROS)
    sessionized = flagged.withColumn("session", F.count_if("after_break").over(window))
    return _aggregate_sessions(sessionized, "session")


def _aggregate_sessions(partial_sessions: DataFrame, group_col: str) -> DataFrame:
    aggregated = partial_sessions.groupBy("match_id", group_col).agg(
        F.unix_micros(F.max("last_arrived_at")).alias("end_micros"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_message_id").alias("last_message_id"),
    )
    return aggregated.drop(group_col)
