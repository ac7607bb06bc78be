"""Parse the live feed from a Kafka topic.

Each message value is a JSON envelope with ``match_id``, ``message_id`` and a string-encoded
``match_element``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog.operators.documents import inspect_documents
from rallylog.schema import LONG, TEXT, build_struct

_ENVELOPE_SCHEMA = build_struct(match_id=LONG, message_id=LONG, match_element=TEXT)
# A record id packs the offset into its high bits and the partition number into this many low bits.
_PARTITION_BITS = 16


def feed_from_kafka(messages: DataFrame) -> DataFrame:
    """Convert one topic's messages from Spark's ``kafka`` source to a feed for the streaming jobs.

    The topic should use ``LogAppendTime`` timestamps, which become ``arrived_at``. A value that is
    not a valid envelope is kept as raw text in a record with null ids, so it gets quarantined.
    """
    decoded = messages.withColumn(
        "text", F.make_valid_utf8(F.col("value").cast("string"))
    )
    envelope = F.col("document")
    payload = F.when(envelope.isNull(), F.col("text")).otherwise(
        envelope["match_element"]
    )
    return inspect_documents(decoded, "text", _ENVELOPE_SCHEMA).select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "record_id"
        ),
        F.concat_ws("-", "topic", "partition").alias("shard"),
        F.col("timestamp").alias("arrived_at"),
        "document.match_id",
        "document.message_id",
        payload.alias("match_element"),
    )
