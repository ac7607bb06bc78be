"""Window functions over sequences too long for a single task.

Rows are range-partitioned into segments at sampled quantiles of the sort order, so neither gaps
in the ids nor long runs of ties in the leading columns cause skew. The segment boundaries affect
only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rallylog.operators.projections import with_column_evaluated_once
from rallylog.operators.steps import Step
from rallylog.scratch import stage

SEGMENT_ROWS_SETTING = "spark.rallylog.segmentRows"
DEFAULT_SEGMENT_ROWS = 50_000
# Maximum length of an unsegmented sequence, regardless of the number of cores.
MAX_WHOLE_ROWS = 1_000_000

# Segments grow beyond the configured size rather than exceed this count. This bounds the size of
# the sample, the boundary list and the broadcast carries, regardless of input size.
MAX_SEGMENTS = 16_384
_SAMPLES_PER_SEGMENT = 32

_SEQUENCE = "_sequence"
_SEGMENT = "_segment"
_POSITION = "_position"
_CARRY = "_carry"


class SegmentBoundaries(NamedTuple):
    positions: DataFrame
    segments: int


def segment_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a long sequence."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def segment_count(spark: SparkSession, rows: int) -> int:
    """Return the number of segments for the given row count."""
    return min(MAX_SEGMENTS, math.ceil(rows / segment_rows(spark)))


def split_threshold(spark: SparkSession, rows: int) -> int:
    """Return the length above which a sequence should be split, given the total row count.

    Splitting requires a second pass, which is not worthwhile for a sequence that fits within one
    core's share of the input. If the session sets a segment size, all longer sequences are split.
    """
    if spark.conf.get(SEGMENT_ROWS_SETTING, None) is not None:
        return segment_rows(spark)
    rows_per_core = rows // spark.sparkContext.defaultParallelism
    return max(DEFAULT_SEGMENT_ROWS, min(rows_per_core, MAX_WHOLE_ROWS))


def scan_unsegmented(
    rows: DataFrame, key: str, order: Sequence[str], steps: Mapping[str, Step]
) -> DataFrame:
    """Add one column per step, processing each sequence in a single task."""
    window = Window.partitionBy(key).orderBy(*order)
    return rows.withColumns({name: step.over(window) for name, step in steps.items()})


def scan_segments(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    steps: Mapping[str, Step],
    boundary_cache: dict[str, SegmentBoundaries],
) -> DataFrame:
    """Compute the same result as :func:`scan_unsegmented`, spreading long sequences across tasks.

    Supports up to ``MAX_SEGMENTS`` sequences, which produce at most twice as many carries.
    Boundaries are stored in ``boundary_cache`` for later scans of these rows in the same order.
    """
    rows = stage(rows)
    position = F.struct(key, *order)
    cache_key = rows.select(key, *order).schema.simpleString()
    if cache_key not in boundary_cache:
        total = rows.count()
        if (num_segments := segment_count(rows.sparkSession, total)) < 2:
            return scan_unsegmented(rows, key, order, steps)
        boundary_cache[cache_key] = SegmentBoundaries(
            _sample_boundaries(rows, position, total, num_segments), num_segments
        )
    boundaries_df, num_segments = boundary_cache[cache_key]

    # Wrap the key in a struct to make the join null-safe.
    rows = rows.withColumns({_SEQUENCE: F.struct(key), _POSITION: position})
    rows = _with_segments(rows, boundaries_df.scalar(), num_segments)
    segment_window = Window.partitionBy(_SEGMENT, key).orderBy(*order)
    carries_df = _compute_carries(rows, segment_window, steps)

    result_cols = {
        name: step.complete(segment_window, F.col(_CARRY)[name])
        for name, step in steps.items()
    }
    return (
        rows.repartitionById(num_segments, _SEGMENT)
        .join(F.broadcast(carries_df), [_SEQUENCE, _SEGMENT], "left")
        .withColumns(result_cols)
        .drop(_SEQUENCE, _SEGMENT, _POSITION, _CARRY)
    )


def _compute_carries(
    rows: DataFrame, segment_window: WindowSpec, steps: Mapping[str, Step]
) -> DataFrame:
    """Return one row per segment with the state each step needs from the rest of the sequence."""
    contributions = [
        step.contribution(segment_window).alias(name) for name, step in steps.items()
    ]
    summaries = [
        step.summarize(F.col(name), F.col(_POSITION)).alias(name)
        for name, step in steps.items()
    ]
    sequence_window = Window.partitionBy(_SEQUENCE).orderBy(_SEGMENT)
    carries = [
        step.carry(F.col(name), sequence_window).alias(name)
        for name, step in steps.items()
    ]
    return (
        rows.select(_SEQUENCE, _SEGMENT, _POSITION, *contributions)
        .groupBy(_SEGMENT, _SEQUENCE)
        .agg(*summaries)
        .select(_SEQUENCE, _SEGMENT, F.struct(*carries).alias(_CARRY))
    )


def _sample_boundaries(
    rows: DataFrame, position: Column, total: int, num_segments: int
) -> DataFrame:
    """Return one row with ``cuts``, sorted boundaries that split ``rows`` into near-equal segments.

    The result is staged so that every pass and every retry sees the same boundaries.
    """
    sample_df = rows.sample(
        min(1.0, _SAMPLES_PER_SEGMENT * num_segments / total), seed=0
    )
    sorted_sample_df = sample_df.agg(
        F.sort_array(F.collect_list(position)).alias("sample")
    )

    def quantile(index: Column) -> Column:
        return F.get("sample", (index / num_segments * F.size("sample")).cast("int"))

    boundaries = F.transform(F.sequence(F.lit(1), F.lit(num_segments - 1)), quantile)
    return stage(sorted_sample_df.select(boundaries.alias("cuts")))


def _with_segments(rows: DataFrame, boundaries: Column, num_segments: int) -> DataFrame:
    """Add each row's segment id, the number of boundaries at or before it, using binary search.

    Each search step is a separate projection, because Spark compiles projections but interprets
    lambdas. A single inlined expression would triple in size with every step.
    """
    rows = rows.withColumn(_SEGMENT, F.lit(0))
    for bit in reversed(range((num_segments - 1).bit_length())):
        candidate = F.col(_SEGMENT) + (1 << bit)
        boundary_reached = F.try_element_at(boundaries, candidate) <= F.col(_POSITION)
        rows = rows.withColumn(
            _SEGMENT, F.when(boundary_reached, candidate).otherwise(F.col(_SEGMENT))
        )
    return with_column_evaluated_once(rows, _SEGMENT, F.col(_SEGMENT))
