"""Ordered sequences of rows, such as the events of each match, of any length."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylog.operators import segments
from rallylog.operators.steps import Step
from rallylog.operators.versions import keep_latest
from rallylog.scratch import stage


@dataclass(frozen=True, eq=False)
class Sequences:
    """Rows grouped by ``key`` and ordered by ``order`` (ascending, nulls first).

    Nearly all sequences are short. They are shuffled by key once, and every later window,
    deduplication and aggregation reuses that partitioning. The few that are too long for one
    task are held apart in ``long``, where the same calls run in ways that never gather a
    sequence in one place. :meth:`rows` puts the two parts together again.

    Rows with a null key form a sequence of their own. Rows that are equal in ``key`` and
    ``order`` may be taken in any order, so end ``order`` with a column that breaks ties.
    """

    key: str
    order: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None
    long_sizes: Mapping[object, int]
    cuts: dict[str, segments.SegmentBoundaries] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame, key: str, order: Sequence[str]) -> Sequences:
        """Count the rows per key, which runs a job, and set the long sequences apart.

        The count reads the key column only, so call this before any costly row-wise work, and
        stage ``rows`` first if they come out of a join or an aggregation.
        """
        sizes = _find_skewed_keys(rows, key)
        if not sizes:
            return cls(key, tuple(order), rows, None, sizes)
        return cls(key, tuple(order), *_split_skewed_rows(rows, key, sizes), sizes)

    def rows(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)

    def ordered_by(self, *order: str) -> Sequences:
        """The same sequences in another order."""
        return replace(self, order=order)

    def transform(self, function: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply a function that keeps the key and never combines rows of different keys."""
        return self._apply(function, function)

    def where(self, condition: Column | str) -> Sequences:
        return self.transform(lambda rows: rows.where(condition))

    def select(self, *columns: Column | str) -> Sequences:
        """Keep the key, the order and ``columns``."""
        return self.transform(lambda rows: rows.select(self.key, *self.order, *columns))

    def with_columns(self, **columns: Column) -> Sequences:
        return self.transform(lambda rows: rows.withColumns(columns))

    def aggregate(self, *by: Column | str, **aggregates: Column) -> Sequences:
        """One row per sequence, or per value of ``by`` in each sequence."""
        columns = [column.alias(name) for name, column in aggregates.items()]
        return self.transform(lambda rows: rows.groupBy(self.key, *by).agg(*columns))

    def scan(self, **steps: Step) -> Sequences:
        """Add a column for each step (see :mod:`rallylog.operators.steps`)."""
        return self._apply(
            lambda rows: segments.scan_unsegmented(rows, self.key, self.order, steps),
            lambda rows: segments.scan_segments(
                rows, self.key, self.order, steps, self.cuts
            ),
        )

    def latest(self, *version: str) -> Sequences:
        """Among rows equal in key and order keep the greatest ``version``, and drop its columns."""

        def in_place(rows: DataFrame) -> DataFrame:
            window = Window.partitionBy(self.key).orderBy(*self.order, *version)
            place = F.struct(*self.order)
            superseded = F.lead(place).over(window).eqNullSafe(place)
            return (
                rows.withColumn("_old", superseded)
                .where(~F.col("_old"))
                .drop("_old", *version)
            )

        def pre_aggregated(rows: DataFrame) -> DataFrame:
            return keep_latest(rows, (self.key, *self.order), version).drop(*version)

        return self._apply(in_place, pre_aggregated)

    def thinned(self, *version: str) -> Sequences:
        """Drop the rows that :meth:`latest` would, but from the long sequences only.

        After that, the rows that are equal in key and order are few enough for one task.
        """
        place = (self.key, *self.order)
        return self._apply(
            lambda rows: rows, lambda rows: keep_latest(rows, place, version)
        )

    def share_greatest(self, by: str, *columns: str) -> Sequences:
        """Give the rows of a sequence that are equal in ``by`` their greatest of each column."""

        def in_place(rows: DataFrame) -> DataFrame:
            window = Window.partitionBy(self.key, by)
            return rows.withColumns(
                {name: F.max(name).over(window) for name in columns}
            )

        def pre_aggregated(rows: DataFrame) -> DataFrame:
            rows = stage(rows).withColumn("_group", F.to_json(F.struct(self.key, by)))
            greatest = F.struct(*[F.max(name).alias(name) for name in columns]).alias(
                "_greatest"
            )
            groups = rows.groupBy("_group").agg(greatest, F.count("*").alias("_size"))
            repeated = stage(groups.where(F.col("_size") > 1).drop("_size"))
            shared = {
                name: F.coalesce(F.col("_greatest")[name], name) for name in columns
            }
            salted = Sequences.of(rows, "_group", self.order).join(repeated, "left")
            return salted.rows().withColumns(shared).drop(*repeated.columns)

        return self._apply(in_place, pre_aggregated)

    def join(
        self, other: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> Sequences:
        """Join on the key. Long sequences are salted to spread them over tasks."""
        key = self.key
        if self.long is None:
            return replace(self, short=self.short.join(other, key, how))
        salts = segments.segment_count(
            other.sparkSession, max(self.long_sizes.values())
        )
        for_short, for_long = _split_skewed_rows(other, key, self.long_sizes)
        salted = self.long.withColumn(
            "_salt", F.pmod(F.hash(*self.order), F.lit(salts))
        )
        repeated = for_long.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
        )
        return replace(
            self,
            short=self.short.join(for_short, key, how),
            long=salted.join(repeated, [key, "_salt"], how).drop("_salt"),
        )

    def _apply(
        self,
        to_short: Callable[[DataFrame], DataFrame],
        to_long: Callable[[DataFrame], DataFrame],
    ) -> Sequences:
        long = None if self.long is None else to_long(self.long)
        return replace(self, short=to_short(self.short), long=long)


def scan_table(rows: DataFrame, order: Sequence[str], **steps: Step) -> DataFrame:
    """Scan a whole table as a single sequence, without bringing it into one task."""
    rows = rows.withColumn("_table", F.lit(0))
    return segments.scan_segments(rows, "_table", order, steps, {}).drop("_table")


def _find_skewed_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """The keys with more rows than one task should take.

    Should there be more than ``MAX_SEGMENTS`` of them, the rest are each no larger than a segment
    of the longest ones would be, so they are handled whole like any short sequence.
    """
    sizes = rows.rollup(key).agg(
        F.count("*").alias("size"), F.grouping(key).alias("is_total")
    )
    over_a_segment = sizes.where(
        F.col("size") > segments.segment_rows(rows.sparkSession)
    )
    ranked = over_a_segment.orderBy(F.desc("size"), F.desc("is_total"))
    longest = ranked.limit(segments.MAX_SEGMENTS + 1).collect()
    if not longest:
        return {}
    limit = segments.split_threshold(rows.sparkSession, longest.pop(0)["size"])
    return {value: size for value, size, _ in longest if size > limit}


def _split_skewed_rows(
    rows: DataFrame, key: str, long_keys: Mapping[object, int]
) -> tuple[DataFrame, DataFrame]:
    """The short and the long part of ``rows``, by filters that a Parquet scan can use."""
    is_null = F.col(key).isNull()
    listed = F.col(key).isin([value for value in long_keys if value is not None])
    if None in long_keys:
        return rows.where(~is_null & ~listed), rows.where(is_null | listed)
    return rows.where(is_null | ~listed), rows.where(listed)
