"""Window computations over the rows of a sequence.

A step defines how to compute its value with a single window over an unsplit sequence, and how to
get the same value when the sequence is split into segments: each segment is aggregated to a
summary, the summaries of the other segments are combined into a carry, and the carry is merged
with the segment-local result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def running_sum(value: Column) -> Step:
    """Sum ``value`` up to and including the current row, treating nulls as 0."""
    return _RunningAggregate(F.coalesce(value, F.lit(0)), F.sum, _add_carry, last_row=0)


def running_count(condition: Column) -> Step:
    """Count the rows that satisfy ``condition``, up to and including the current row."""
    return running_sum(condition.cast("bigint"))


def row_number() -> Step:
    """Return the 1-based row number within the sequence."""
    return running_count(F.lit(True))


def max_before(value: Column | str) -> Step:
    """Return the maximum ``value`` over the preceding rows."""
    return _RunningAggregate(_to_column(value), F.max, F.greatest, last_row=-1)


def overall_max(value: Column | str) -> Step:
    """Return the maximum ``value`` over the whole sequence."""
    return _OverallAggregate(_to_column(value), F.max)


def overall_sum(value: Column | str) -> Step:
    """Sum ``value`` over the whole sequence, treating nulls as 0."""
    return _OverallAggregate(F.coalesce(value, F.lit(0)), F.sum)


def overall_count(condition: Column) -> Step:
    """Count the rows in the whole sequence that satisfy ``condition``."""
    return overall_sum(condition.cast("bigint"))


def previous_non_null(value: Column | str, nth: int = 1) -> Step:
    """Return the nearest (or ``nth`` nearest) non-null ``value`` in the preceding rows."""
    return _nearest_non_null(value, -1, nth)


def next_non_null(value: Column | str, nth: int = 1) -> Step:
    """Return the nearest (or ``nth`` nearest) non-null ``value`` in the following rows."""
    return _nearest_non_null(value, 1, nth)


def previous_row(*columns: Column | str) -> Step:
    """Return a struct of ``columns`` from the previous row, including nulls."""
    return previous_non_null(F.struct(*columns))


def next_row(*columns: Column | str) -> Step:
    """Return a struct of ``columns`` from the next row, including nulls."""
    return next_non_null(F.struct(*columns))


@dataclass(frozen=True, eq=False)
class Step(ABC):
    value: Column

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Compute the result using only the rows in ``window``."""

    def contribution(self, window: WindowSpec) -> Column:
        """Return the row's input to its segment summary."""
        return self.value

    @abstractmethod
    def summarize(self, contribution: Column, position: Column) -> Column:
        """Aggregate a segment into the summary that other segments need."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a segment's carry from the segment summaries of its sequence."""

    @abstractmethod
    def complete(self, window: WindowSpec, carry: Column) -> Column:
        """Merge the segment-local result with its carry (null if the sequence is not split)."""


@dataclass(frozen=True, eq=False)
class _RunningAggregate(Step):
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int

    def over(self, window):
        return self.aggregate(self.value).over(
            window.rowsBetween(_START, self.last_row)
        )

    def summarize(self, contribution, position):
        return self.aggregate(contribution)

    def carry(self, summary, summary_window):
        return self.aggregate(summary).over(summary_window.rowsBetween(_START, -1))

    def complete(self, window, carry):
        return self.combine(self.over(window), carry)


@dataclass(frozen=True, eq=False)
class _OverallAggregate(Step):
    aggregate: Callable[[Column], Column]

    def over(self, window):
        return self.aggregate(self.value).over(window.rowsBetween(_START, _END))

    def summarize(self, contribution, position):
        return self.aggregate(contribution)

    def carry(self, summary, summary_window):
        return self.aggregate(summary).over(summary_window.rowsBetween(_START, _END))

    def complete(self, window, carry):
        return F.coalesce(carry, self.over(window))


@dataclass(frozen=True, eq=False)
class _NearestNonNull(Step):
    direction: int

    def over(self, window):
        return _shift(self.value, self.direction, window)

    def summarize(self, contribution, position):
        boundary_agg = F.max_by if self.direction < 0 else F.min_by
        return boundary_agg(contribution, F.when(contribution.isNotNull(), position))

    def carry(self, summary, summary_window):
        return _shift(summary, self.direction, summary_window)

    def complete(self, window, carry):
        return F.coalesce(self.over(window), carry)


@dataclass(frozen=True, eq=False)
class _NthNearestNonNull(Step):
    """Summaries and carries are arrays of at most ``nth`` values, nearest first."""

    direction: int
    nth: int

    def over(self, window):
        return _shift(self.value, self.direction * self.nth, window)

    def contribution(self, window):
        is_near_boundary = _shift(
            self.value, -self.direction * self.nth, window
        ).isNull()
        return F.when(is_near_boundary, self.value)

    def summarize(self, contribution, position):
        entry = F.when(
            contribution.isNotNull(), F.struct(position, contribution.alias("value"))
        )
        values = F.sort_array(F.collect_list(entry), asc=self.direction > 0)["value"]
        return F.when(F.size(values) > 0, values)

    def carry(self, summary, summary_window):
        offsets = range(1, self.nth + 1)
        nearby_summaries = F.array(
            *[_shift(summary, self.direction * n, summary_window) for n in offsets]
        )
        return F.slice(F.flatten(F.array_compact(nearby_summaries)), 1, self.nth)

    def complete(self, window, carry):
        def count_non_null(frame_end: int) -> Column:
            return F.count(self.value).over(window.rowsBetween(_START, frame_end))

        local_count = (
            count_non_null(-1)
            if self.direction < 0
            else count_non_null(_END) - count_non_null(0)
        )
        return F.coalesce(
            self.over(window), F.get(carry, (self.nth - 1 - local_count).cast("int"))
        )


def _nearest_non_null(value: Column | str, direction: int, nth: int) -> Step:
    if nth < 1:
        raise ValueError(f"nth counts from 1, got {nth}")
    if nth == 1:
        return _NearestNonNull(_to_column(value), direction)
    return _NthNearestNonNull(_to_column(value), direction, nth)


def _shift(value: Column, offset: int, window: WindowSpec) -> Column:
    """Apply ``lag`` or ``lead`` with IGNORE NULLS, which the PySpark wrappers do not expose."""
    name = "lag" if offset < 0 else "lead"
    return F.call_function(
        name, value, F.lit(abs(offset)), F.lit(None), F.lit(True)
    ).over(window)


def _add_carry(inside: Column, carry: Column) -> Column:
    return inside + F.coalesce(carry, F.lit(0))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
