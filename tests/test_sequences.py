"""Test sequence operators against a Python reference, unsegmented and at several segment sizes."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from rallylog.operators import segments, steps
from rallylog.operators.segments import SEGMENT_ROWS_SETTING
from rallylog.operators.sequences import Sequences, scan_table
from tests.support import make_df, setting

SCHEMA = "key bigint, place bigint, id bigint, value bigint, rare bigint"


def random_rows(count: int) -> list[tuple]:
    """Generate rows skewed toward two keys (one null), with ties and nulls in the sort column."""
    rng = Random(count)
    return [
        (
            rng.choice([1, 1, 1, None, None, rng.randrange(2, 40)]),
            rng.choice([None, 5, rng.randrange(-(2**62), 2**62)]),
            row_id,
            rng.choice([None, rng.randrange(-9, 10)]),
            row_id if rng.random() < 0.02 else None,
        )
        for row_id in range(count)
    ]


def nulls_first(values: tuple) -> list:
    return [(value is not None, value) for value in values]


def nth_non_null(values: list, n: int) -> object:
    non_null_values = (value for value in values if value is not None)
    return next(
        (value for position, value in enumerate(non_null_values, 1) if position == n),
        None,
    )


def brute_force(rows: list[tuple]) -> dict[int, tuple]:
    results = {}
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        _, _, ids, values, sparse_values = zip(*group)
        total = sum(filter(None, values))
        max_value = max(set(sparse_values) - {None}, default=None)
        for i, row_id in enumerate(ids):
            results[row_id] = (
                i + 1,
                sum(filter(None, values[: i + 1])),
                max(set(sparse_values[:i]) - {None}, default=None),
                total,
                max_value,
                (values[i - 1],) if i else None,
                (values[i + 1],) if i + 1 < len(ids) else None,
                nth_non_null(sparse_values[:i][::-1], 1),
                nth_non_null(sparse_values[i + 1 :], 1),
                nth_non_null(sparse_values[:i][::-1], 3),
                nth_non_null(values[i + 1 :], 10),
            )
    return results


# The last two cases have windows of over 4,096 rows, which Spark moves to a spillable buffer.
@pytest.mark.parametrize(
    "count, segment_rows",
    [(0, 5), (600, 2), (600, 25), (600, 1000), (9000, 4400), (9000, 10**6)],
)
def test_steps_match_brute_force(spark, count, segment_rows):
    rows = random_rows(count)
    scan_steps = {
        "ordinal": steps.row_number(),
        "sum": steps.running_sum(F.col("value")),
        "max_before": steps.max_before("rare"),
        "total": steps.overall_sum("value"),
        "greatest": steps.overall_max("rare"),
        "previous": steps.previous_row("value"),
        "next": steps.next_row("value"),
        "before": steps.previous_non_null("rare"),
        "after": steps.next_non_null("rare"),
        "third_before": steps.previous_non_null("rare", 3),
        "tenth_after": steps.next_non_null("value", 10),
    }
    with setting(spark, SEGMENT_ROWS_SETTING, segment_rows):
        scanned = Sequences.of(
            make_df(spark, rows, SCHEMA), "key", ["place", "id"]
        ).scan(**scan_steps)
    actual = scanned.rows().select("id", *scan_steps).collect()
    assert len(actual) == count
    assert {row[0]: row[1:] for row in actual} == brute_force(rows)


def test_share_greatest_matches_grouped_max(spark, short_segments):
    df = make_df(spark, random_rows(2000), SCHEMA)
    result_df = (
        Sequences.of(df, "key", ["id"]).share_greatest("place", "value", "rare").rows()
    )
    actual_df = result_df.groupBy("key", "place", "value", "rare").count()
    expected_df = df.groupBy("key", "place").agg(
        F.max("value"), F.max("rare"), F.count("*")
    )
    assert set(actual_df.collect()) == set(expected_df.collect())


def test_latest_deduplicates_long_and_short_sequences(spark, short_segments):
    rows = random_rows(2000)
    deduplicated = Sequences.of(make_df(spark, rows, SCHEMA), "key", ["place"]).latest(
        "id"
    )
    expected = {
        (key, place): (key, place, value, rare) for key, place, _, value, rare in rows
    }
    assert set(deduplicated.long_sizes) == {1, None}
    assert sorted(deduplicated.rows().collect(), key=nulls_first) == sorted(
        expected.values(), key=nulls_first
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, short_segments, how):
    left_df = make_df(spark, random_rows(1000), SCHEMA)
    right_df = make_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key bigint, name string"
    )
    actual_df = Sequences.of(left_df, "key", ["id"]).join(right_df, how).rows()
    expected_df = left_df.join(right_df, "key", how)
    assert sorted(actual_df.collect(), key=nulls_first) == sorted(
        expected_df.collect(), key=nulls_first
    )


def test_no_rows_are_lost_when_skewed_keys_exceed_max_segments(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 3)
    rows = random_rows(600)
    with setting(spark, SEGMENT_ROWS_SETTING, 1):
        sequences = Sequences.of(make_df(spark, rows, SCHEMA), "key", ["place", "id"])
        numbered_df = sequences.scan(ordinal=steps.row_number()).rows()
    assert len(sequences.long_sizes) == 3
    expected = {row_id: values[0] for row_id, values in brute_force(rows).items()}
    assert dict(numbered_df.select("id", "ordinal").collect()) == expected


def test_skewed_key_with_tied_sort_values_is_distributed_across_tasks(spark):
    skewed_df = spark.range(60_000).select(
        F.lit(1).alias("key"), F.lit(7).alias("place"), "id"
    )
    with (
        setting(spark, SEGMENT_ROWS_SETTING, 500),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        numbered_df = (
            Sequences.of(skewed_df, "key", ["place", "id"])
            .scan(n=steps.row_number())
            .rows()
        )
        correct_df = numbered_df.where(F.col("n") == F.col("id") + 1)
        partition_sizes = [
            row["count"]
            for row in correct_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4


def test_only_sequences_exceeding_rows_per_core_are_segmented_by_default(
    spark, monkeypatch
):
    monkeypatch.setattr(segments, "DEFAULT_SEGMENT_ROWS", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    key = (
        F.when(F.col("id") < 3000, -1)
        .when(F.col("id") < 3900, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(9000).withColumn("key", key)
    assert Sequences.of(df, "key", ["id"]).long_sizes == {-1: 3000}
    monkeypatch.setattr(segments, "MAX_WHOLE_ROWS", 500)
    assert Sequences.of(df, "key", ["id"]).long_sizes == {-1: 3000, -2: 900}


def test_query_plan_stays_small_at_max_segments(spark, capsys):
    df = spark.range(2 * segments.MAX_SEGMENTS).withColumn("key", F.lit(1))
    with setting(spark, SEGMENT_ROWS_SETTING, 1):
        Sequences.of(df, "key", ["id"]).scan(n=steps.row_number()).rows().explain()
    plan = capsys.readouterr().out
    assert f"), {segments.MAX_SEGMENTS})" in plan
    assert len(plan) < 100_000


def test_scan_table_numbers_rows_globally(spark, short_segments):
    words = spark.range(1000).select(
        F.concat(F.lit('"é\\'), F.hex(F.hash("id"))).alias("word")
    )
    ranked = scan_table(words, ["word"], rank=steps.row_number()).collect()
    assert [rank for _, rank in sorted(ranked)] == list(range(1, 1001))


def test_previous_non_null_rejects_zero_offset(spark):
    with pytest.raises(ValueError, match="counts from 1"):
        steps.previous_non_null("value", 0)
