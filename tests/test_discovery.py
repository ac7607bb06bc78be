"""Tests for schema inference and for reading documents without a declared schema."""

from __future__ import annotations

import json
from functools import reduce

import pytest

from rallylog import schema
from rallylog.operators import shapes
from rallylog.operators.documents import parse_documents
from rallylog.operators.indicators import (
    indicator_array,
    one_hot,
    collect_distinct_values,
)
from rallylog.plans.discovery import (
    flatten_seen_fields,
    infer_json_schema,
    json_schema_from_sample,
    load_inferred_schema,
    infer_sample_schema,
    schema_drift_report,
)
from tests.support import START, make_df, make_log_from_texts


def make_log_from_documents(spark, *documents: dict):
    return make_log_from_texts(spark, [json.dumps(document) for document in documents])


def test_inferred_types_widen_across_all_documents(spark):
    log_df = make_log_from_documents(
        spark,
        {
            "count": 1,
            "speed": 1,
            "mixed": {"x": 1},
            "blank": "",
            "list": [],
            "never": None,
        },
        {
            "count": None,
            "speed": 2.0,
            "mixed": 5,
            "blank": {"on": True},
            "list": [[1], None, ""],
        },
        {"Count": "one"},
    )
    assert dict(infer_json_schema(spark, log_df).collect()) == {
        "Count": "string",
        "blank": "struct",
        "blank.on": "boolean",
        "count": "bigint",
        "list": "array",
        "list[]": "array",
        "list[][]": "bigint",
        "mixed": "string",
        "never": "string",
        "speed": "double",
    }


def test_saved_schema_parses_deeply_nested_documents(spark, tmp_path):
    nested_document = reduce(lambda inner, _: {"down": inner}, range(15), [{"end": 1}])
    log_df = make_log_from_documents(spark, nested_document)
    infer_json_schema(spark, log_df, tmp_path)
    parsed_df = parse_documents(
        log_df, "match_element", load_inferred_schema(spark, tmp_path)
    )
    assert parsed_df.first().match_element.asDict(recursive=True) == nested_document


def test_inference_merges_and_lists_large_number_of_paths(spark):
    json_expr = (
        """printf('{"x": {"%d": 1}, "y": {"%d": true}}', id, id) AS match_element"""
    )
    log_df = spark.range(101_000).selectExpr(
        "id AS row_id", "id AS match_id", "id AS message_id", json_expr
    )
    paths_df = infer_json_schema(
        spark, log_df.union(make_log_from_documents(spark, {"x": 5}))
    )
    counts = dict(paths_df.groupBy("data_type").count().collect())
    assert counts == {"string": 1, "struct": 1, "boolean": 101_000}


def test_deeply_nested_document_stages_only_its_own_nodes(spark, monkeypatch):
    staged_dfs, original_stage = [], shapes.stage
    monkeypatch.setattr(
        shapes,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    nested_document = reduce(
        lambda inner, _: {"down": inner, "here": 1}, range(25), {"end": 2.0}
    )
    log_df = make_log_from_documents(
        spark, nested_document, *({"plain": {"n": n}} for n in range(1000))
    )
    assert (
        dict(infer_json_schema(spark, log_df).collect())["down." * 25 + "end"]
        == "double"
    )
    assert flatten_seen_fields(spark, log_df).count() == 1000 + 26
    assert max(df.count() for df in staged_dfs) < 60


def test_empty_document_is_not_reported_as_schema_drift(spark):
    indexed_texts = enumerate(["{}", '{"new": {}}'])
    feed_df = make_df(
        spark,
        [(n, "s", START, 1, n, text) for n, text in indexed_texts],
        schema.FEED_SCHEMA,
    )
    assert [row[:3] for row in schema_drift_report(spark, feed_df).collect()] == [
        ("new", "undeclared", 1)
    ]


def test_one_hot_encoding_supports_high_cardinality(spark):
    scorers_df = spark.range(10_001).selectExpr("format_string('%05d', id) AS scorer")
    categories = collect_distinct_values(scorers_df, ["scorer"])
    sample_df = make_df(spark, [("00007",), (None,)], "scorer string")
    expected = [[int(n == 7) for n in range(10_001)], [0] * 10_001]
    assert [
        row[0]
        for row in sample_df.select(
            indicator_array("scorer", *categories.values())
        ).collect()
    ] == expected
    assert [
        list(row[1:]) for row in one_hot(sample_df, categories).collect()
    ] == expected


def test_sample_is_first_valid_document_containing_keyword(spark):
    # The truncated JSON is synthetic test data.
    texts = [
        '{"eventElementType": "PointLet',
        "{'note': 'a PointLet', 'n': {'x': 1.5, 'y': []}}",
    ]
    log_df = make_log_from_texts(spark, [*texts, '{"eventElementType": "PointLet"}'])
    assert sorted(json_schema_from_sample(spark, log_df).collect()) == [
        ("PointLet", "n.x", "double", 1),
        ("PointLet", "n.y", "array", 1),
        ("PointLet", "note", "string", 1),
    ]
    actual = infer_sample_schema(log_df, "PointLet").simpleString()
    assert actual == "struct<n:struct<x:double,y:array<string>>,note:string>"
    with pytest.raises(LookupError, match="PointFault"):
        infer_sample_schema(log_df, "PointFault")


def test_wide_table_has_column_for_every_observed_path(spark, tmp_path):
    log_df = make_log_from_documents(
        spark,
        {"server": {"team": "TeamA"}, "kph": 180, "it's odd": True, "sets": [1, None]},
        {"server": "TeamB", "kph": 150.5, "KPH": "fast"},
    )
    flatten_seen_fields(spark, log_df, tmp_path)
    wide_df = spark.read.parquet(f"{tmp_path}/wide_events").orderBy("row_id")
    assert wide_df.drop("row_id").toArrow().to_pydict() == {
        "match_id": [1, 1],
        "message_id": [0, 1],
        "KPH": [None, "fast"],
        "it's odd": [True, None],
        "kph#2": [180.0, 150.5],
        "server": [None, "TeamB"],
        "server.team": ["TeamA", None],
        "sets": ["[1,null]", None],
    }


def test_flattening_discovers_paths_from_one_document_per_shape(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_take_census = shapes.take_census
    monkeypatch.setattr(
        shapes,
        "take_census",
        lambda df, column: row_counts.append(df.count())
        or original_take_census(df, column),
    )
    rare_documents = [
        {"a: BIGINT, b": 1},
        {"a": 1, "b": "two"},
        {"a": {"c": True}, "b": 2},
    ]
    log_df = make_log_from_documents(
        spark, *({"a": n, "b": n} for n in range(500)), *rare_documents
    )
    assert flatten_seen_fields(spark, log_df, tmp_path).count() == 1000 + 5
    assert row_counts == [4]
    assert spark.read.parquet(f"{tmp_path}/wide_events").dtypes[3:] == [
        ("a", "bigint"),
        ("a.c", "boolean"),
        ("a: BIGINT, b", "bigint"),
        ("b", "string"),
    ]


def test_wide_table_distinguishes_scalars_from_objects_at_any_depth(spark, tmp_path):
    depths = range(1, 10)
    nested_documents = [
        reduce(lambda inner, _: {"d": inner}, range(depth), depth) for depth in depths
    ]
    flatten_seen_fields(
        spark, make_log_from_documents(spark, *nested_documents), tmp_path
    )
    wide_df = (
        spark.read.parquet(f"{tmp_path}/wide_events")
        .orderBy("row_id")
        .drop(*schema.LOG_IDS)
    )
    assert wide_df.toArrow().to_pydict() == {
        ".".join("d" * depth): [n if n == depth else None for n in depths]
        for depth in depths
    }
