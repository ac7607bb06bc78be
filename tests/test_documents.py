"""Tests for JSON document parsing. The malformed inputs are synthetic test data."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rallylog import schema
from rallylog.functions.times import parse_timestamp, utc_date, utc_week
from rallylog.operators.documents import (
    inspect_documents,
    prefilter_by_keywords,
    filter_valid_json,
    parse_documents,
    prune_schema,
)
from rallylog.operators.flatten import (
    deduplicate_column_names,
    flatten_struct,
    leaf_paths,
)
from rallylog.plans.annotate import flat_events, normalize_quotes, with_running_aces
from rallylog.plans.set_scores import with_fixed_score
from rallylog.schema import DOCUMENT_SCHEMA
from tests.support import (
    collect_column,
    make_df,
    make_log,
    make_log_from_texts,
    make_point,
)

UNREADABLE_TEXTS = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"text"',
    '[{"seqNum": 1}]',
    '{"seqNum": 1, "team": "Te',
    '{"seqNum": 1, "server": {"team": "TeamA"}',
    "{'seqNum': 1, 'team': None}",
    "{'seqNum': 1, 'unknown': True}",
    '{"seqNum": 1, "unknown": NaN}',
    '{"seqNum": 1,}',
    '{"seqNum": 01}',
    "{seqNum: 1}",
    '{"seqNum": 1, "unknown": "bad \\x escape"}',
    '{"seqNum": 1, "reason": "raw\nline break"}',
]


def inspect_texts(spark, texts: list[str | None]) -> list:
    inspected_df = inspect_documents(
        make_log_from_texts(spark, texts), "match_element", DOCUMENT_SCHEMA
    )
    return inspected_df.orderBy("row_id").collect()


def test_unparseable_text_yields_null_document(spark):
    assert {
        (row.document, row.mistyped) for row in inspect_texts(spark, UNREADABLE_TEXTS)
    } == {(None, False)}
    log_df = make_log_from_texts(spark, [*UNREADABLE_TEXTS, "{}"])
    assert collect_column(
        filter_valid_json(log_df, "match_element"), "match_element", "row_id"
    ) == ["{}"]


@pytest.mark.parametrize(
    "member",
    [
        '"seqNum": "7"',
        '"seqNum": 7.0',
        '"seqNum": ""',
        '"seqNum": 9223372036854775808',
        '"seqNum": {"team": "wrong"}',
        '"server": "TeamA"',
        '"server": [{"team": "TeamA"}]',
    ],
)
def test_mistyped_field_is_null_and_other_fields_are_preserved(spark, member):
    (row,) = inspect_texts(spark, [f'{{"won": "before", {member}, "team": "after"}}'])
    non_null_fields = {
        name: value
        for name, value in row.document.asDict().items()
        if value is not None
    }
    assert non_null_fields == {"won": "before", "team": "after"}
    assert row.mistyped


def test_mistyped_array_element_keeps_its_position(spark):
    sets = [
        {"gamesA": 6, "gamesB": "4"},
        7,
        None,
        [],
        {"gamesA": 1, "tieBreakScore": "7-5"},
    ]
    (row,) = inspect_texts(spark, [json.dumps({"score": {"previousSetsScore": sets}})])
    expected = [(6, None, None), None, None, None, (1, None, None)]
    assert row.document.score.previousSetsScore == expected
    assert row.mistyped


def test_string_fields_accept_any_value_and_names_are_case_sensitive(spark):
    (row,) = inspect_texts(
        spark, ["{'team': 15, \"won\": true, 'time': ' Zoë ', 'REASON': 'x'}"]
    )
    document = row.document
    assert (document.team, document.won, document.time) == ("15", "true", " Zoë ")
    assert document.reason is None
    assert not row.mistyped


def test_prefilter_keeps_keywords_with_unicode_escapes(spark):
    texts = ['{"team": "TeamA"}', '{"team": "\\u0054eamA"}', '{"team": "TeamB"}', None]
    filtered_df = prefilter_by_keywords(
        make_log_from_texts(spark, texts), "match_element", "TeamA"
    )
    assert collect_column(filtered_df, "row_id", "row_id") == [0, 1]


def test_prune_schema_keeps_selected_leaves_and_whole_structs():
    pruned_schema = prune_schema(
        DOCUMENT_SCHEMA, ["server", "score.currentSetScore.gamesB"]
    )
    assert leaf_paths(pruned_schema) == [
        ("score", "currentSetScore", "gamesB"),
        ("server", "team"),
    ]


def test_event_timestamps_dates_and_weeks_use_utc(spark):
    expected = {
        "2025-01-06T00:30:00.250+02:00": (1736116200250, "2025-01-05", "2024-12-30"),
        "2025-01-06T00:00:00.000Z": (1736121600000, "2025-01-06", "2025-01-06"),
        "1969-12-31T23:59:59.999Z": (-1, "1969-12-31", "1969-12-29"),
        "2025-02-30T10:00:00.000Z": (None, None, None),
        "2025-01-06T24:00:00.000Z": (None, None, None),
        "2025-01-06 10:15:30": (None, None, None),
    }
    ts = parse_timestamp(F.col("text"))
    result_df = make_df(spark, [(text,) for text in expected], "text string").select(
        "text",
        F.unix_millis(ts),
        utc_date(ts).cast("string"),
        utc_week(ts).cast("string"),
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_normalize_quotes_preserves_values_and_is_idempotent(spark):
    values = [
        "O'Neil",
        'the "Wall"',
        "both ' and \"",
        "ends in \\",
        "\\'",
        "two\nlines",
        "🎾",
        "",
    ]
    documents = [{"reason": value, value: [1.5, {"seqNum": "7"}]} for value in values]
    normalized_df = normalize_quotes(
        spark, make_log_from_texts(spark, list(map(repr, documents)))
    )
    strict_texts = collect_column(normalized_df, "strict_json", "row_id")
    assert list(map(json.loads, strict_texts)) == documents
    assert collect_column(normalized_df, "reason", "row_id") == values
    renormalized_df = normalize_quotes(spark, make_log_from_texts(spark, strict_texts))
    assert (
        collect_column(
            renormalized_df.where("dialect = 'strict'"), "strict_json", "row_id"
        )
        == strict_texts
    )


def test_full_results_preserve_entire_document(spark):
    score = {"previousSetsScore": [{"gamesA": 6, "gamesB": 3}]}
    log_df = make_log(
        spark, {1: [make_point("TeamA", "Ace", score=score, matchTime="00:31:07")]}
    )
    (row,) = with_fixed_score(with_running_aces(log_df)).collect()
    assert row.match_element.matchTime == "00:31:07"
    assert (row.TotalMatchAces, row.fixedOverallScore) == (1, (1, 0))


def test_flattened_columns_match_schema(spark):
    leaf_columns = [
        "_".join(("match_element", *path)) for path in leaf_paths(DOCUMENT_SCHEMA)
    ]
    assert flat_events(spark, make_log(spark, {})).columns == [
        *schema.LOG_IDS,
        *leaf_columns,
    ]


def test_flatten_struct_with_dot_separator_and_no_prefix(spark):
    details_schema = prune_schema(DOCUMENT_SCHEMA, ["details"])
    parsed_df = parse_documents(
        make_log(spark, {1: [make_point("TeamB")]}), "match_element", details_schema
    )
    flat_df = flatten_struct(
        parsed_df.drop("row_id"), "match_element", ".", keep_prefix=False
    )
    assert flat_df.first().asDict() == {
        "match_id": 1,
        "message_id": 1,
        "details.pointType": "Rally",
        "details.scoredBy": "TeamB",
    }


def test_flatten_struct_rejects_duplicate_column_names(spark):
    df = spark.sql(
        "SELECT named_struct('a', named_struct('b', 1), 'A_b', 2, 'c.`d', 3) AS s"
    )
    with pytest.raises(ValueError, match="s_a_b"):
        flatten_struct(df, "s")
    assert flatten_struct(df, "s", "/").first().asDict() == {
        "s/a/b": 1,
        "s/A_b": 2,
        "s/c.`d": 3,
    }


def test_deduplicate_column_names_resolves_collisions():
    assert deduplicate_column_names(["ID", "a", "A", "a#2"], taken=["id"]) == [
        "ID#2",
        "a",
        "A#2",
        "a#2#2",
    ]
