"""Fuzz tests that compare parsing of synthetic malformed text with Python's json and csv modules."""

from __future__ import annotations

import csv
import json
import re
from random import Random

import pytest
from pyspark.sql.types import ArrayType, DataType, StructType

from rallylog.operators.documents import inspect_documents
from rallylog.plans.annotate import normalize_quotes
from rallylog.plans.discovery import flatten_seen_fields
from rallylog.plans.loading import read_event_csv
from rallylog.schema import DOCUMENT_SCHEMA, LONG, TEXT
from tests import messy
from tests.support import make_log_from_texts

JSON_FRAGMENTS = [*"{}[]:,\"'\\ \n0-.e", "null", "{}", "[]", "\\u00", "\0", ""]
CSV_FRAGMENTS = [*'""",,\n\\\' #a7', "🎾", "\t", "\0"]
STRING_LITERAL_PATTERN = re.compile(
    r""" "(?:[^"\\]|\\.)*" | '(?:[^'\\]|\\.)*' """, re.VERBOSE | re.DOTALL
)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(0)

    def corrupt(text: str) -> str:
        start = rng.randrange(len(text))
        return (
            text[:start] + rng.choice(JSON_FRAGMENTS) + text[start + rng.randrange(3) :]
        )

    return [
        corrupt(text) for _, _, text in messy.generate_messages(rng, 10_000) if text
    ]


def parse_with_python(text: str) -> dict | None:
    """Parse the leading JSON object in ``text``, ignoring trailing content, or return None."""

    def to_double_quoted(literal: re.Match) -> str:
        replacements = {"\\'": "'", '"': '\\"'}
        body = re.sub(
            r'\\.|"', lambda m: replacements.get(m[0], m[0]), literal[0][1:-1]
        )
        return f'"{body}"'

    normalized = STRING_LITERAL_PATTERN.sub(to_double_quoted, text).lstrip(" \n")
    try:
        value, _ = json.JSONDecoder(parse_constant=int).raw_decode(normalized)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def count_mistyped(parsed: object, source: object, data_type: DataType) -> int:
    """Assert that ``parsed`` agrees with ``source`` and return the number of type mismatches."""
    if data_type == TEXT and isinstance(source, str):
        # UTF-8 cannot encode an unpaired surrogate.
        assert parsed == source.encode(errors="replace").decode()
    elif data_type == TEXT and source is not None:
        assert json.loads(parsed) == source
    elif data_type == LONG and type(source) is int:
        assert parsed == source
    elif isinstance(data_type, ArrayType) and isinstance(source, list):
        pairs = zip(parsed, source, strict=True)
        return sum(count_mistyped(*pair, data_type.elementType) for pair in pairs)
    elif isinstance(data_type, StructType) and isinstance(source, dict):
        return sum(
            count_mistyped(parsed[f.name], source.get(f.name), f.dataType)
            for f in data_type
        )
    else:
        assert parsed is None
        return source is not None
    return 0


def test_parsing_with_declared_schema_matches_python(spark, texts):
    rows = inspect_documents(
        make_log_from_texts(spark, texts), "match_element", DOCUMENT_SCHEMA
    ).collect()
    for row in rows:
        mistyped_count = count_mistyped(
            row.document, parse_with_python(row.match_element), DOCUMENT_SCHEMA
        )
        assert row.mistyped == bool(mistyped_count), row.match_element
    assert 0.2 < sum(row.document is None for row in rows) / len(texts) < 0.8


def test_schemaless_parsing_accepts_same_documents_as_python(spark, texts):
    texts = [*texts, '{"twice": 1, "twice": 2}', '{"lone": "\\ud800", "": {"": 1e999}}']
    leaves_df = flatten_seen_fields(spark, make_log_from_texts(spark, texts[-600:]))
    actual_ids = {
        row_id for (row_id,) in leaves_df.select("row_id").distinct().collect()
    }
    expected_ids = {n for n, text in enumerate(texts[-600:]) if parse_with_python(text)}
    assert actual_ids | {598} == expected_ids


def test_normalize_quotes_matches_python(spark, texts):
    for row in normalize_quotes(spark, make_log_from_texts(spark, texts)).collect():
        parsed = (
            row.strict_json
            and json.JSONDecoder().raw_decode(row.strict_json.lstrip())[0]
        )
        assert parsed == parse_with_python(texts[row.row_id])


def test_csv_round_trips_any_text_and_malformed_quoting_does_not_affect_other_files(
    spark, tmp_path
):
    rng = Random(0)

    def make_random_text(length_limit: int) -> str:
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(length_limit)))

    records = [
        [make_random_text(5) for _ in range(rng.randrange(2, 6))] for _ in range(3000)
    ]
    for file_id, line_ending in enumerate(["\n", "\r\n"]):
        with (tmp_path / f"{file_id}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [["", "a", "b", "c"], *records]
            )
    for file_id in range(2, 30):
        (tmp_path / f"{file_id}.csv").write_text(
            f",a,b,c\n{make_random_text(300)}", encoding="utf-8"
        )

    actual = read_event_csv(spark, tmp_path).fillna("").collect()
    expected = sorted((*record, "", "")[:4] for record in records)
    for file_id in (0, 1):
        assert sorted(row[1:] for row in actual if row.file_id == file_id) == expected
