"""Column expressions for JSON text that may contain single-quoted keys and strings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import getitem, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Holds the raw text of a record that is malformed or has a field of the wrong type.
CORRUPT_RECORD_FIELD = "_rejected"
_PARSER_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# Matches a single- or double-quoted string, or the text between strings, without backtracking.
_TOKEN_PATTERN = r"""(?x) "(?:[^"\\]++|\\.)*+" | '(?:[^'\\]++|\\.)*+' | [^"']++"""


def parse(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``, adding the :data:`CORRUPT_RECORD_FIELD` field."""
    full_schema = StructType([*schema, StructField(CORRUPT_RECORD_FIELD, StringType())])
    return F.from_json(
        text,
        full_schema,
        {**_PARSER_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def parse_elements(text: Column, path: Sequence[str], schema: StructType) -> Column:
    """Parse each element of the array at ``path`` with ``schema``. Non-objects become null."""
    raw_schema = ArrayType(StringType())
    for name in reversed(path):
        raw_schema = StructType([StructField(name, raw_schema)])
    elements = reduce(getitem, path, F.from_json(text, raw_schema, _PARSER_OPTIONS))
    return F.transform(
        elements, lambda e: F.when(e.startswith("{"), F.from_json(e, schema))
    )


def parse_variant(text: Column) -> Column:
    """Parse ``text`` as a VARIANT, returning null unless it is a single JSON object."""
    return F.when(text.rlike(r"^\s*\{"), F.from_json(text, "variant", _PARSER_OPTIONS))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single JSON object, regardless of its fields. Never null."""
    valid_result = F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_FIELD))
    return parse(text, StructType()).eqNullSafe(valid_result)


def may_contain_any(text: Column, *words: str) -> Column:
    """Build a cheap prefilter for any of the alphanumeric ``words``, with no false negatives.

    A word can also be encoded with Unicode escapes, so any text containing one passes.
    """
    return reduce(or_, [text.contains(word) for word in (*words, "\\u")])


def has_standard_quotes(text: Column) -> Column:
    """Check that parseable JSON has no single-quoted strings or ``\\'`` escapes."""
    return ~text.contains("'") | text.rlike(
        r"""^(?:[^"']++|"(?:[^"\\]++|\\[^'])*+")*+\z"""
    )


def with_standard_quotes(text: Column) -> Column:
    """Normalize every string in parseable JSON to double quotes, leaving the rest unchanged."""

    def requote(token: Column) -> Column:
        body = token.substr(F.lit(2), F.length(token) - 2)
        unescaped_apostrophes = F.regexp_replace(body, r"(\\[^'])|\\(')", "$1$2")
        escaped_quotes = F.regexp_replace(
            unescaped_apostrophes, r'\\(.)|(")', r"\\$1$2"
        )
        is_string = token.startswith("'") | token.startswith('"')
        return F.when(
            is_string, F.concat(F.lit('"'), escaped_quotes, F.lit('"'))
        ).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    quotes_are_all_delimiters = ~text.contains('"') & ~text.contains("\\")
    return F.when(
        quotes_are_all_delimiters, F.replace(text, F.lit("'"), F.lit('"'))
    ).otherwise(F.array_join(F.transform(tokens, requote), ""))
