"""Parse a column of JSON documents against a schema.

A document is *valid* if its text is a single JSON object. A field is *mistyped* if its value is
incompatible with its declared type; it becomes null and the rest of the document is still parsed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rallylog.functions import json_text
from rallylog.operators.flatten import schema_paths
from rallylog.operators.projections import with_column_evaluated_once, quoted


def prune_schema(schema: StructType, paths: Collection[str]) -> StructType:
    """Prune ``schema`` to the dotted ``paths``. Selecting a struct keeps all of its fields."""
    fields = []
    for field in schema:
        prefix = f"{field.name}."
        if field.name in paths:
            fields.append(field)
        elif child_paths := [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]:
            fields.append(
                StructField(field.name, prune_schema(field.dataType, child_paths))
            )
    return StructType(fields)


def parse_documents(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace the JSON text in ``column`` with a struct, or with null if it is invalid.

    An already parsed column is left unchanged, so jobs work on both raw and typed tables.
    """
    if is_parsed(df, column):
        return df
    parsed_df = with_column_evaluated_once(
        df, column, _parse_or_null(F.col(column), schema)
    )
    return parsed_df.withColumn(
        column, F.col(column).dropFields(json_text.CORRUPT_RECORD_FIELD)
    )


def inspect_documents(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add the parsed ``document`` (null if invalid) and a ``mistyped`` flag, keeping the raw text."""
    document = F.col("document")
    return with_column_evaluated_once(
        df, "document", _parse_or_null(F.col(column), schema)
    ).withColumns(
        {
            "document": document.dropFields(json_text.CORRUPT_RECORD_FIELD),
            "mistyped": document[json_text.CORRUPT_RECORD_FIELD].isNotNull(),
        }
    )


def filter_valid_json(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` is a valid JSON object, leaving the text unchanged."""
    flagged_df = with_column_evaluated_once(
        df, "_readable", json_text.is_json_object(F.col(column))
    )
    return flagged_df.where("_readable").drop("_readable")


def prefilter_by_keywords(df: DataFrame, column: str, *keywords: str) -> DataFrame:
    """Filter out unparsed documents that cannot contain any of ``keywords``.

    Each keyword costs one text search, so this only pays off if most documents are filtered out.
    """
    if is_parsed(df, column):
        return df
    return df.where(json_text.may_contain_any(F.col(column), *keywords))


def is_parsed(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StructType)


def _parse_or_null(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with :func:`json_text.parse`, returning null for invalid documents."""

    # The parser reports type mismatches and syntax errors the same way, and can return partial
    # results for both. Only these few corrupt records need a second check to tell them apart.
    def validate(parsed: Column) -> Column:
        return F.when(parsed[json_text.CORRUPT_RECORD_FIELD].isNull(), parsed).when(
            json_text.is_json_object(text), _reparse_arrays(parsed, text, schema)
        )

    return F.transform(F.array(json_text.parse(text, schema)), validate)[0]


def _reparse_arrays(document: Column, text: Column, schema: StructType) -> Column:
    """Reparse each array of structs element by element.

    The parser discards the entire array if one element is not an object, whereas only that element
    should become null.
    """
    for path, data_type in schema_paths(schema):
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            elements = json_text.parse_elements(text, path, data_type.elementType)
            document = document.withField(quoted(*path), elements)
    return document
