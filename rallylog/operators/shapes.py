"""Read JSON documents without a declared schema.

A *node* is a row with ``steps``, the path from the document root to a value (a null step denotes
an array element), and ``value``, a variant. Other columns are passed through unchanged.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Set
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from rallylog.functions.json_text import parse_variant
from rallylog.operators.flatten import deduplicate_column_names
from rallylog.operators.projections import with_column_evaluated_once, expand_column
from rallylog.scratch import stage

# JSON value kinds. A number is a BIGINT if it is written as an integer that fits in 64 bits.
OBJECT = "struct"
ARRAY = "array"
BOOLEAN = "boolean"
BIGINT = "bigint"
DOUBLE = "double"
STRING, NULL = "string", "null"
# Only take_census distinguishes empty strings from other strings.
EMPTY_STRING = "empty string"

# Nesting levels exploded per query plan. Only deeper containers are staged for the next plan.
_LEVELS_PER_PLAN = 6
_NODE_COLUMNS = ("steps", "value")
_MEMBERS_SCHEMA = "array<struct<_name:string,_member:variant>>"

PathSteps = tuple[str | None, ...]


def as_variants(rows: DataFrame, column: str) -> DataFrame:
    """Return the valid documents as variants. Stage the result to avoid reparsing downstream."""
    return (
        root_nodes(rows, column).withColumn(column, F.col("value")).drop(*_NODE_COLUMNS)
    )


def pack_variants(rows: DataFrame, column: str) -> DataFrame:
    """Return :func:`as_variants` with row ids, in a format that is cheap to stage and read back."""
    # Spark shreds a bare variant on write and has to rebuild it on every read. Wrapping it in an
    # array stores it intact.
    packed_columns = {
        column: F.array(column),
        "_place": F.monotonically_increasing_id(),
    }
    return as_variants(rows, column).withColumns(packed_columns)


def unpack_variants(staged_df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Unpack staged :func:`pack_variants` output into all documents and one sample per schema.

    Outside arrays, the samples cover every path and kind in the documents, so their census can be
    passed to :func:`extract_leaves` and :func:`flatten_to_columns`. Empty and non-empty strings
    have the same schema.
    """
    documents = staged_df.withColumn(column, F.col(column)[0])
    sample_ids = documents.groupBy(F.schema_of_variant(column)).agg(
        F.min("_place").alias("_place")
    )
    samples = documents.join(stage(sample_ids.select("_place")), "_place", "left_semi")
    return documents.drop("_place"), samples.drop("_place")


def root_nodes(rows: DataFrame, column: str) -> DataFrame:
    """Return a root node for each valid document. ``column`` may hold JSON text or variants."""
    is_parsed = rows.schema[column].dataType == VariantType()
    return (
        with_column_evaluated_once(
            rows, "value", F.col(column) if is_parsed else parse_variant(F.col(column))
        )
        .where(F.col("value").isNotNull())
        .withColumn("steps", F.array().cast("array<string>"))
    )


def explode_nodes(
    nodes: DataFrame,
    levels: int,
    enter_arrays: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Explode objects into their members ``levels`` times and add each resulting node's ``kind``.

    Empty objects and arrays are left unchanged, as are nodes that fail the ``only`` condition.
    """
    value, member = F.col("value"), F.col("_member")
    members = F.map_entries(value.try_cast("map<string,variant>")).cast(_MEMBERS_SCHEMA)
    if enter_arrays:
        elements = F.arrays_zip(F.array(), value.try_cast("array<variant>"))
        members = F.coalesce(members, elements.cast(_MEMBERS_SCHEMA))
    exploded_members = F.inline_outer(
        members if only is None else F.when(only, members)
    )
    child_path = F.when(member.isNotNull(), F.array_append("steps", F.col("_name")))
    child_columns = [
        F.coalesce(child_path, "steps").alias("steps"),
        F.coalesce(member, value).alias("value"),
    ]
    passthrough_columns = [name for name in nodes.columns if name not in _NODE_COLUMNS]
    for _ in range(levels):
        nodes = nodes.select("*", exploded_members).select(
            *passthrough_columns, *child_columns
        )
    return with_column_evaluated_once(nodes, "kind", _kind_of(value))


def dotted_path() -> Column:
    return F.array_join("steps", ".")


def cast_if_kind(kinds: tuple[str, ...], data_type: str) -> Column:
    """Cast a node's value to ``data_type`` if its kind is in ``kinds``; otherwise return null."""
    return F.when(
        F.col("kind").isin(*kinds), F.try_variant_get("value", "$", data_type)
    )


def take_census(rows: DataFrame, column: str, enter_arrays: bool = False) -> DataFrame:
    """Return the distinct pairs of leaf path (``steps``) and value ``kind``, at any depth.

    Documents are parsed once. The same pass collects the few that are nested too deeply for one
    query plan, and only those are parsed again.
    """
    kind = F.when(cast_if_kind((STRING,), "string") == "", EMPTY_STRING).otherwise(
        F.col("kind")
    )
    leaves = explode_nodes(
        root_nodes(rows.select(column), column), _LEVELS_PER_PLAN, enter_arrays
    )
    deep_json = F.when(
        _may_have_children(_LEVELS_PER_PLAN, enter_arrays), F.col(column).cast("string")
    )
    paths = stage(
        leaves.select("steps", kind.alias("kind"), deep_json.alias(column)).distinct()
    )
    census = paths.where(F.col(column).isNull()).drop(column)
    deep_documents = paths.select(column).dropna()
    if deep_documents.isEmpty():
        return census
    deep_leaves = _extract_deep_leaves(
        root_nodes(deep_documents.distinct(), column), enter_arrays
    )
    return stage(census.union(deep_leaves.select("steps", kind)).distinct())


def infer_paths(rows: DataFrame, column: str) -> DataFrame:
    """Infer the schema of all valid documents as one row per path: ``steps`` and ``data_type``.

    Nulls and empty strings are ignored for type inference. Integers widen to doubles; any other
    mix of kinds, or no value at all, falls back to string, and its child paths are dropped. Field
    names are case-sensitive.
    """
    census = take_census(rows, column, True)
    kind = F.col("kind")
    length = F.col("length")
    elements = census.where(kind == ARRAY).select(
        F.array_append("steps", None), F.lit(NULL)
    )
    prefix = F.slice("steps", 1, length)
    container_kind = F.when(F.get("steps", length).isNull(), ARRAY).otherwise(OBJECT)
    observed_kind = F.when(length < F.size("steps"), container_kind).when(
        ~kind.isin(NULL, EMPTY_STRING), kind
    )
    min_kind = F.min(observed_kind)
    max_kind = F.max(observed_kind)
    merged_type = F.when(min_kind == max_kind, min_kind).when(
        F.every(observed_kind.isin(BIGINT, DOUBLE)), DOUBLE
    )
    typed_paths = (
        _with_prefixes(census.union(elements))
        .groupBy(prefix)
        .agg(merged_type.otherwise(STRING))
    )
    typed_paths = stage(typed_paths.toDF("steps", "data_type"))
    string_paths = typed_paths.where(F.col("data_type") == STRING).select(
        F.col("steps").alias("string")
    )
    ancestors = _with_prefixes(typed_paths).where(length < F.size("steps"))
    string_descendants = ancestors.join(string_paths, prefix == F.col("string")).select(
        "steps"
    )
    return typed_paths.join(string_descendants, "steps", "left_anti")


def infer_schema(rows: DataFrame, column: str) -> StructType:
    """Return the result of :func:`infer_paths` as a schema for ``parse_documents``."""
    return schema_from_paths(infer_paths(rows, column))


def schema_from_paths(paths: DataFrame) -> StructType:
    members: dict[PathSteps, dict[str | None, str]] = defaultdict(dict)
    for steps, kind in paths.select("steps", "data_type").collect():
        members[tuple(steps[:-1])][steps[-1]] = kind
    scalar_types = {
        kind: DataType.fromDDL(kind) for kind in (BOOLEAN, BIGINT, DOUBLE, STRING)
    }

    def build_type(steps: PathSteps, kind: str) -> DataType:
        if kind in scalar_types:
            return scalar_types[kind]
        child_types = {
            name: build_type((*steps, name), child_kind)
            for name, child_kind in members[steps].items()
        }
        if kind == ARRAY:
            return ArrayType(child_types[None])
        return StructType(
            [StructField(name, child_types[name]) for name in sorted(child_types)]
        )

    return build_type((), OBJECT)


def kind_name(data_type: DataType) -> str:
    """Return the JSON value kind that corresponds to ``data_type``."""
    return data_type.simpleString().partition("<")[0]


def extract_leaves(rows: DataFrame, column: str, census: DataFrame) -> DataFrame:
    """Return a node for each non-object value, down to the maximum depth in ``census``."""
    roots = root_nodes(rows, column).drop(column)
    max_depth = census.agg(F.max(F.size("steps"))).first()[0] or 0
    leaves = explode_nodes(roots, min(max_depth, _LEVELS_PER_PLAN))
    if max_depth > _LEVELS_PER_PLAN:
        leaves = leaves.unionByName(_extract_deep_leaves(roots, enter_arrays=False))
    return leaves.where(F.col("kind") != OBJECT)


def flatten_to_columns(rows: DataFrame, column: str, census: DataFrame) -> DataFrame:
    """Flatten valid documents into one column per leaf in ``census``, named by its dotted path.

    ``census`` must be built with ``enter_arrays=False``. Arrays and mixed-kind leaves become
    strings.
    """
    passthrough_columns = [name for name in rows.columns if name != column]
    path_kinds = sorted(census.groupBy("steps").agg(F.collect_set("kind")).collect())
    leaf_kinds = {
        tuple(steps): set(kinds) for steps, kinds in path_kinds if kinds != [OBJECT]
    }
    parent_paths = {
        tuple(steps[:length]) for steps, _ in path_kinds for length in range(len(steps))
    }
    leaf_types = {
        steps: _scalar_type(kinds - {OBJECT, NULL})
        for steps, kinds in leaf_kinds.items()
    }
    object_paths = parent_paths | {
        steps for steps, kinds in leaf_kinds.items() if OBJECT in kinds
    }
    document = F.col(column)
    as_struct, get_field = _cast_upper_levels(
        document, leaf_types | dict.fromkeys(object_paths, OBJECT)
    )

    def extract_leaf(fields: Column, steps: PathSteps) -> Column:
        in_struct = len(steps) <= _LEVELS_PER_PLAN
        if steps not in object_paths:
            return (
                get_field(fields, steps)
                if in_struct
                else _get_at_path(document, steps, leaf_types[steps])
            )
        as_object = (
            get_field(fields, steps)
            if in_struct
            else _get_at_path(document, steps, "struct<>")
        )
        return F.when(
            as_object.isNull(), _get_at_path(document, steps, leaf_types[steps])
        )

    def build_leaf_columns(fields: Column) -> list[Column]:
        names = deduplicate_column_names(
            map(".".join, leaf_kinds), taken=passthrough_columns
        )
        return [
            extract_leaf(fields, steps).alias(name)
            for name, steps in zip(names, leaf_kinds)
        ]

    return expand_column(
        as_variants(rows, column), column, build_leaf_columns, as_struct
    )


def _cast_upper_levels(
    document: Column, kinds: Mapping[PathSteps, str]
) -> tuple[Column, Callable[[Column, PathSteps], Column]]:
    """Cast the upper levels of a variant to a struct and return it with a path accessor function.

    A single cast visits only the fields present in a document, whereas per-path lookups incur a
    cost for every known path.
    """
    members: dict[PathSteps, list[PathSteps]] = defaultdict(list)
    for steps in sorted(kinds):
        if 0 < len(steps) <= _LEVELS_PER_PLAN:
            members[steps[:-1]].append(steps)
    scalar_types = {
        kind: DataType.fromDDL(kind) for kind in set(kinds.values()) - {OBJECT}
    }
    # The cast is case-sensitive but field selection is not, so fields get positional aliases.
    aliases = {
        steps: f"f{n}"
        for children in members.values()
        for n, steps in enumerate(children)
    }

    def build_type(steps: PathSteps, get_name: Callable[[PathSteps], str]) -> DataType:
        if kinds.get(steps) in scalar_types:
            return scalar_types[kinds[steps]]
        return StructType(
            [
                StructField(get_name(child), build_type(child, get_name))
                for child in members[steps]
            ]
        )

    def get_field(fields: Column, steps: PathSteps) -> Column:
        return get_field(fields, steps[:-1])[aliases[steps]] if steps else fields

    named_struct = document.try_cast(build_type((), lambda steps: steps[-1]))
    return named_struct.cast(build_type((), aliases.get)), get_field


def _may_have_children(depth: int, enter_arrays: bool) -> Column:
    """Check whether a node exploded to ``depth`` may still have children."""
    container_kinds = (OBJECT, ARRAY) if enter_arrays else (OBJECT,)
    return (F.size("steps") == depth) & F.col("kind").isin(*container_kinds)


def _extract_deep_leaves(roots: DataFrame, enter_arrays: bool) -> DataFrame:
    """Extract leaves too deep for one query plan. Each pass stages only the remaining subtrees."""
    depth, leaf_dfs = _LEVELS_PER_PLAN, []
    nodes = explode_nodes(roots, depth, enter_arrays).where(
        _may_have_children(depth, enter_arrays)
    )
    while not leaf_dfs or not nodes.isEmpty():
        exploded_df = stage(
            explode_nodes(nodes.drop("kind"), _LEVELS_PER_PLAN, enter_arrays)
        )
        depth += _LEVELS_PER_PLAN
        nodes = exploded_df.where(_may_have_children(depth, enter_arrays))
        leaf_dfs.append(exploded_df.where(~_may_have_children(depth, enter_arrays)))
    return reduce(DataFrame.union, leaf_dfs)


def _with_prefixes(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per prefix ``length``, from 1 to the full path length."""
    lengths = F.explode(F.sequence(F.lit(0), F.size("steps")))
    return paths.withColumn("length", lengths).where(F.col("length") > 0)


def _get_at_path(value: Column, steps: PathSteps, data_type: str) -> Column:
    if all(re.fullmatch(r"\w+", name, re.ASCII) for name in steps):
        return F.try_variant_get(value, "$." + ".".join(steps), data_type)
    # Variant path syntax cannot quote every field name, but a map lookup accepts any key.
    member = reduce(
        lambda node, name: node.try_cast("map<string,variant>")[name], steps, value
    )
    return F.try_variant_get(member, "$", data_type)


def _kind_of(value: Column) -> Column:
    # Keys are prefixes of the type names that ``schema_of_variant`` returns for JSON values.
    kinds = {
        "STR": STRING,
        "BIG": BIGINT,
        "ARR": ARRAY,
        "OBJ": OBJECT,
        "BOO": BOOLEAN,
        "DEC": DOUBLE,
        "DOU": DOUBLE,
        "VOI": NULL,
    }
    lookup = F.map_from_arrays(F.lit(list(kinds)), F.lit(list(kinds.values())))
    return lookup[F.substring(F.schema_of_variant(value), 1, 3)]


def _scalar_type(kinds: Set[str]) -> str:
    if kinds in ({BOOLEAN}, {BIGINT}):
        return min(kinds)
    return DOUBLE if kinds - {BIGINT} == {DOUBLE} else STRING
