"""Incremental, reversible line-level deduplication across documents.

A :class:`LineIndex` maintains three tables, identifying each line by a 128-bit hash:

- ``references`` maps lines to the documents containing them, so changes are exactly reversible;
- ``counts`` stores each repeated line's exact document count and the document that retains it;
- ``filters`` stores one cuckoo filter of repeated lines per shard, using two bytes per slot.

Cleaning a text first probes the filters with its lines. Most miss and are kept without further
lookups; hits are verified against ``counts``. A line is added to its filter when its count reaches
the threshold and removed when it falls below, which is safe only because the counts are exact.

Each change appends only the affected rows and becomes visible once its small commit file is
published. Nothing is overwritten, so a failed job leaves the index unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.files import SharedPath
from rallylog.llm.arrays import Ragged, join_lines
from rallylog.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from rallylog.llm.cuckoo import CuckooFilter
from rallylog.llm.tasks import (
    Columns,
    freeing_shuffles,
    group_count,
    group_of,
    map_groups,
    map_partitions,
    stage_and_clean_shuffles,
)

_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "high long, low long, doc_id long, held boolean, version int",
    "counts": "high long, low long, n_docs long, keeper long, entered int, version int",
    "filters": "shard int, buckets int, fingerprints binary, version int",
}
_PROBES_SCHEMA = "high long, low long, block int"
_TEXT_BYTES_PER_SHARD = 64 << 20
_BLOCKS_PER_SHARD = _TEXT_BYTES_PER_SHARD // BLOCK_BYTES
_MAX_REQUESTERS = 1 << 18


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds that determine which lines are deduplicated.

    Lines are compared by *key*: the line with ASCII whitespace trimmed and A-Z lowercased. A key is
    *repeated* if it has at least ``min_chars`` code points and occurs in at least ``min_docs``
    distinct documents.
    """

    min_chars: int = 20
    min_docs: int = 3


class LineIndex:
    """A line index, created in or reopened from ``folder``. Supports one writer at a time.

    ``rule`` and ``shards`` are fixed by the first insert. The default is one shard per 64 MB of
    text in that insert; specify more if the corpus is expected to grow a hundredfold.

    Documents are identified by id. Rows sharing an id count as one document, and all of them retain
    the lines assigned to that id. Rows with a null id are not indexed and retain no repeated lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineDedupRule | None = None,
        shards: int | None = None,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        commits_dir = self._folder / "commits"
        versions = (
            [name for name in commits_dir.names() if name.isdigit()]
            if commits_dir.exists()
            else []
        )
        state = (
            json.loads((commits_dir / max(versions, key=int)).read_text())
            if versions
            else {}
        )
        self._version = len(versions)
        self._parts = state.get("parts", [])
        self._shards = state.get("shards", shards)
        self.rule = LineDedupRule(**state["rule"]) if state else rule or LineDedupRule()
        if rule not in (None, self.rule):
            raise ValueError(f"the index in {folder} was built with {self.rule}")

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of ``docs``. Idempotent; to update a document, delete it first."""
        if self._shards is None:
            (total_bytes,) = docs.select(F.sum(F.octet_length("text"))).first()
            self._shards = group_count(self._spark, total_bytes, _TEXT_BYTES_PER_SHARD)
        valid_docs = (
            docs.select(F.col("doc_id").cast("long"), "text")
            .toDF("doc_id", "text")
            .dropna()
        )
        extract_fn = partial(_extract_references, self.rule.min_chars)
        references = map_partitions(
            valid_docs, extract_fn, "high long, low long, doc_id long"
        )
        self._commit(references.withColumn("held", F.lit(True)), self._parts)

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove the documents in the ``doc_id`` column, as if they had never been inserted."""
        if self._parts:
            matched_refs = self._read("references").join(
                doc_ids.select("doc_id"), "doc_id", "left_semi"
            )
            self._commit(
                _active_references(matched_refs).withColumn("held", F.lit(False)),
                self._parts,
            )

    def compact(self, shards: int | None = None) -> None:
        """Rebuild all tables from the active references as a single part, resizing the filters."""
        if self._parts:
            self._shards = shards or self._shards
            self._commit(
                _active_references(self._read("references")).withColumn(
                    "held", F.lit(True)
                ),
                [],
            )

    def repeated_lines(self) -> DataFrame:
        """Return each repeated key (``high``, ``low``) with its ``n_docs`` and ``keeper``.

        ``keeper`` is the highest id among the documents containing the line.
        """
        return self._repeated(self._read("counts"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Add line counts and ``kept_text``, which omits repeated lines retained by another id.

        ``n_lines`` is the original line count and ``n_dropped`` is the number removed. Text is
        split on line feeds, so null or empty text counts as one empty line. ``docs`` need not be
        indexed. Existing columns with these three names are replaced; all others pass through.
        Empty input produces empty output.
        """
        corpus = BlockedCorpus(docs)
        min_chars = self.rule.min_chars
        candidates = self._ask_filters(
            corpus.map(partial(_build_probes, min_chars), _PROBES_SCHEMA), corpus.count
        )
        confirmed = self._repeated(
            candidates.join(self._read("counts"), _KEY_COLUMNS), "block"
        )
        added_schema = "kept_text string, n_lines long, n_dropped long"
        return corpus.annotate(partial(_drop_lines, min_chars), added_schema, confirmed)

    def _ask_filters(self, probes: DataFrame, num_blocks: int) -> DataFrame:
        """Return the probes that match their shard's cuckoo filter.

        When many blocks probe one shard, its filter is replicated across several tasks.
        """
        shards = self._shards or 1
        num_replicas = (
            num_blocks // min(_BLOCKS_PER_SHARD * shards, _MAX_REQUESTERS) + 1
        )
        replica_id = (
            group_of(shards, *_KEY_COLUMNS) * num_replicas
            + F.col("block") % num_replicas
        )
        probes = probes.withColumn("copy", replica_id)
        replica_ids = F.sequence(
            F.col("shard") * num_replicas, (F.col("shard") + 1) * num_replicas - 1
        )
        filters = self._filters(self._parts).withColumn("copy", F.explode(replica_ids))
        return map_groups(
            _filter_probes,
            _PROBES_SCHEMA,
            probes,
            filters,
            key="copy",
            groups=shards * num_replicas,
        )

    def _commit(self, references: DataFrame, base_parts: list[str]) -> None:
        """Write changed references, recount their keys, and update the affected filters."""
        part, version = uuid4().hex, self._version + 1

        def write_part(table: str, df: DataFrame) -> DataFrame:
            with freeing_shuffles(self._spark):
                df.withColumn("version", F.lit(version)).write.parquet(
                    self._path(table, part)
                )
            return self._read(table, [part])

        references = write_part("references", references)
        if base_parts:
            affected_keys = stage_and_clean_shuffles(
                references.select(_KEY_COLUMNS).distinct()
            )
            existing_refs = self._read("references", base_parts).join(
                affected_keys, _KEY_COLUMNS, "left_semi"
            )
            references = existing_refs.unionByName(references)
        counts = write_part(
            "counts", self._recount(references, self._read("counts", base_parts))
        )
        changes = counts.where("entered != 0").withColumn(
            "shard", group_of(self._shards, *_KEY_COLUMNS)
        )
        filter_schema = _TABLE_SCHEMAS["filters"].removesuffix(", version int")
        filters = self._filters(base_parts)
        updated_filters = map_groups(
            _update_filter,
            filter_schema,
            changes,
            filters,
            key="shard",
            groups=self._shards,
        )
        write_part("filters", updated_filters)
        state = {
            "rule": asdict(self.rule),
            "shards": self._shards,
            "parts": [*base_parts, part],
        }
        (self._folder / f"commits/{version}").publish_text(json.dumps(state))
        self._version, self._parts = version, state["parts"]

    def _recount(self, references: DataFrame, counts: DataFrame) -> DataFrame:
        """Recompute document counts for keys that are or were repeated.

        ``entered`` is 1 if the key became repeated, -1 if it no longer is, and 0 otherwise.
        """
        latest_refs = _latest(references, [*_KEY_COLUMNS, "doc_id"], "held")
        new_counts = latest_refs.groupBy(*_KEY_COLUMNS).agg(
            F.count_if("held").alias("n_docs"),
            F.max(F.when(F.col("held"), F.col("doc_id"))).alias("keeper"),
        )
        previously_repeated = self._repeated(counts).select(
            *_KEY_COLUMNS, F.lit(True).alias("was")
        )
        is_repeated = F.col("n_docs") >= self.rule.min_docs
        was_repeated = F.col("was").isNotNull()
        return (
            new_counts.join(previously_repeated, _KEY_COLUMNS, "left")
            .where(is_repeated | was_repeated)
            .withColumn("entered", is_repeated.cast("int") - was_repeated.cast("int"))
            .drop("was")
        )

    def _repeated(self, counts: DataFrame, *extra_keys: str) -> DataFrame:
        latest_counts = _latest(
            counts, [*_KEY_COLUMNS, *extra_keys], "n_docs", "keeper"
        )
        return latest_counts.where(F.col("n_docs") >= self.rule.min_docs)

    def _filters(self, parts: list[str]) -> DataFrame:
        return _latest(
            self._read("filters", parts), ["shard"], "buckets", "fingerprints"
        )

    def _read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        paths = [
            self._path(table, part)
            for part in (self._parts if parts is None else parts)
        ]
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)

    def _path(self, table: str, part: str) -> str:
        return f"{self._folder}/{table}/{part}"


class _Lines(NamedTuple):
    """A batch of texts split into lines.

    ``keyed`` holds the position (``line``, ``row``) and hash (``high``, ``low``) of each line that
    meets the minimum length.
    """

    lines: pa.ListArray
    keyed: pa.Table

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _Lines:
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(eligible_indices).cast(pa.binary()).to_numpy(False),
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        row_indices = pc.list_parent_indices(lines).take(eligible_indices)
        return cls(
            lines,
            pa.table(
                {"line": eligible_indices, "row": row_indices, "high": high, "low": low}
            ),
        )


def _latest(df: DataFrame, key: list[str], *value_columns: str) -> DataFrame:
    return df.groupBy(*key).agg(
        *(F.max_by(name, "version").alias(name) for name in value_columns)
    )


def _active_references(references: DataFrame) -> DataFrame:
    return (
        _latest(references, [*_KEY_COLUMNS, "doc_id"], "held")
        .where("held")
        .drop("held")
    )


def _distinct_rows(table: pa.Table, columns: list[str]) -> dict[str, pa.ChunkedArray]:
    distinct = table.group_by(columns, use_threads=False).aggregate([])
    return {name: distinct[name] for name in columns}


def _extract_references(
    min_chars: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slices:
        keys = _distinct_rows(
            _Lines.of(batch["text"], min_chars).keyed, [*_KEY_COLUMNS, "row"]
        )
        yield keys | {"doc_id": batch["doc_id"].take(keys["row"])}


def _build_probes(min_chars: int, block: Block) -> Columns:
    return _distinct_rows(_Lines.of(block.texts, min_chars).keyed, _KEY_COLUMNS) | {
        "block": block.number
    }


def _load_filter(table: pa.Table) -> CuckooFilter:
    return CuckooFilter.from_bytes(
        table["fingerprints"][0].as_py(), table["buckets"][0].as_py()
    )


def _update_filter(shard: int, moves: pa.Table, stored: pa.Table) -> Columns | None:
    if not moves.num_rows:
        return None
    keys = moves["low"].to_numpy()
    insert_mask = moves["entered"].to_numpy() > 0
    cuckoo_filter = (
        _load_filter(stored)
        if stored.num_rows
        else CuckooFilter.with_room_for(len(keys))
    )
    cuckoo_filter.remove(keys[~insert_mask])
    cuckoo_filter.add(np.sort(keys[insert_mask]))
    return {
        "shard": shard,
        "buckets": len(cuckoo_filter.table),
        "fingerprints": [cuckoo_filter.table.tobytes()],
    }


def _filter_probes(_: int, probes: pa.Table, stored: pa.Table) -> Columns | None:
    if not stored.num_rows:
        return None
    hits = probes.filter(_load_filter(stored).contains(probes["low"].to_numpy()))
    return {name: hits[name] for name in hits.column_names}


def _drop_lines(min_chars: int, block: Block, repeated: pa.Table) -> Columns:
    lines, line_keys = _Lines.of(block.texts, min_chars)
    hits = line_keys.join(repeated, _KEY_COLUMNS, join_type="inner", use_threads=False)
    is_duplicate = pc.not_equal(
        hits["keeper"], block.rows["doc_id"].take(hits["row"])
    ).fill_null(True)
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[hits["line"].filter(is_duplicate).to_numpy()] = False
    drop_mask = Ragged(~keep_mask, lines.offsets.to_numpy())
    return {
        "kept_text": join_lines(lines, keep_mask),
        "n_lines": drop_mask.lengths,
        "n_dropped": drop_mask.sums(drop_mask.values),
    }
