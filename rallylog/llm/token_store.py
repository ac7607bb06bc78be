"""Token ids stored as raw binary shards, with a perfect hash index for O(1) document lookup.

A store is a directory with the following files. All numbers are little-endian.

- ``manifest.json`` is written last. It records the files below and the token id width.
- ``*.bin`` are the shards, holding only token ids, with documents in ascending ``doc_id`` order.
  Read in manifest order they form a single stream, which a trainer can memory-map.
- ``*.idx`` are the parts of the index, hash-partitioned by key. Each holds a length-prefixed
  minimal perfect hash function and one :data:`SLOT_DTYPE` record per key. Slots store a 64-bit
  fingerprint instead of the key, which is used to reject unknown keys.
- ``keys`` is a Parquet table that lists the keys.

A key is a nullable ``doc_id`` plus ``occurrence``, the zero-based row number within that id. Each
task attempt writes to a unique file name, and only files from committed attempts are listed in the
manifest, so task failures and retries are safe.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rallylog.files import SharedPath
from rallylog.llm.arrays import Ragged, lengths_to_offsets, run_offsets
from rallylog.llm.perfect_hash import PerfectHash, hash_keys
from rallylog.llm.tasks import (
    Columns,
    group_count,
    map_columns,
    map_groups,
    map_partitions,
    stage_and_clean_shuffles,
)
from rallylog.llm.tokens import encode_documents, broadcast_tokenizer
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import row_number

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_PART_SEED, _FINGERPRINT_SEED = -1, -2
_KEY_SCHEMA = "doc_id long, occurrence long"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard int, offset long, n_tokens long"
_WRITE_RESULT_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, file string"
_MANIFEST_FILE = "manifest.json"
_TOKENS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str | Path,
    end_id: int,
    shard_text_bytes: int = 32 << 20,
    keys_per_part: int = 1 << 20,
) -> None:
    """Tokenize each text, append ``end_id`` and write to ``folder``, which must not hold a store.

    Null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort last, and duplicates
    are ordered by text hash. Other columns are dropped, and empty input gives an empty store. Token
    ids take two bytes if the vocabulary fits, else four. Executors write through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, folder)
    run_id = uuid4().hex
    if (root / _MANIFEST_FILE).exists():
        raise FileExistsError(f"{folder} holds a token store already")
    definition = broadcast_tokenizer(spark, tokenizer)
    base = (root / run_id).uri()
    max_token_id = max(
        end_id, *Tokenizer.from_str(definition.value).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    texts_df = docs.select(F.col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    num_docs, total_bytes = texts_df.select(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts_df = texts_df.repartitionByRange(
        group_count(spark, total_bytes, shard_text_bytes), *sort_keys
    )
    write = partial(_write_shard, base, definition, end_id, id_type)
    written_df = stage_and_clean_shuffles(
        map_partitions(
            texts_df.sortWithinPartitions(*sort_keys), write, _WRITE_RESULT_SCHEMA
        )
    )
    numbered = Sequences.of(written_df, "doc_id", ["shard", "offset"]).scan(
        occurrence=row_number()
    )
    locations_df = stage_and_clean_shuffles(
        numbered.with_columns(occurrence=F.col("occurrence") - 1).rows()
    )
    locations_df.select("doc_id", "occurrence").write.parquet(f"{root}/{run_id}/keys")

    num_parts = group_count(spark, num_docs, keys_per_part)
    assigned_df = _with_index_part(locations_df.drop("file"), num_parts)
    index_df = map_groups(
        partial(_write_index_part, base),
        "part int, file string",
        assigned_df,
        key="part",
        groups=num_parts,
    )
    shards = sorted(
        locations_df.groupBy("shard", "file").agg(F.sum("n_tokens")).collect()
    )
    starts = lengths_to_offsets([num_tokens for _, _, num_tokens in shards]).tolist()
    manifest = {
        "run": run_id,
        "id_type": id_type,
        "n_tokens": starts[-1],
        "n_parts": num_parts,
        "parts": dict(index_df.collect()),
        "shards": {
            row.shard: {"file": row.file, "start": start}
            for row, start in zip(shards, starts)
        },
    }
    if {row.file for row in shards} - set((root / run_id).names()):
        raise OSError(f"{folder} is not shared between the executors and this host")
    (root / _MANIFEST_FILE).publish_text(json.dumps(manifest))


def read_tokens(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read the documents with the given ``keys``, or all documents, using index lookups.

    ``keys`` has ``doc_id`` and optionally ``occurrence`` (default 0). Unknown keys are skipped. The
    result has both key columns, ``start`` (the global token offset), ``n_tokens`` and ``ids``,
    encoded as little-endian 32-bit integers.
    """
    store = TokenStore(SharedPath(spark, folder).uri())
    if keys is None:
        keys = spark.read.schema(_KEY_SCHEMA).parquet(
            f"{folder}/{store.manifest['run']}/keys"
        )
    occurrence = F.col("occurrence") if "occurrence" in keys.columns else F.lit(None)
    keys = keys.select(
        F.col("doc_id").cast("long"), F.coalesce(occurrence.cast("long"), F.lit(0))
    )
    num_parts = store.manifest["n_parts"]
    broadcast_store = spark.sparkContext.broadcast(store)

    def locate(part: int, table: pa.Table) -> Columns:
        found, slots = broadcast_store.value.find(
            part, _encode_keys(table["doc_id"], table["occurrence"])
        )
        key_columns = {
            name: table[name].filter(found) for name in ("doc_id", "occurrence")
        }
        return key_columns | {
            name: slots[name] for name in ("shard", "offset", "n_tokens")
        }

    def fetch(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return chain.from_iterable(
            map(partial(_fetch_tokens, broadcast_store.value), slices)
        )

    assigned_df = _with_index_part(keys.toDF("doc_id", "occurrence"), num_parts)
    locations_df = map_groups(
        locate, _LOCATION_SCHEMA, assigned_df, key="part", groups=num_parts
    )
    locations_df = locations_df.repartitionById(
        max(len(store.manifest["shards"]), 1), "shard"
    )
    output_schema = f"{_KEY_SCHEMA}, start long, n_tokens long, ids binary"
    return map_partitions(
        locations_df.sortWithinPartitions("shard", "offset"), fetch, output_schema
    )


class TokenStore:
    """Reads documents from a store by key, in a Spark task or a training data loader."""

    def __init__(self, uri: str):
        self.manifest = json.loads(_read(f"{uri}/{_MANIFEST_FILE}"))
        self._base = f"{uri}/{self.manifest['run']}"

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes two reads once its hash function is cached."""
        key = _encode_keys(pa.array([doc_id], pa.int64()), pa.array([occurrence]))
        _, slots = self.find(_assign_index_parts(key, self.manifest["n_parts"])[0], key)
        return (
            self.ids(*slots[["shard", "offset", "n_tokens"]][0].item())
            if len(slots)
            else None
        )

    def find(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index part. Return a mask of the keys found, and their slots."""
        found = np.zeros(len(keys), bool)
        slots = np.empty(0, SLOT_DTYPE)
        if filename := self.manifest["parts"].get(str(part)):
            perfect_hash, table_offset = _load_perfect_hash(f"{self._base}/{filename}")
            slot_indices = perfect_hash.slots(keys)
            slot_indices = slot_indices[found := slot_indices >= 0]
        if found.any():
            first_slot = int(slot_indices.min())
            num_slots = int(np.ptp(slot_indices)) + 1
            content = _read(
                f"{self._base}/{filename}",
                table_offset + first_slot * SLOT_DTYPE.itemsize,
                num_slots * SLOT_DTYPE.itemsize,
            )
            slots = np.frombuffer(content, SLOT_DTYPE)[slot_indices - first_slot]
            fingerprint_matches = slots["fingerprint"] == hash_keys(
                keys[found], _FINGERPRINT_SEED
            )
            found[found], slots = fingerprint_matches, slots[fingerprint_matches]
        return found, slots

    def ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        dtype = np.dtype(self.manifest["id_type"])
        filename = self.manifest["shards"][str(shard)]["file"]
        content = _read(
            f"{self._base}/{filename}", offset * dtype.itemsize, count * dtype.itemsize
        )
        return np.frombuffer(content, dtype, count)


def _write_shard(
    base: str,
    definition: Broadcast[str],
    end_id: int,
    id_type: str,
    slices: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a sorted partition as one shard and yield the location of each document."""
    if (first_batch := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    filename = f"{shard:07d}-{uuid4().hex}.bin"
    with _open_output_stream(f"{base}/{filename}") as file:
        for batch in chain([first_batch], slices):
            ids = encode_documents(definition.value, batch["text"], end_id)
            file.write(ids.values.astype(id_type).tobytes())
            yield {
                "doc_id": batch["doc_id"],
                "shard": shard,
                "offset": tokens_written + ids.starts,
                "n_tokens": ids.lengths,
                "file": pa.repeat(filename, len(ids)),
            }
            tokens_written += len(ids.values)


def _write_index_part(base: str, part: int, places: pa.Table) -> Columns:
    keys = _encode_keys(places["doc_id"], places["occurrence"])
    perfect_hash = PerfectHash.build(keys)
    slots = np.empty(len(keys), SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    slots["fingerprint"][slot_indices] = hash_keys(keys, _FINGERPRINT_SEED)
    for field in ("shard", "offset", "n_tokens"):
        slots[field][slot_indices] = places[field].to_numpy()
    filename = f"{part:07d}-{uuid4().hex}.idx"
    serialized_hash = perfect_hash.to_bytes()
    with _open_output_stream(f"{base}/{filename}") as file:
        file.write(
            len(serialized_hash).to_bytes(8, "little")
            + serialized_hash
            + slots.tobytes()
        )
    return {"part": part, "file": [filename]}


def _fetch_tokens(store: TokenStore, places: pa.RecordBatch) -> Iterator[Columns]:
    """Read token ids at sorted locations, coalescing nearby ranges into a single read."""
    shards, offsets, counts = (
        places[name].to_numpy() for name in ("shard", "offset", "n_tokens")
    )
    boundaries = run_offsets(shards, offsets // _TOKENS_PER_READ).tolist()
    for row_slice in map(slice, boundaries, boundaries[1:]):
        shard = int(shards[row_slice.start])
        first_offset = int(offsets[row_slice.start])
        block = store.ids(
            shard,
            first_offset,
            int((offsets[row_slice] + counts[row_slice]).max()) - first_offset,
        )
        ids = Ragged.cut(
            block.astype("<u4"), offsets[row_slice] - first_offset, counts[row_slice]
        )
        yield {
            name: places[name][row_slice]
            for name in ("doc_id", "occurrence", "n_tokens")
        } | {
            "start": store.manifest["shards"][str(shard)]["start"] + offsets[row_slice],
            "ids": ids.to_binary(),
        }


def _encode_keys(doc_ids: pa.Array, occurrences: pa.Array) -> np.ndarray:
    is_null = doc_ids.is_null().to_numpy(False)
    return np.column_stack(
        [doc_ids.fill_null(0).to_numpy(), 2 * occurrences.to_numpy() + is_null]
    )


def _assign_index_parts(keys: np.ndarray, num_parts: int) -> np.ndarray:
    return hash_keys(keys, _PART_SEED) % num_parts


def _with_index_part(df: DataFrame, num_parts: int) -> DataFrame:
    def index_part(doc_ids: pa.Array, occurrences: pa.Array) -> pa.Array:
        return pa.array(
            _assign_index_parts(_encode_keys(doc_ids, occurrences), num_parts)
        )

    return df.withColumn("part", map_columns(index_part, "int", "doc_id", "occurrence"))


@lru_cache(maxsize=64)
def _load_perfect_hash(uri: str) -> tuple[PerfectHash, int]:
    """Return an index part's hash function and the byte offset of its slot table."""
    size = int.from_bytes(_read(uri, 0, 8), "little")
    return PerfectHash.from_bytes(_read(uri, 8, size)), 8 + size


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path)


def _read(uri: str, offset: int = 0, size: int | None = None) -> bytes:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        file.seek(offset)
        return file.read(size)
