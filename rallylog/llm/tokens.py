"""Text tokenization, with a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rallylog.llm.arrays import Ragged, distinct, lengths_to_offsets

Encode = Callable[[Sequence[str]], list[list[int]]]

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 4096
_WORDS_PER_TEXT = 64
_IDS_TYPE = pa.list_(pa.int32())
# The final UTF-8 bytes of non-ASCII whitespace characters.
_WIDE_SPACE_ENDINGS = [*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast[str]:
    """Broadcast the contents of a ``tokenizer.json`` so executors do not need the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_documents(definition: str, texts: pa.Array, end_id: int) -> Ragged:
    """Encode each text with the tokenizers library, appending ``end_id`` and no other tokens."""
    ids = _library_encoder(definition)(texts)
    return Ragged(
        np.insert(ids.values, ids.offsets[1:], end_id),
        lengths_to_offsets(ids.lengths + 1),
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which encodes words independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = ("lstrip", "rstrip", "single_word")
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )


class WordCache:
    """Caches the token ids of the most frequently used words and calls ``encode`` on cache misses.

    Texts are split only where a byte-level tokenizer splits regardless of context: before
    whitespace that follows non-whitespace, and between ASCII alphanumerics and punctuation.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], added_tokens: Iterable[str]
    ):
        self._encode = encode
        self._cuts = _build_split_table(added_tokens)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _IDS_TYPE)
        self._uses = np.empty(0, np.int64)

    def __call__(self, texts: pa.Array) -> Ragged:
        data = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        ]
        is_boundary[data.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words, codes = distinct(Ragged(data.values, offsets).to_binary())
        ids = self._look_up(words).take(codes)
        return Ragged(ids.values, ids.offsets[np.searchsorted(offsets, data.offsets)])

    def _look_up(self, words: pa.Array) -> Ragged:
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(False)
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = Ragged.of_lists(self._ids.take(cache_indices))
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            top_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
            )
            self._words, self._ids = self._words.take(top_indices), self._ids.take(
                top_indices
            )
            self._uses = (self._uses[top_indices] * 7 + 7) // 8
        return ids


@lru_cache(maxsize=1)
def _library_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not is_plain_byte_level(config):
        return lambda texts: Ragged.of_lists(encode_each(encode, texts))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, token_id in vocabulary.items():
        widths[token_id] = len(token.encode() if token in added_tokens else token)
    return WordCache(
        partial(_encode_concatenated, encode, _build_split_table(added_tokens), widths),
        added_tokens,
    )


def _encode_concatenated(
    encode: Encode, cuts: np.ndarray, widths: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Concatenate words at safe boundaries to reduce encode calls, then split ids by byte offset."""
    data = Ragged.of_bytes(words)
    boundary_pairs = (
        data.values[data.starts - 1].astype(np.uint16) << 8 | data.values[data.starts]
    )
    is_boundary = np.append(~cuts[boundary_pairs], True)
    is_boundary[::_WORDS_PER_TEXT] = True
    concatenated = Ragged(data.values, data.offsets[is_boundary]).to_binary()
    ids = Ragged.of_lists(
        encode_each(encode, concatenated, _WORDS_PER_CALL // _WORDS_PER_TEXT)
    ).values
    byte_offsets = lengths_to_offsets(widths[ids])
    if byte_offsets[-1] != len(data.values):
        # Invalid UTF-8 was replaced, so the token ids no longer align with the input bytes.
        return encode_each(encode, words)
    return Ragged(ids, np.searchsorted(byte_offsets, data.offsets)).to_lists()


def encode_each(
    encode: Encode, texts: pa.Array, per_call: int = _WORDS_PER_CALL
) -> pa.ListArray:
    raw = Ragged.of_bytes(texts).to_binary().to_numpy(False)
    decoded = (text.decode(errors="replace") for text in raw)
    chunks = [
        pa.array(encode(batch), _IDS_TYPE) for batch in batched(decoded, per_call)
    ]
    return pa.chunked_array(chunks, _IDS_TYPE).combine_chunks()


def _build_split_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of whether text can be split between each pair of bytes."""
    spaces = list(whitespace.encode())
    alphanumerics = list((ascii_letters + digits).encode())
    can_split = np.zeros((256, 256), bool)
    can_split[:, spaces] = True
    can_split[spaces + _WIDE_SPACE_ENDINGS] = False
    can_split[np.ix_(alphanumerics, list(punctuation.encode()))] = True
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            can_split[pair] = False
    return can_split.ravel()
