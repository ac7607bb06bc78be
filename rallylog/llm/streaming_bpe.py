"""Byte-pair encoding and decoding as streaming transducers with constant memory.

A merge list bounds how far back future input can change the tokenization (Berglund and van der
Merwe, "Formalizing BPE tokenization"). The encoder computes this *lookahead* bound and emits each
token once it falls outside it, so even an arbitrarily long word needs only a small buffer. Token
ids match those of the tokenizers library for byte-level BPE definitions.

The encoder returns to its initial state between words, so each task caches the output for its most
frequent words.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from rallylog.llm.arrays import Ragged
from rallylog.llm.tasks import map_columns
from rallylog.llm.tokens import (
    WordCache,
    encode_each,
    broadcast_tokenizer,
    is_plain_byte_level,
)

# BPE merges never cross pre-token boundaries. Expects text mapped to ASCII character classes.
_PRETOKEN_PATTERN = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+", re.ASCII
)
# A pre-token is guaranteed to be complete once this many characters follow it.
_PRETOKEN_LOOKAHEAD = 2
_NO_MERGE = 1 << 62
_CHUNK_SIZE = 4096


def encode_texts(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Null or empty text produces an empty array.

    Added tokens are matched in the text. No prefix or suffix tokens are inserted, and there is no
    truncation or padding. Each row is encoded independently and in full. An existing ``ids`` column
    is replaced, other columns are preserved, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return _cached_encoder(definition.value)(texts).to_lists()

    return docs.withColumn("ids", map_columns(encode, "array<int>", "text"))


def decode_ids(df: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer)

    def decode(id_lists: pa.Array) -> pa.Array:
        decoder = _cached_decoder(definition.value)
        token_ids = Ragged(
            id_lists.flatten().fill_null(-1).to_numpy(),
            Ragged.of_lists(id_lists).offsets,
        )
        return pa.array(
            ["".join(decoder.stream(_iter_chunks(ids))) for ids in token_ids],
            pa.string(),
        )

    return df.withColumn("decoded", map_columns(decode, "string", "ids"))


def compute_lookahead_bound(merges: Iterable[Sequence[str]]) -> int:
    """Return the maximum number of trailing bytes whose tokenization future input can change.

    The unstable suffix starts empty. Each merge, in rank order, can extend it over its left token,
    but only if its right token can start at the suffix boundary. ``bounds`` tracks, per token, the
    maximum distance of that boundary from the end of the input.
    """
    bounds: dict[str, int] = {}
    for left, right in merges:
        uses_undefined_token = any(
            len(part) > 1 and part not in bounds for part in (left, right)
        )
        if uses_undefined_token or left + right in bounds:
            raise ValueError(
                "every token must come from one merge, listed before its uses"
            )
        bounds[left] = bounds[left + right] = max(
            bounds.get(left, 0), bounds.get(right, 0) + len(left)
        )
    return max(bounds.values(), default=0)


class Encoder:
    """Incremental BPE encoder for text chunks of any size. Reusable after :meth:`finish`."""

    def __init__(self, definition: str):
        settings = _byte_level_settings(definition)
        vocabulary = settings["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in settings["model"]["merges"]
        ]
        self.lookahead = compute_lookahead_bound(merges)
        self.added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._longest_added = max(map(len, self.added), default=0)
        self._byte_ids = [vocabulary[symbol] for symbol in _byte_symbols()]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._products = [vocabulary[left + right] for left, right in merges]
        self._widths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._text, self._piece = "", b""

    @property
    def buffered(self) -> int:
        """Number of buffered characters and bytes not yet emitted as token ids."""
        return len(self._text) + len(self._piece)

    def encode(self, text: str) -> list[int]:
        """Reset the encoder and return the token ids of a complete text."""
        self._text, self._piece = "", b""
        *chunks, last_chunk = _iter_chunks(text) if len(text) > _CHUNK_SIZE else [text]
        return [token for chunk in chunks for token in self.feed(chunk)] + self.finish(
            last_chunk
        )

    def feed(self, chunk: str) -> list[int]:
        """Consume a text chunk and return the token ids that future input cannot change."""
        text = self._text + chunk
        safe_end = max(len(text) - self._longest_added, 0)
        ids, consumed = self._through_added_tokens(text, safe_end)
        limit = safe_end - _PRETOKEN_LOOKAHEAD
        for match in _PRETOKEN_PATTERN.finditer(
            _to_ascii_classes(text), consumed, safe_end
        ):
            if match.end() > limit:
                # Buffer enough of the incomplete pre-token for the regex to resume the same match.
                end = max(consumed, limit - 2 * _PRETOKEN_LOOKAHEAD)
                ids += self._extend_piece(text[consumed:end])
                consumed = end
                break
            ids += self._close_piece(text[consumed : match.end()])
            consumed = match.end()
        self._text = text[consumed:]
        return ids

    def finish(self, chunk: str = "") -> list[int]:
        """Consume the final chunk and flush all remaining token ids."""
        text, self._text = self._text + chunk, ""
        ids, consumed = self._through_added_tokens(text, len(text))
        return ids + self._close_all(text[consumed:])

    def _through_added_tokens(self, text: str, limit: int) -> tuple[list[int], int]:
        """Encode through the last added token that starts before ``limit``.

        Returns the token ids and the number of characters consumed.
        """
        ids, consumed = [], 0
        while (
            match := self._added_pattern.search(text, consumed)
        ) and match.start() < limit:
            ids += [
                *self._close_all(text[consumed : match.start()]),
                self.added[match[0]],
            ]
            consumed = match.end()
        return ids, consumed

    def _close_all(self, text: str) -> list[int]:
        ids = []
        for match in _PRETOKEN_PATTERN.finditer(_to_ascii_classes(text)):
            ids += self._close_piece(text[match.start() : match.end()])
        return ids

    def _extend_piece(self, text: str) -> list[int]:
        """Append to the current pre-token and emit the tokens outside the lookahead bound."""
        ids = []
        data = text.encode()
        step = self.lookahead + 1
        for start in range(0, len(data), step):
            self._piece += data[start : start + step]
            for token in self._merge(self._piece):
                if len(self._piece) - self._widths[token] < self.lookahead:
                    break
                ids.append(token)
                self._piece = self._piece[self._widths[token] :]
        return ids

    def _close_piece(self, text: str) -> list[int]:
        if len(text) > self.lookahead:
            return self._extend_piece(text) + self._close_piece("")
        pretoken, self._piece = self._piece + text.encode(), b""
        return self._merge(pretoken)

    def _merge(self, pretoken: bytes) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        tokens = [self._byte_ids[byte] for byte in pretoken]
        ranks = [
            get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:], strict=False)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._products[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE)
        return tokens


class Decoder:
    """Incremental decoder. Its only state is up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, definition: str):
        settings = _byte_level_settings(definition)
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        # Out-of-range ids are clipped to the empty sentinel entries at both ends.
        self._bytes = np.full(max(id_to_token) + 3, b"", object)
        for token_id, token in id_to_token.items():
            is_byte_level = symbol_to_byte.keys() >= set(token)
            self._bytes[token_id + 1] = (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        self._unfinished = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Consume token ids and return the decoded text, buffering any incomplete character."""
        tokens = self._bytes.take(np.asarray(ids, np.int64) + 1, mode="clip")
        data = self._unfinished + b"".join(tokens.tolist())
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Reset the decoder and yield the text of one token sequence, chunk by chunk."""
        self._unfinished = b""
        yield from map(self.feed, chunks)
        yield self.finish()


class _CharClassMap(dict):
    """Maps each character to an ASCII one of the same class: letter, number, whitespace or other.

    Classes come from the tokenizers library because its Unicode tables differ from Python's.
    """

    def __missing__(self, code_point: int) -> str:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        character = chr(code_point)
        matches = (
            candidate
            for candidate in "a0\t!"
            if len(pre_tokenize(candidate + character)) == 1
        )
        self[code_point] = character if character.isascii() else next(matches)
        return self[code_point]


_CHAR_CLASS_MAP = _CharClassMap()


def _to_ascii_classes(text: str) -> str:
    return text if text.isascii() else text.translate(_CHAR_CLASS_MAP)


def _iter_chunks(sequence: Sequence) -> Iterator[Sequence]:
    return (
        sequence[start : start + _CHUNK_SIZE]
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )


@cache
def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, else a code point from 256 up."""
    spare_code_points = iter(range(256, 512))
    is_visible = [
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    ]
    return [
        chr(byte if is_visible[byte] else next(spare_code_points))
        for byte in range(256)
    ]


def _byte_level_settings(definition: str) -> dict:
    settings = json.loads(definition)
    model = settings["model"]
    affix_options = ("continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, (*affix_options, "ignore_merges"))
    )
    if not (is_plain_bpe and is_plain_byte_level(settings)):
        raise ValueError("only plain byte-level BPE definitions can be streamed")
    return settings


@lru_cache(maxsize=1)
def _cached_encoder(definition: str) -> WordCache:
    encoder = Encoder(definition)
    encode = partial(encode_each, lambda words: list(map(encoder.encode, words)))
    return WordCache(encode, encoder.added)


@lru_cache(maxsize=1)
def _cached_decoder(definition: str) -> Decoder:
    return Decoder(definition)
