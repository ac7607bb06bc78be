"""Rule-based quality filtering using text statistics and per-host boilerplate detection.

Boilerplate such as menus, footers and notices repeats across many documents from the same host.
Lines are normalised and hashed, and their document frequency is computed per host. Lines above the
threshold are removed, and documents with too little remaining text are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.llm.arrays import (
    Ragged,
    join_lines,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
    word_hashes,
)
from rallylog.llm.tasks import (
    Columns,
    map_columns,
    stage_and_clean_shuffles,
    stage_aggregates,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_WHITESPACE = b" \t\n\v\f\r"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES_SCHEMA = "array<struct<number: int, hash: long, words: int>>"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. ``host`` names the column that holds each document's host.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated 5-grams. A line is boilerplate if it appears in
    more than ``max_line_docs`` of the host's documents and in more than ``max_line_share`` of them.
    Lines are compared after lowercasing A-Z, replacing digits with 0 and collapsing whitespace.
    A document is also rejected if less than ``min_words`` or ``min_kept_share`` of its words remain
    after boilerplate removal.
    """

    host: str = "source"
    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_docs: int = 3
    max_line_share: float = 0.005
    min_kept_share: float = 0.3

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the quality rules for each document.

        Adds the :func:`text_statistics` fields, ``base_failed``, ``n_boilerplate_lines``,
        ``n_boilerplate_words``, ``kept_text`` and ``kept``, replacing columns with the same names.
        Other columns are preserved, and empty input produces empty output.

        Null hosts are treated as one host. Rows with the same id, host and text count as one
        document and get the same result. Null or empty text has no words and fails. Text is
        shuffled only if a text column is used downstream.
        """
        temp_names = [f"column_{i}" for i in range(len(docs.columns))]
        host_hash = F.xxhash64(F.col(self.host).isNull(), self.host)
        keyed_df = docs.select(
            "*", "doc_id", F.xxhash64("doc_id", host_hash, "text"), host_hash, "text"
        )
        keyed_df = keyed_df.toDF(*temp_names, "doc_id", "content", "host", "text")
        boilerplate_df = self._boilerplate(keyed_df).withColumnsRenamed(
            {"doc_id": "id", "content": "of"}
        )
        stats_df = keyed_df.withColumn("base", text_statistics("text"))
        join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
            F.col("content") == F.col("of")
        )
        result_cols = self._verdicts()
        name_pairs = zip(temp_names, docs.columns, strict=True)
        return stats_df.join(boilerplate_df, join_condition, "left").select(
            *(
                F.col(temp_name).alias(name)
                for temp_name, name in name_pairs
                if name.lower() not in result_cols
            ),
            *(column.alias(name) for name, column in result_cols.items()),
        )

    def _boilerplate(self, keyed_df: DataFrame) -> DataFrame:
        """Return the boilerplate line numbers and word count for each document with boilerplate."""
        key_cols = ["doc_id", "content"]
        hashed_lines = map_columns(_hashed_lines, _LINES_SCHEMA, "text").alias("lines")
        deduped_df = stage_and_clean_shuffles(
            keyed_df.select(*key_cols, "host", hashed_lines).dropDuplicates(key_cols)
        )
        threshold = F.greatest(
            F.lit(self.max_line_docs), F.count("*") * self.max_line_share
        )
        frequent_lines_df = stage_and_clean_shuffles(
            deduped_df.select(
                "host", F.explode(F.array_distinct("lines.hash")).alias("hash")
            )
            .groupBy("host", "hash")
            .count()
            .where(F.col("count") > self.max_line_docs)
            .join(stage_aggregates(deduped_df, "host", limit=threshold), "host")
            .where(F.col("count") > F.col("limit"))
            .select("host", "hash")
        )
        return stage_and_clean_shuffles(
            deduped_df.select(*key_cols, "host", F.inline("lines"))
            .join(frequent_lines_df, ["host", "hash"])
            .groupBy(*key_cols)
            .agg(
                F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
            )
        )

    def _verdicts(self) -> dict[str, Column]:
        n_words = F.col("base.n_words")
        n_removed = F.coalesce("words", F.lit(0))
        too_repetitive = (
            100 * F.col("base.n_repeat_words") > self.max_repeat_percent * n_words
        )
        base_failed = (n_words < self.min_words) | too_repetitive
        too_few_remaining = n_words - n_removed < F.greatest(
            F.lit(self.min_words), n_words * self.min_kept_share
        )
        return {name: F.col("base")[name] for name in _STATISTICS} | {
            "base_failed": base_failed,
            "n_boilerplate_lines": F.coalesce(F.array_size("numbers"), F.lit(0)).cast(
                "long"
            ),
            "n_boilerplate_words": n_removed,
            "kept_text": map_columns(_without_lines, "string", "text", "numbers"),
            "kept": ~base_failed & ~too_few_remaining,
        }


def text_statistics(text: Column | str) -> Column:
    """Return a struct of text statistics, all 0 for null. Words are split on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of characters from :data:`SYMBOLS`.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once.
    """
    fields = ", ".join(f"{name}: long" for name in _STATISTICS)
    return map_columns(_statistics, f"struct<{fields}>", text, slice_bytes=1 << 20)


def _statistics(texts: pa.Array) -> Columns:
    data = Ragged.of_bytes(texts)
    words = word_hashes(texts)
    byte_values = np.arange(256)
    starts_word_char = (byte_values >> 6 != 0b10) & ~np.isin(
        byte_values, list(_WHITESPACE)
    )
    non_blank_lines = (
        [line for line in lines if line.strip()] for lines in _split_lines(texts)
    )
    return {
        "n_words": words.lengths,
        "word_chars": data.sums(starts_word_char[data.values]),
        "n_symbols": data.sums(np.isin(byte_values, list(SYMBOLS))[data.values]),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngrams = window_hashes(words, REPEAT_WINDOW)
    per_doc_hashes = ngrams.values ^ mix64(np.arange(len(words)))[ngrams.owners()]
    codes = pc.dictionary_encode(per_doc_hashes).indices.to_numpy()
    repeat_starts = concat_ranges(words.starts, ngrams.lengths)[
        np.bincount(codes)[codes] > 1
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.sums(is_repeated)


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        text.split(b"\n") for text in Ragged.of_bytes(texts).to_binary().to_numpy(False)
    ]


def _hashed_lines(texts: pa.Array) -> pa.Array:
    """Return the line number, hash and word count of every non-blank line in each text."""
    line_numbers = []
    hashes = []
    word_counts = []
    line_counts = []
    for lines in _split_lines(pc.ascii_lower(texts)):
        start_offset = len(line_numbers)
        for line_number, line in enumerate(lines):
            if words := line.translate(_DIGITS_TO_ZERO).split():
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                word_counts.append(len(words))
        line_counts.append(len(line_numbers) - start_offset)
    fields = [
        np.array(values, np.uint64).view(np.int64)
        for values in (line_numbers, hashes, word_counts)
    ]
    lines = pa.StructArray.from_arrays(fields, ["number", "hash", "words"])
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(line_counts), pa.int32()), lines
    )


def _without_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    to_remove = Ragged.of_lists(numbers)
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[lines.offsets.to_numpy()[to_remove.owners()] + to_remove.values] = False
    return join_lines(lines, keep_mask)
