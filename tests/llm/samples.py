"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rallylog.llm.corpus import END_ID, resolve_tokenizer_path
from tests.support import make_df

SYLLABLES = ("an", "er", "th", "ing", "Lo", "mé", "ß", "qu", "字", "ou")
# Names that collide with the operators' internal columns or need escaping.
EDGE_CASE_COLUMNS = (
    "block",
    "shard",
    "node",
    "content",
    "base",
    "pool",
    "column_0",
    "a.b",
    "x`y",
)


def generate_text(seed: int, num_words: int, words_per_line: int = 9) -> str:
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, duplicates, extreme ids and odd whitespace."""
    shared_text = generate_text(1, 60)
    return [
        (None, None),
        (None, shared_text),
        (None, generate_text(2, 30)),
        (-(2**63), generate_text(3, 30)),
        (2**62, shared_text),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f \n"),
        (9004, shared_text),
        (9004, shared_text),
        (9004, generate_text(4, 40)),
        (9005, shared_text.upper()),
        (9006, "one"),
        (9007, "ONE "),
        (9008, "a b   c\x1cd\u0085 e\0f 😀😀 it's <|endoftext|>  we'll\r\n"),
        (9009, generate_text(5, 30_000) + "\n" + shared_text),
        (9010, "z" * 20_000),
        (9011, "ab " * 3_000),
        (9012, "z" * 70 + "ab " * 30),
    ]


def make_documents_df(spark, rows) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_edge_case_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in (*EDGE_CASE_COLUMNS, *extra_columns))
    )


def assert_edge_case_columns_preserved(result: DataFrame) -> None:
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    assert [row[name] for name in EDGE_CASE_COLUMNS] == list(EDGE_CASE_COLUMNS)


def collect_multiset(result: DataFrame, *columns) -> Counter:
    return Counter(map(tuple, result.select(*columns).collect()))


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def encode_token_bytes(text: str | None) -> bytes:
    return np.array([*library_ids(text), END_ID], "<u4").tobytes()
