from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rallylog.llm.fingerprints import (
    HASH_PARAMS,
    PrefixHashes,
    longest_common_extension,
    compare_fingerprints,
    fingerprint,
)
from tests.llm import samples
from tests.support import make_df

texts = st.text("ab\0😀", max_size=12)


def reference_hash(text: str) -> int:
    combined = 0
    for prime, base in HASH_PARAMS:
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % prime
        combined = combined << 31 | value
    return combined


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(texts, texts, texts, texts), min_size=1, max_size=5))
def test_span_hashes_and_extensions_match_reference(cases):
    left = PrefixHashes(pa.array([a + b for a, b, _, _ in cases]))
    right = PrefixHashes(pa.array([c + d for _, _, c, d in cases]))
    left_offsets, span_lengths, right_offsets, _ = np.array(
        [list(map(len, case)) for case in cases]
    ).T
    assert left.span(left_offsets, span_lengths).tolist() == [
        reference_hash(b) for _, b, _, _ in cases
    ]
    expected_forward = [len(commonprefix([b, d])) for _, b, _, d in cases]
    assert (
        left.extension(left_offsets, right, right_offsets).tolist() == expected_forward
    )
    expected_backward = [len(commonprefix([a[::-1], c[::-1]])) for a, _, c, _ in cases]
    assert (
        left.extension(left_offsets, right, right_offsets, backward=True).tolist()
        == expected_backward
    )


def test_span_hashes_with_max_code_point_across_page_boundaries():
    text = "\U0010ffff" * 5000 + "a" * 70_000
    spans = [(0, 2048), (2047, 2), (100, 74_900), (75_000, 0)]
    hashes = PrefixHashes(pa.array([text] * len(spans))).span(*np.array(spans).T)
    assert hashes.tolist() == [
        reference_hash(text[start:][:length]) for start, length in spans
    ]


def test_fingerprint_handles_edge_case_rows(spark):
    docs = samples.with_edge_case_columns(
        samples.make_documents_df(spark, samples.make_edge_case_rows())
    )
    actual = [value for (value,) in docs.select(fingerprint("text")).collect()]
    input_texts = [text or "" for _, text in samples.make_edge_case_rows()]
    assert actual == [
        f"{len(text):08x}{reference_hash(text):016x}" for text in input_texts
    ]
    assert docs.limit(0).select(fingerprint("text")).collect() == []


def test_compare_fingerprints_scores_similarity(spark):
    cases = {
        ("abcdefgh", "abcdefgh"): 1.0,
        ("abcdefgh", "abcdef😀😀"): 0.75,
        ("abcdefgh", "abXXXXXXgh"): 0.4,
        ("aaaa", "aa"): 0.5,
        ("abc", None): 0.0,
        (None, ""): 1.0,
    }
    pairs = make_df(spark, cases, "text string, other string")
    rows = (
        pairs.select(compare_fingerprints("text", copy="other").alias("c"))
        .select("c.*")
        .collect()
    )
    assert [row.near_copy for row in rows] == list(cases.values())
    assert all(
        (row.fingerprint == row.copy_fingerprint) == (row.near_copy == 1)
        for row in rows
    )


def test_longest_common_extension_handles_edge_case_offsets(spark):
    cases = [("xabcd", offset, "yyabce", 2) for offset in (1, 0, 5, 6, -1, None)]
    pairs = make_df(spark, cases, "a string, i int, b string, j int")
    lengths = pairs.select(longest_common_extension("a", "i", "b", "j")).collect()
    assert [length for (length,) in lengths] == [3, 0, 0, 0, 0, 0]
