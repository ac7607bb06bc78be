from __future__ import annotations

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rallylog.llm.substring_dedup import SubstringDedup
from rallylog.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm import samples
from tests.llm.brute_force import build_removal_masks


def assert_suffix_and_lcp_arrays_correct(text: bytes):
    data = np.frombuffer(text, np.uint8)
    suffix_starts = suffix_array(data).tolist()
    assert suffix_starts == sorted(range(len(text)), key=lambda start: text[start:])
    plcp = permuted_lcp_array(data, np.array(suffix_starts, int))
    for prev_start, start in zip(
        [len(text), *suffix_starts], suffix_starts, strict=False
    ):
        assert plcp[start] == len(commonprefix([text[prev_start:], text[start:]]))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=200).map(bytes))
def test_induced_sorting_matches_naive_sort(text):
    assert_suffix_and_lcp_arrays_correct(text)


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 1500,
        b"abaab" * 300,
        bytes(i.bit_count() % 2 for i in range(2048)),
        (samples.generate_text(0, 1500) + samples.generate_text(0, 100)).encode(),
    ],
    ids=["one byte", "periodic", "self-similar", "prose"],
)
def test_induced_sorting_handles_long_repetitive_inputs(text):
    assert_suffix_and_lcp_arrays_correct(text)


def make_overlapping_texts() -> list[tuple[int, str]]:
    """Build texts from overlapping slices of one source, many near the minimum match length."""
    rng = Random(0)
    source = samples.generate_text(7, 500)
    starts_per_text = (
        [rng.randrange(len(source)) for _ in range(5)] for _ in range(150)
    )
    texts = [
        "".join(source[start : start + rng.randint(30, 90)] for start in starts)
        for starts in starts_per_text
    ]
    return list(zip(rng.sample(range(200), 200), texts + [texts[0]] * 50, strict=True))


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(),
        SubstringDedup(max_by_region=3, max_by_anchor=10, block_bytes=10_000),
        SubstringDedup(min_bytes=13, max_by_region=0, max_by_anchor=0),
    ],
    ids=["default", "all three kinds of home", "short windows, all hot"],
)
def test_removed_spans_match_brute_force(spark, monkeypatch, dedup):
    monkeypatch.setattr("rallylog.llm.census.FAN_OUT", 10)
    rows = make_overlapping_texts() + samples.make_edge_case_rows()
    expected = Counter(
        (
            doc_id,
            tuple(match.span() for match in re.finditer(b"\1+", mask)),
            bytes(
                byte
                for byte, is_removed in zip((text or "").encode(), mask, strict=True)
                if not is_removed
            ),
        )
        for (doc_id, text), mask in zip(
            rows, build_removal_masks(rows, dedup.min_bytes), strict=True
        )
    )
    marked_rows = dedup.mark(samples.make_documents_df(spark, rows)).collect()
    actual = (
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in marked_rows
    )
    assert Counter(actual) == expected


def test_default_minimum_match_length_is_50_bytes(spark):
    text = "".join(f"{i:02d}" for i in range(25))
    docs_df = samples.make_documents_df(
        spark, [(1, text), (2, f"<{text}>"), (3, text[1:]), (4, text[:1])]
    )
    actual = samples.collect_multiset(
        SubstringDedup().remove(docs_df), "doc_id", "text"
    )
    assert actual == Counter([(1, text), (2, "<>"), (3, text[1:]), (4, text[:1])])


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared_text = "x" * 50
    docs_df = samples.make_documents_df(
        spark, [(1, f"é{shared_text}é"), (2, f"aũ{shared_text}èb"), (3, None), (4, "")]
    )
    result_df = SubstringDedup().remove(
        samples.with_edge_case_columns(docs_df, "N_REMOVED")
    )
    samples.assert_edge_case_columns_preserved(result_df)
    assert samples.collect_multiset(
        result_df.where("doc_id > 1"), "text", "n_removed"
    ) == Counter([("ab", 54), (None, 0), ("", 0)])


def test_handles_empty_input(spark):
    assert SubstringDedup().mark(samples.make_documents_df(spark, [])).count() == 0
