from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from rallylog.llm.arrays import mix64
from rallylog.llm.cuckoo import CuckooFilter
from rallylog.llm.line_dedup import LineIndex, LineDedupRule
from tests.llm import samples
from tests.llm.brute_force import deduplicate_lines
from tests.support import stop_at_commit


def test_cuckoo_filter_resizes_and_deletes_without_false_negatives():
    keys, absent_keys = np.split(mix64(np.arange(120_000)), [20_000])
    cuckoo_filter = CuckooFilter.with_room_for(10)
    cuckoo_filter.add(keys[:3_800])
    assert cuckoo_filter.table.shape == (1024, 4)
    cuckoo_filter.add(keys[3_800:])
    assert cuckoo_filter.contains(keys).all()
    assert cuckoo_filter.contains(absent_keys).mean() < 0.002
    cuckoo_filter = CuckooFilter.from_bytes(
        cuckoo_filter.table.tobytes(), len(cuckoo_filter.table)
    )
    cuckoo_filter.remove(keys[::2])
    assert len(cuckoo_filter) == 10_000
    assert cuckoo_filter.contains(keys[1::2]).all()
    cuckoo_filter.remove(keys[1::2])
    assert len(cuckoo_filter) == 0


def make_pages() -> list[tuple[int, str]]:
    rng = Random(0)
    line_pool = [samples.generate_text(seed, 4) for seed in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 3
    formatters = [str, str.upper, " \t{}\r".format, " {}".format]
    page_lines = (rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(120))
    return list(
        enumerate(
            "\n".join(rng.choice(formatters)(x) for x in lines) for lines in page_lines
        )
    )


def run_line_dedup(spark, index: LineIndex, rows) -> Counter:
    result = index.clean(samples.make_documents_df(spark, rows))
    return samples.collect_multiset(
        result, "doc_id", "kept_text", "n_lines", "n_dropped"
    )


def test_handles_edge_case_rows_and_columns(spark, tmp_path):
    rows = make_pages() + samples.make_edge_case_rows()
    index = LineIndex(spark, str(tmp_path))
    docs = samples.with_edge_case_columns(
        samples.make_documents_df(spark, rows), "high", "n_lines"
    )
    index.insert(docs)
    samples.assert_edge_case_columns_preserved(index.clean(docs))
    assert run_line_dedup(spark, index, rows) == deduplicate_lines(rows, rows)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rows = make_pages()
    index = LineIndex(spark, str(tmp_path), shards=3)
    index.insert(samples.make_documents_df(spark, rows[:70]))
    index.insert(samples.make_documents_df(spark, rows[50:]))
    assert run_line_dedup(spark, index, rows) == deduplicate_lines(rows, rows)

    index = LineIndex(spark, str(tmp_path))
    index.delete(
        samples.make_documents_df(spark, [*rows[60:], rows[60], (None, ""), (-1, "")])
    )
    assert run_line_dedup(spark, index, rows) == deduplicate_lines(rows, rows[:60])
    stored_filters = index._filters(index._parts).collect()
    num_entries = sum(
        len(CuckooFilter.from_bytes(row.fingerprints, row.buckets))
        for row in stored_filters
    )
    assert num_entries == index.repeated_lines().count()

    index.insert(samples.make_documents_df(spark, rows[60:90]))
    assert run_line_dedup(spark, index, rows) == deduplicate_lines(rows, rows[:90])
    index.compact(shards=5)
    assert run_line_dedup(spark, index, rows) == deduplicate_lines(rows, rows[:90])


def test_interrupted_insert_leaves_index_unchanged(spark, tmp_path):
    rows = make_pages()
    index = LineIndex(spark, str(tmp_path))
    index.insert(samples.make_documents_df(spark, rows[:60]))
    with stop_at_commit(1), pytest.raises(InterruptedError):
        index.insert(samples.make_documents_df(spark, rows[60:]))
    assert run_line_dedup(
        spark, LineIndex(spark, str(tmp_path)), rows
    ) == deduplicate_lines(rows, rows[:60])
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), LineDedupRule(min_docs=2))


def test_handles_empty_index_and_input(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    assert run_line_dedup(spark, index, make_pages()) == deduplicate_lines(
        make_pages(), []
    )
    index.insert(samples.make_documents_df(spark, []))
    assert not run_line_dedup(spark, index, [])
