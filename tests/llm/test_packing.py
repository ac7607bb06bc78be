from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pytest

from rallylog.llm.corpus import END_ID, resolve_tokenizer_path
from rallylog.llm.packing import VectorBestFit, assemble_sequences, tokenize_and_split
from rallylog.llm.reports import packed_pieces
from tests.llm import samples
from tests.support import make_df


def valid_sequences(rows, packer: VectorBestFit) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        lengths = [row.length for row in pieces]
        assert [row.offset for row in pieces] == [0, *accumulate(lengths)][:-1]
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert np.all(np.array(usage) <= packer.capacities)
    return sequences


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *samples.make_edge_case_rows(),
        *((size, " the" * size) for size in (62, 63, 64, 127, 128)),
    ]
    docs_df = samples.make_documents_df(spark, rows)
    packer = VectorBestFit(64, pool_pieces=300)
    pieces_df = tokenize_and_split(
        samples.with_edge_case_columns(docs_df, "ids"),
        resolve_tokenizer_path(),
        64,
        END_ID,
    )
    packed_df = packer.pack(samples.with_edge_case_columns(pieces_df, "offset"))
    samples.assert_edge_case_columns_preserved(packed_df)

    expected = Counter()
    for doc_id, text in rows:
        token_bytes = samples.encode_token_bytes(text)
        boundaries = [0, *reversed(range(len(token_bytes) // 4, 0, -64))]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            expected[
                doc_id, piece, start, end - start, token_bytes[4 * start : 4 * end]
            ] += 1
    assert (
        samples.collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    sequences = valid_sequences(packed_df.collect(), packer)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_packing_respects_capacities_and_is_independent_of_partitioning(spark, measure):
    packer = VectorBestFit(
        100, max_documents=4, max_attention=4000, measure=measure, pool_pieces=200
    )
    pieces_df = spark.range(1000).selectExpr("id", "pmod(hash(id), 60) + 1 AS length")
    rows = sorted(packer.pack(pieces_df).collect())
    assert len(rows) == 1000
    valid_sequences(rows, packer)
    assert rows == sorted(packer.pack(pieces_df.repartition(3)).collect())


@pytest.mark.parametrize("measure", ["norm", "dot"])
@pytest.mark.parametrize(
    ("weights", "choice"), [((1, 0, 0), 1), ((0, 1, 0), 1), ((0, 0, 1), 0)]
)
def test_weights_determine_sequence_assignment(measure, weights, choice):
    packer = VectorBestFit(100, measure=measure, weights=weights)
    sequence_ids, _ = packer.place(np.array([80, 45, 45, 10]))
    assert sequence_ids.tolist() == [0, 1, 1, choice]


def test_tie_break_prefers_earlier_sequence():
    assert VectorBestFit(10).place(np.array([7, 7, 3]))[0].tolist() == [0, 1, 0]


def test_sequence_count_is_near_optimal(spark, data_root):
    rows = packed_pieces(spark, str(data_root / "sf0.1")).collect()
    lower_bound = ceil(sum(row.length for row in rows) / 1024)
    assert len(valid_sequences(rows, VectorBestFit())) <= 1.005 * lower_bound


def test_handles_empty_null_and_oversized_pieces(spark):
    pieces_df = make_df(spark, [(None,), (0,), (9,)], "length int")
    actual = samples.collect_multiset(
        VectorBestFit(9).pack(pieces_df), "length", "offset"
    )
    assert actual == Counter([(None, None), (0, None), (9, 0)])
    with pytest.raises(ValueError, match="exceeds"):
        VectorBestFit(9, max_attention=80).pack(pieces_df)
    empty_df = tokenize_and_split(
        samples.make_documents_df(spark, []), resolve_tokenizer_path(), 64, END_ID
    )
    assert VectorBestFit(64).pack(empty_df).count() == 0
