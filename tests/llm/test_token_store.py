from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from rallylog.llm.corpus import END_ID, resolve_tokenizer_path
from rallylog.llm.perfect_hash import PerfectHash
from rallylog.llm.token_store import TokenStore, read_tokens, write_tokens
from tests.llm import samples
from tests.support import make_df, setting, stop_at_commit

ROWS = [(7 * i % 300, samples.generate_text(i, i % 40)) for i in range(300)]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.column_stack(np.divmod(np.arange(count) - 5, 3))
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 3.5 * count + 1000


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), int))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stores") / "with a blank"
    docs_df = samples.with_edge_case_columns(
        samples.make_documents_df(spark, ROWS + samples.make_edge_case_rows())
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        write_tokens(
            docs_df,
            str(folder),
            resolve_tokenizer_path(),
            END_ID,
            20_000,
            keys_per_part=25,
        )
    return folder


def test_round_trips_tokens_in_doc_id_order(spark, store):
    rows = read_tokens(spark, str(store)).orderBy("start").collect()
    expected = (
        (doc_id, samples.encode_token_bytes(text))
        for doc_id, text in ROWS + samples.make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(expected)
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is None, row.doc_id or 0, row.occurrence)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    stored_ids = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(store.glob("*/*.bin"))]
    )
    assert stored_ids.astype("<u4").tobytes() == b"".join(row.ids for row in rows)


def test_lookup_returns_tokens_only_for_existing_keys(spark, store):
    reader = TokenStore(store.as_uri())
    for doc_id, text in ROWS:
        assert reader.get(doc_id).tolist() == [*samples.library_ids(text), END_ID]
    assert all(reader.get(doc_id) is None for doc_id in range(300, 900))
    assert [reader.get(None, occurrence) is None for occurrence in range(4)] == [
        False
    ] * 3 + [True]
    keys_df = make_df(spark, [(5,), (5,), (299,), (300,)], "doc_id int")
    assert samples.collect_multiset(
        read_tokens(spark, str(store), keys_df), "doc_id"
    ) == {(5,): 2, (299,): 1}


def test_write_is_atomic_and_rejects_overwrite(spark, tmp_path):
    docs_df = samples.make_documents_df(spark, [(1, "a")])
    folder = str(tmp_path)
    with stop_at_commit(1), pytest.raises(InterruptedError):
        write_tokens(
            samples.make_documents_df(spark, ROWS),
            folder,
            resolve_tokenizer_path(),
            END_ID,
        )
    write_tokens(docs_df, folder, resolve_tokenizer_path(), end_id=70_000)
    assert TokenStore(folder).get(1).tolist() == [64, 70_000]
    assert read_tokens(spark, folder).count() == 1
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, folder, resolve_tokenizer_path(), END_ID)


def test_handles_empty_input(spark, tmp_path):
    write_tokens(
        samples.make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(),
        END_ID,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert TokenStore(str(tmp_path)).get(1) is None
