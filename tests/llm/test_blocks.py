from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from rallylog.llm.arrays import word_hashes
from rallylog.llm.blocks import BlockedCorpus
from rallylog.llm.census import DistributedCounter, Occurrences
from tests.llm import samples


@pytest.mark.parametrize("fan_out", [1000, 3], ids=["one hop", "several hops"])
def test_distributed_counter_counts_words_shared_across_documents(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("rallylog.llm.census.FAN_OUT", fan_out)
    rows = [
        (n, f"everywhere own{n} own{n} {samples.generate_text(n, 20)}")
        for n in range(60)
    ]
    blocks = BlockedCorpus(samples.make_documents_df(spark, rows), block_bytes=1000)
    counter = DistributedCounter(blocks.count)

    def extract_occurrences(block):
        words = word_hashes(block.texts)
        labels = block.doc_ids[words.owners()].astype(np.int32)
        return Occurrences(words.values, words.owners(), labels)

    def find_shared_words(block, count_results):
        matched, counts, labels = counter.look_up(
            word_hashes(block.texts).values, count_results
        )
        words = np.array(" ".join(block.texts.to_pylist()).split())
        return {"word": words[matched], "n": counts, "first": labels}

    count_results = counter.take(blocks, extract_occurrences)
    result = blocks.map(
        find_shared_words, "word string, n long, first long", count_results
    )
    doc_ids_by_word = {}
    for doc_id, text in rows:
        for word in text.split():
            doc_ids_by_word.setdefault(word, []).append(doc_id)
    assert samples.collect_multiset(result, "*") == Counter(
        {
            (word, len(ids), ids[0]): len(ids)
            for word, ids in doc_ids_by_word.items()
            if ids[0] != ids[-1]
        }
    )


def test_select_preserves_arbitrary_types_and_duplicate_column_names(spark):
    docs = spark.range(3).selectExpr(
        "int(id) AS Doc_ID",
        "'a' AS text",
        "timestamp_seconds(id) AS same",
        "map('k', array(struct(id))) AS same",
        "timestamp_ntz'2025-01-06 12:00' AS local",
        "1.25BD AS exact",
        "null AS nothing",
    )
    blocks = BlockedCorpus(docs)
    addresses = blocks.map(lambda block: {"at": block.addresses}, "at long")
    selected = blocks.select(addresses, "at")
    assert selected.columns == docs.columns
    assert sorted(selected.collect()) == docs.collect()
