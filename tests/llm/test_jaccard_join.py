from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from rallylog.llm.components import connected_components
from rallylog.llm.jaccard_join import JaccardJoin
from tests.llm import samples
from tests.llm.brute_force import (
    min_doc_id,
    find_connected_components,
    shingles,
    jaccard_similarity,
)
from tests.support import make_df


def make_near_duplicates() -> list[tuple[int, str]]:
    """Generate lightly edited copies of earlier texts so that many pairs are near the threshold."""
    rng = Random(0)
    footer = samples.generate_text(50, 25)
    texts = [
        f"{samples.generate_text(seed, 20 * seed - 195)} {footer}"
        for seed in range(10, 16)
    ]
    for _ in range(200):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], ["the"], [f"w{rng.random()}", "of"]])
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "spread"),
    [
        (4, "0.85", {}),
        (5, "0.8", {"fragments": 7, "tile_sets": 3, "block_bytes": 20_000}),
    ],
)
def test_components_links_and_survivors_match_brute_force(
    spark, width, threshold, spread
):
    rows = make_near_duplicates() + samples.make_edge_case_rows()
    docs = samples.with_edge_case_columns(samples.make_documents_df(spark, rows))
    join = JaccardJoin(docs, width, float(threshold), **spread)
    components = find_connected_components(rows, width, threshold)

    assert samples.collect_multiset(
        join.components(), "doc_id", "n_shingles", "component_id"
    ) == Counter(
        (rows[i][0], len(shingles(rows[i][1], width)), min_doc_id(rows, component))
        for component in components
        for i in component
    )
    shingle_sets = {shingles(text, width) for _, text in rows}
    similarities = (jaccard_similarity(a, b) for a, b in combinations(shingle_sets, 2))
    expected = Counter(
        (float(value),) for value in similarities if value >= Fraction(threshold)
    )
    assert samples.collect_multiset(join.links(), "similarity") == expected
    deduplicated = join.survivors()
    assert deduplicated.columns == docs.columns
    assert samples.collect_multiset(deduplicated, "doc_id") == Counter(
        (min_doc_id(rows, c),) for c in components
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    rows = [
        (1, make_text(0, 23)),
        (2, make_text(0, 20)),
        (3, make_text(50, 22)),
        (4, make_text(50, 19)),
    ]
    result = JaccardJoin(samples.make_documents_df(spark, rows), 4, 0.85).components()
    assert dict(result.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each round."""
    counts, verify = [], JaccardJoin._verified

    def count_and_verify(join, pairs):
        counts.append(pairs.count())
        return verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return counts


def test_templated_pages_avoid_all_pairs_comparison(spark, compared):
    rng, rows = Random(0), []
    for doc_id in range(300):
        edited_positions = rng.sample(range(300), 4)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{doc_id}!" if i in edited_positions else str(i)
                    for i in range(300)
                ),
            )
        )
    result = JaccardJoin(
        samples.make_documents_df(spark, rows), 4, 0.85, tile_sets=100
    ).components()
    components = find_connected_components(rows, 4, "0.85")
    assert samples.collect_multiset(result, "component_id") == {
        (min(component),): len(component) for component in components
    }
    assert 1 < len(components) < 300
    assert sum(compared) < 1500


def test_large_near_duplicate_cluster_needs_linear_comparisons(spark, compared):
    rows = [
        (doc_id, f"{samples.generate_text(0, 100)} page {doc_id}")
        for doc_id in range(2000)
    ]
    result = JaccardJoin(samples.make_documents_df(spark, rows)).components()
    assert samples.collect_multiset(result, "component_id") == {(0,): 2000}
    assert sum(compared) < 2000


def test_handles_empty_input(spark):
    join = JaccardJoin(samples.make_documents_df(spark, []))
    assert (
        join.components().count()
        == join.links().count()
        == join.survivors().count()
        == 0
    )


def test_connected_components_on_long_shuffled_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr("rallylog.llm.components._LINKS_PER_GROUP", 100)
    path_edges = pairwise(Random(0).sample(range(3000), 3000))
    star_edges = [(9999, n) for n in range(5000, 9999)]
    roots = connected_components(
        make_df(
            spark, [*path_edges, *star_edges, star_edges[0], (-1, -1)], "a long, b long"
        )
    )
    expected = [(node, 0) for node in range(1, 3000)] + [
        (node, 5000) for node in range(5001, 10_000)
    ]
    assert sorted(roots.collect()) == expected
