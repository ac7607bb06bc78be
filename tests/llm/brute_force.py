"""Brute-force reference implementations of the three deduplication methods on (id, text) pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard_similarity(a: frozenset, b: frozenset) -> Fraction:
    intersection_size = len(a & b)
    return Fraction(intersection_size, len(a) + len(b) - intersection_size or 1)


def find_connected_components(rows, width: int, threshold: str) -> list[list[int]]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and jaccard_similarity(
            shingle_sets[a], shingle_sets[b]
        ) >= Fraction(threshold):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [i for i, row_label in enumerate(labels) if row_label == label]
        for label in set(labels)
    ]


def min_doc_id(rows, component):
    return min((rows[i][0] for i in component if rows[i][0] is not None), default=None)


def deduplicate_lines(rows, indexed_rows) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        results[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return results


def build_removal_masks(rows, length: int) -> list[bytearray]:
    texts = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_doc_by_substring = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_doc_by_substring.setdefault(text[start : start + length], doc_id)
    masks = [bytearray(len(text)) for _, text in texts]
    for mask, (doc_id, text) in zip(masks, texts, strict=True):
        for start in range(len(text) - length + 1):
            if first_doc_by_substring[text[start : start + length]] < doc_id:
                mask[start : start + length] = b"\1" * length
    return masks
