from __future__ import annotations

import re
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import pytest

from rallylog.llm import corpus, reports, statements
from tests.llm import samples
from tests.llm.brute_force import build_removal_masks
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, folder) -> list[tuple[int, str]]:
    return sorted(
        corpus.read_documents(spark, folder).select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (reports.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
        (reports.repeated_lines, statements.REPEATED_LINES_SQL),
        (reports.rule_verdicts, statements.QUALITY_RULES_SQL),
    ],
    ids=["near duplicates", "lines", "rules"],
)
def test_report_matches_reference_sql(spark, folder, job, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert_same_rows(job(spark, folder), connection.sql(statement).to_arrow_table())


def test_repeated_substrings(spark, folder, rows):
    expected = []
    for (doc_id, text), mask in zip(rows, build_removal_masks(rows, 50), strict=True):
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text.encode(), mask, strict=True)
            if not is_removed
        )
        n_spans = len(re.findall(b"\1+", mask))
        expected.append(
            (doc_id, len(mask), sum(mask), n_spans, sha256(kept_bytes).hexdigest())
        )
    assert sorted(reports.repeated_substrings(spark, folder).collect()) == expected


def test_token_round_trip(spark, folder, rows):
    expected = []
    for doc_id, text in rows:
        ids = samples.library_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(reports.token_round_trip(spark, folder).collect()) == expected


def test_stored_tokens(spark, folder, rows):
    payloads = [samples.encode_token_bytes(text) for _, text in rows]
    token_counts = [len(payload) // 4 for payload in payloads]
    expected_columns = (
        [doc_id for doc_id, _ in rows],
        [0, *accumulate(token_counts)],
        token_counts,
        map(crc32, payloads),
    )
    assert sorted(reports.stored_tokens(spark, folder).collect()) == list(
        zip(*expected_columns, strict=False)
    )
