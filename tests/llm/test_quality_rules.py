from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rallylog.llm.quality_rules import QualityRules
from tests.llm import samples
from tests.support import make_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PAGES_SCHEMA = "doc_id long, source string, text string"


def reference_counts(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(data.count, b"#*$%&|<>"))
    counts = (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_reference_for_edge_case_rows(spark):
    threshold_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows = [
        *samples.make_edge_case_rows(),
        (1, "<a> #|\n\n\n<a> #|\n<a> #| \n"),
        (2, threshold_text),
    ]
    docs_df = samples.make_documents_df(spark, rows).withColumn(
        "source", F.lit(None).cast("string")
    )
    result_df = QualityRules().judge(
        samples.with_edge_case_columns(docs_df, "kept", "words", "id", "host")
    )
    samples.assert_edge_case_columns_preserved(result_df)
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        samples.collect_multiset(result_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    boilerplate_only = samples.collect_multiset(
        result_df.where("kept = base_failed"), "doc_id", "kept_text"
    )
    assert boilerplate_only == Counter(
        (doc_id, "") for doc_id in (None, 9004, 9004, 2**62)
    )


def test_boilerplate_lines_are_counted_per_host_and_document(spark):
    def make_footer(page_number: int) -> str:
        return f" Page {page_number}  of a SITE that puts this long notice everywhere".swapcase()

    def make_page(doc_id: int, host: str | None, n_words: int) -> tuple:
        return (
            doc_id,
            host,
            f"{samples.generate_text(doc_id, n_words)}\n{make_footer(doc_id % 10)}",
        )

    frequent_footer_rows = [
        make_page(1, "a", 40),
        make_page(2, "a", 40),
        make_page(3, "a", 10),
        make_page(4, "a", 9),
    ]
    null_host_rows = [make_page(doc_id, None, 40) for doc_id in range(20, 24)]
    rare_footer_rows = [make_page(doc_id, "b", 9) for doc_id in (11, 12, 13, 13, 13)]
    result_df = QualityRules().judge(
        make_df(
            spark,
            frequent_footer_rows + null_host_rows + rare_footer_rows,
            PAGES_SCHEMA,
        )
    )
    expected = [
        (i, text.rpartition("\n")[0], 1, i != 4)
        for i, _, text in frequent_footer_rows + null_host_rows
    ]
    expected += [(doc_id, text, 0, True) for doc_id, _, text in rare_footer_rows]
    actual = samples.collect_multiset(
        result_df, "doc_id", "kept_text", "n_boilerplate_lines", "kept"
    )
    assert actual == Counter(expected)


def test_line_threshold_scales_with_host_size_and_mostly_boilerplate_pages_are_rejected(
    spark,
):
    frequent_line = samples.generate_text(100, 90)
    rare_line = samples.generate_text(101, 90)
    rows = [
        (
            i,
            "a",
            f"{samples.generate_text(i, 20)}\n{frequent_line if i < 6 else rare_line}",
        )
        for i in range(10)
    ]
    result_df = QualityRules(max_line_share=0.5).judge(
        make_df(spark, rows, PAGES_SCHEMA)
    )
    assert sorted(row.doc_id for row in result_df.where("kept").collect()) == [
        6,
        7,
        8,
        9,
    ]


def test_handles_empty_input(spark):
    assert QualityRules().judge(make_df(spark, [], PAGES_SCHEMA)).collect() == []
