from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from rallylog.llm import corpus
from rallylog.scratch import stage
from tests.llm import samples
from tests.llm.brute_force import (
    deduplicate_lines,
    min_doc_id,
    find_connected_components,
    build_removal_masks,
)


def test_each_stage_transforms_previous_stage_output(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs_df = corpus.read_documents(spark, folder)
    near_duplicates_df = docs_df.select(
        -1 - F.col("doc_id"), F.translate("text", "\n", " ")
    ).toDF("doc_id", "text")
    for extra_df in (
        near_duplicates_df,
        samples.make_documents_df(spark, samples.make_edge_case_rows()),
    ):
        docs_df = docs_df.unionByName(extra_df, allowMissingColumns=True)
    stage_dfs = [
        stage(
            samples.with_edge_case_columns(docs_df, "score", "kept_text", "n_removed")
        )
    ]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], folder)))
    *cleaned_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in cleaned_dfs)
    assert (
        cleaned_dfs[-1].where("n_chars != length(text) OR score != 'score'").count()
        == 0
    )

    raw, filtered, line_deduped, doc_deduped, substring_deduped = (
        df.select("doc_id", "text").collect() for df in cleaned_dfs
    )
    assert set(filtered) < set(raw)
    assert len(filtered) > 0.7 * len(raw)
    expected = deduplicate_lines(filtered, filtered)
    assert {(doc_id, text or "") for doc_id, text in line_deduped} == {
        (doc_id, text)
        for doc_id, text, _, dropped in expected
        if text.strip() or not dropped
    }
    components = find_connected_components(line_deduped, 5, "0.8")
    assert len(doc_deduped) == len(components) < len(line_deduped)
    assert {doc_id for doc_id, _ in doc_deduped} == {
        min_doc_id(line_deduped, component) for component in components
    }
    unchanged = {
        row
        for row, mask in zip(
            doc_deduped, build_removal_masks(doc_deduped, 50), strict=True
        )
        if not any(mask)
    }
    assert set(substring_deduped) & set(doc_deduped) == unchanged != set(doc_deduped)
    assert packed_df.select(F.sum("length")).first()[0] == sum(
        len(samples.library_ids(text)) + 1 for _, text in substring_deduped
    )


def test_pipeline_handles_empty_corpus(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    corpus.read_documents(spark, folder).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus.read_labels(spark, folder).limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
