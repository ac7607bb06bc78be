"""Clean and pack raw documents into training sequences: ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Each stage reads the output of the previous one. Every stage except the last preserves the columns
of ``documents``, passing extra columns through unchanged regardless of their names. Empty input
produces empty output.

Null and empty texts are scored like any other. If they pass the quality filter, later stages leave
them unchanged and they are packed as a single end token. Rows with a null id are excluded from
training, and deduplication always prefers a row with a non-null id. Duplicate rows get the same
score and retain the same lines before being reduced to one row. Texts are never truncated, and
nulls in other columns are preserved.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm import corpus
from rallylog.llm.jaccard_join import JaccardJoin
from rallylog.llm.line_dedup import LineIndex
from rallylog.llm.packing import VectorBestFit, tokenize_and_split
from rallylog.llm.quality_classifier import fit_quality_model, score_quality
from rallylog.llm.substring_dedup import SubstringDedup
from rallylog.llm.tasks import stage_and_clean_shuffles
from rallylog.scratch import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    train_labels = corpus.read_labels(spark, sf_dir).where(~corpus.is_quality_holdout())
    scored_df = score_quality(
        _alias_extra_columns(docs), fit_quality_model(docs, train_labels)
    )
    return _restore_columns(scored_df.where(F.col("score") >= corpus.MIN_QUALITY), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them in the last document."""
    index = LineIndex(spark, scratch_folder(spark))
    index.insert(docs)
    return _apply_cleaned_text(
        index.clean(_alias_extra_columns(docs)), "kept_text", "n_dropped", docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes, keeping them in the first document."""
    deduped_df = SubstringDedup(min_bytes=50).remove(_alias_extra_columns(docs))
    return _apply_cleaned_text(deduped_df, "text", "n_removed", docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence."""
    chunks_df = tokenize_and_split(
        docs, corpus.resolve_tokenizer_path(), corpus.SEQUENCE_TOKENS, corpus.END_ID
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", F.crc32("ids"))
    return VectorBestFit(corpus.SEQUENCE_TOKENS).pack(checksummed_df)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_substrings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = corpus.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = stage_and_clean_shuffles(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that operator output columns cannot overwrite them."""
    core_columns = ("doc_id", "text", "n_chars")
    names = [name.lower() for name in docs.columns]
    return docs.toDF(
        *(
            name if name in core_columns else f"extra_{i}"
            for i, name in enumerate(names)
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_alias_extra_columns(docs).columns).toDF(*docs.columns)


def _apply_cleaned_text(
    df: DataFrame, text_col: str, removed_count_col: str, docs: DataFrame
) -> DataFrame:
    """Update the text and length of modified documents, dropping any that became blank."""
    changed = F.col(removed_count_col) > 0
    updates = {"text": F.col(text_col), "n_chars": F.length(text_col)}
    df = df.where(~changed | F.col(text_col).rlike(r"\S")).withColumns(
        {
            name: F.when(changed, value).otherwise(F.col(name))
            for name, value in updates.items()
            if name in df.columns
        }
    )
    return _restore_columns(df, docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
