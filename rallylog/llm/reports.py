"""Report jobs that run each operator over a corpus and return compact per-document results.

Texts and token ids are reduced to digests, so runs or corpus versions are easy to compare.
Every job is called as ``job(spark, folder)``, where ``folder`` contains ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm import corpus
from rallylog.llm.jaccard_join import JaccardJoin
from rallylog.llm.language_id import fit_language_model, identify_languages
from rallylog.llm.line_dedup import LineIndex, LineDedupRule
from rallylog.llm.packing import VectorBestFit, tokenize_and_split
from rallylog.llm.quality_classifier import fit_quality_model, score_quality
from rallylog.llm.quality_rules import QualityRules
from rallylog.llm.streaming_bpe import decode_ids, encode_texts
from rallylog.llm.substring_dedup import SubstringDedup
from rallylog.llm.token_store import read_tokens, write_tokens
from rallylog.scratch import resolve_output_folder


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 80% of ``labels.parquet``."""
    docs = corpus.read_documents(spark, folder)
    is_holdout = corpus.is_quality_holdout()
    model = fit_quality_model(
        docs, corpus.read_labels(spark, folder).where(~is_holdout)
    )
    predicted = (F.col("score") >= corpus.MIN_QUALITY).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.85 on word 4-grams."""
    jaccard_join = JaccardJoin(
        corpus.read_documents(spark, folder), shingle_words=4, threshold=0.85
    )
    return jaccard_join.components().drop("set_id")


def repeated_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report line deduplication: lines in three or more documents are kept only in the last."""
    docs = corpus.read_documents(spark, folder).select("doc_id", "text")
    index = LineIndex(
        spark,
        resolve_output_folder(spark, output),
        LineDedupRule(min_chars=20, min_docs=3),
    )
    index.insert(docs)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", digest)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report substring deduplication: 50-byte substrings are kept only in their first document."""
    docs = corpus.read_documents(spark, folder).select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    marked_df = SubstringDedup(min_bytes=50).mark(docs)
    return marked_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    docs = corpus.read_documents(spark, folder)
    tokenizer = corpus.resolve_tokenizer_path(tokenizer)
    chunks_df = tokenize_and_split(
        docs, tokenizer, corpus.SEQUENCE_TOKENS, corpus.END_ID
    )
    digests_df = chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return VectorBestFit(corpus.SEQUENCE_TOKENS).pack(digests_df)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of 75% of the corpus."""
    docs = corpus.read_documents(spark, folder)
    is_holdout = corpus.is_language_holdout()
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = corpus.read_documents(spark, folder)
    tokenizer = corpus.resolve_tokenizer_path(tokenizer)
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts and quality filter result."""
    docs = corpus.read_documents(spark, folder).select("doc_id", "text", "source")
    stats_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    boilerplate_cols = ("n_boilerplate_lines", "n_boilerplate_words")
    return (
        QualityRules()
        .judge(docs)
        .select("doc_id", *stats_cols, "base_failed", "kept", *boilerplate_cols)
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as a token store in ``output``, and read every document back by its key."""
    docs = corpus.read_documents(spark, folder)
    output = resolve_output_folder(spark, output)
    write_tokens(docs, output, corpus.resolve_tokenizer_path(tokenizer), corpus.END_ID)
    digest = F.crc32("ids").alias("ids_crc32")
    return read_tokens(spark, output).select("doc_id", "start", "n_tokens", digest)
