"""Corpus readers, tokenizer path resolution, and settings shared by the jobs and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END_ID = 2
SEQUENCE_TOKENS = 1024
MIN_QUALITY = 0.3


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return ``path``, defaulting to the byte-level BPE definition in ``TOKENIZER_DIR``."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def is_language_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by ID checksum, stable as the corpus grows. Null IDs have no fold."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
