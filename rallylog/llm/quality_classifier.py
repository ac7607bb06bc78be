"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog.llm.convnet import ByteConvNet, ConvNetConfig, deterministic_uniform

# Chunks are long enough for typical prose to activate most filters, and each part fits a long word.
DEFAULT_QUALITY_CONFIG = ConvNetConfig(
    widths=(4,), filters=48, window=128, overlap=8, dropout=0.4, parts=6
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_chunks: int = 12,
    steps: int = 1_000,
    config: ConvNetConfig = DEFAULT_QUALITY_CONFIG,
) -> ByteConvNet:
    """Train a binary classifier on ``quality`` labels (0 or 1), joined to ``docs`` on ``doc_id``.

    Training uses a random sample of at most ``max_rows`` labelled rows and ``max_chunks`` chunks
    spread across each text. Null labels, null ids and labels with no matching document are dropped;
    conflicting labels for the same id are both used. With no training data, every text scores 0.5.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1))
    sampled_labels = (
        valid_labels.select(
            "doc_id",
            F.col("quality").alias("label"),
            deterministic_uniform("doc_id").alias("draw"),
        )
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return ByteConvNet(config, [0, 1]).fit(sample, max_rows, max_chunks, steps)


def score_quality(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add ``score``, the probability of label 1, from overlapping chunks that cover the whole text.

    A null or empty text is scored as one chunk of padding. Scores depend only on the text, so
    duplicate rows get the same score and other columns may be null. An existing ``score`` column is
    replaced and other columns pass through. Empty input produces empty output, and no shuffle is
    required.
    """
    return docs.withColumn("score", model.probabilities("text")[1])
