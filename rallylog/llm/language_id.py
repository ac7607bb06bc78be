"""Language identification with a multi-width, byte-level convolutional network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.llm.convnet import ByteConvNet, ConvNetConfig, deterministic_uniform

UNDETERMINED = "und"
DEFAULT_LANGUAGE_CONFIG = ConvNetConfig(
    widths=(2, 3, 5), filters=8, window=128, overlap=4
)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 8_000,
    max_windows: int = 8,
    steps: int = 600,
    config: ConvNetConfig = DEFAULT_LANGUAGE_CONFIG,
) -> ByteConvNet:
    """Train a classifier on rows with a non-null ``lang`` label and text that contains a letter.

    Training uses at most ``max_rows`` rows and ``max_windows`` windows spread across each text.
    The sample is stratified evenly by language, so rare languages are learned as well as common
    ones. The default config suits a few languages; increase ``filters`` to support dozens.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label")).dropna(
        subset="label"
    )
    top_labels = (
        labelled.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_rows)
    )
    counts = dict(top_labels.collect())
    if not counts:
        return ByteConvNet(config, [UNDETERMINED])
    class_size = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("label")
    ]
    sample = labelled.withColumn(
        "draw", deterministic_uniform("doc_id", "text") * class_size
    )
    sample = sample.where((F.col("draw") < max_rows / len(counts)) & _has_letter())
    return ByteConvNet(config, sorted(counts)).fit(sample, max_rows, max_windows, steps)


def identify_languages(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``.

    Predictions use windows that cover the whole text. Texts that are null or have no letters get
    ``und`` with score 0. If the model was trained on no languages, all other texts get ``und`` with
    score 1. Ties go to the language that sorts first. Predictions depend only on the text, so
    duplicate rows get the same result. Existing ``lang_pred`` and ``score`` columns are replaced,
    other columns pass through, and empty input produces empty output.
    """
    scored = docs.withColumn("score", model.probabilities("text"))
    max_score = F.array_max("score")
    language = F.element_at(
        F.lit(model.classes), F.array_position("score", max_score).cast("int")
    )
    return scored.withColumns(
        {
            "lang_pred": F.when(_has_letter(), language).otherwise(UNDETERMINED),
            "score": F.when(_has_letter(), max_score).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
