from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rallylog.llm import corpus
from rallylog.llm.arrays import Ragged
from rallylog.llm.convnet import ByteConvNet, ConvNetConfig
from rallylog.llm.language_id import fit_language_model, identify_languages
from rallylog.llm.quality_classifier import fit_quality_model, score_quality
from rallylog.llm.reports import predicted_languages, quality_scores
from tests.llm import samples
from tests.support import make_df

SMALL_SHAPE = ConvNetConfig(
    widths=(2, 3), filters=2, window=10, overlap=3, embedding=4, parts=2
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def quality_model(spark, folder) -> ByteConvNet:
    return fit_quality_model(
        corpus.read_documents(spark, folder), corpus.read_labels(spark, folder)
    )


@pytest.mark.parametrize("length", [3, 10, 11, 17, 18, 200])
def test_windows_cover_every_byte_trigram(length):
    windows = SMALL_SHAPE.cover(
        Ragged.of_bytes(pa.array([bytes(range(length))]))
    ).values
    trigrams = {bytes(window[i : i + 3]) for window in windows for i in range(8)}
    assert trigrams >= {bytes(range(i, i + 3)) for i in range(length - 2)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = ByteConvNet(SMALL_SHAPE, ["a", "b", "c"])
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    model.weights["head"] += rng.normal(size=model.weights["head"].shape)
    windows = SMALL_SHAPE.cover(
        Ragged.of_bytes(pa.array(["ten bytes!", "ab", "字 é", "xyxyxyxyxy"]))
    )
    labels = np.array([2, 0, 1, 1])
    for name, gradient in model.gradients(windows.values, labels).items():
        initial, losses = model.weights[name], []
        step = (
            1e-7
            * rng.normal(size=initial.shape)
            * (initial != 0 if name == "filters" else 1)
        )
        for model.weights[name] in (initial + step, initial):
            losses.append(-np.log(model.predict(windows)[range(4), labels]).mean())
        assert losses[0] - losses[1] == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_quality_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    predictions = quality_scores(spark, folder).join(
        corpus.read_labels(spark, folder), "doc_id"
    )
    recall_by_class = (
        predictions.where("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
    )
    assert all(recall > 0.9 for _, recall in recall_by_class.collect())


def test_quality_model_generalizes_from_small_training_set(
    spark, data_root, folder, quality_model
):
    eval_folder = str(data_root / "sf0.1")
    docs = corpus.read_documents(spark, eval_folder).join(
        corpus.read_labels(spark, eval_folder), "doc_id"
    )
    unseen = docs.join(corpus.read_documents(spark, folder), "text", "left_anti")
    is_correct = (F.col("score") >= corpus.MIN_QUALITY) == (F.col("quality") == 1)
    recall_by_class = (
        score_quality(unseen, quality_model)
        .groupBy("quality")
        .agg(F.avg(is_correct.cast("int")))
    )
    assert [recall > 0.97 for _, recall in recall_by_class.collect()] == [True, True]


def test_repeated_unseen_word_scores_as_low_quality(spark, quality_model):
    # Synthetic low-quality text, built from words absent from the training data.
    words = ("zebra", "Quokka,", "xy", "καλημέρα", "thermodynamics")
    docs = samples.make_documents_df(
        spark, [(i, f"{word} " * 200) for i, word in enumerate(words)]
    )
    scores = [row.score for row in score_quality(docs, quality_model).collect()]
    assert max(scores) < corpus.MIN_QUALITY


def test_language_accuracy_on_held_out_documents(spark, folder):
    predictions = predicted_languages(spark, folder).join(
        corpus.read_documents(spark, folder), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    lang = F.when(corpus.is_language_holdout(), "xx").otherwise(F.col("lang"))
    quality = F.when(corpus.is_quality_holdout(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs = corpus.read_documents(spark, folder).withColumns(
        {"lang": lang, "source": F.lit("x")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = corpus.read_labels(spark, folder).withColumn("quality", quality)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for job in (quality_scores, predicted_languages):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
            job(spark, folder).collect()
        )


def test_end_of_long_text_affects_quality_score(spark, folder, quality_model):
    scored = score_quality(corpus.read_documents(spark, folder), quality_model)
    text = scored.where("score > 0.99 AND n_chars > 5000").first().text
    docs = samples.make_documents_df(spark, [(1, text + text.replace(" ", "### ") * 5)])
    assert score_quality(docs, quality_model).first().score < corpus.MIN_QUALITY


def test_reloaded_quality_model_scores_edge_case_rows(spark, quality_model):
    docs = samples.with_edge_case_columns(
        samples.make_documents_df(spark, samples.make_edge_case_rows()), "score"
    )
    scored = score_quality(docs, ByteConvNet.from_json(quality_model.to_json()))
    samples.assert_edge_case_columns_preserved(scored)
    rows = scored.collect()
    assert rows == score_quality(docs, quality_model).collect()
    assert len(rows) == len(samples.make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({round(row.score, 6) for row in rows if not row.text}) == 1


def test_classifiers_handle_empty_training_set(spark):
    docs = samples.make_documents_df(spark, samples.make_edge_case_rows())
    labels = make_df(
        spark, [(None, 1), (9004, None), (5, 0)], "doc_id long, quality int"
    )
    assert samples.collect_multiset(
        score_quality(docs, fit_quality_model(docs, labels)), "score"
    ).keys() == {(0.5,)}
    assert (
        score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).count()
        == 0
    )
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    assert samples.collect_multiset(
        identify_languages(docs, fit_language_model(docs)), "lang_pred"
    ).keys() == {("und",)}
    assert (
        identify_languages(docs.limit(0), fit_language_model(docs.limit(0))).count()
        == 0
    )


def test_language_id_handles_rare_language_and_edge_case_rows(spark):
    rows = [(i, samples.generate_text(i, 30), "xa") for i in range(300)]
    rows += [(300 + i, "καλημέρα κόσμε " * (i + 1), "xb") for i in range(3)]
    rows += [
        (doc_id, text, None)
        for doc_id, text in [*samples.make_edge_case_rows(), (400, "12 + 3 😀")]
    ]
    docs = samples.with_edge_case_columns(
        make_df(spark, rows, "doc_id long, text string, lang string"), "score"
    )
    result = identify_languages(docs, fit_language_model(docs, max_rows=40, steps=50))
    samples.assert_edge_case_columns_preserved(result)
    assert result.where("lang != lang_pred OR score NOT BETWEEN 0 AND 1").count() == 0
    assert samples.collect_multiset(
        result.where("lang_pred = 'und'"), "doc_id", "score"
    ) == Counter((doc_id, 0.0) for doc_id in (None, 400, 9001, 9002, 9003))
