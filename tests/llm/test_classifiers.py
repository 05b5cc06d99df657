"""Test the accuracy of the language and toxicity classifiers on unseen data."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstuse.llm import queries, text_cnn, toxicity
from firstuse.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from firstuse.llm.sampling import SampleLimits, is_held_out, sample_labelled_documents
from firstuse.llm.svm import predict_one_vs_one
from firstuse.llm.toxicity import calibrate_thresholds, detect_toxicity, flag_toxic
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)

# Synthetic languages: related languages share all but one letter.
ALPHABETS = {
    "es": "aeosrlñ",
    "pt": "aeosrlã",
    "it": "aeosrlz",
    "de": "ichtngü",
    "xx": "бвгдеж",
}
LABELS = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def language_model(spark):
    languages = list(ALPHABETS) * 40
    rows = [
        (n, random_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        (None, "abc", "fr"),
        (900, None, "fr"),
        (901, "123", "fr"),
        (902, "abc", None),
    ]
    return fit_language_model(
        with_clashing_columns(make_documents(spark, rows + rows[:5] + invalid_rows))
    )


@pytest.fixture(scope="module")
def relabelled_dir(corpus, tables, tmp_path_factory) -> str:
    """Write the tables with deliberately wrong held-out labels and a new file layout and order."""
    output_dir = str(tmp_path_factory.mktemp("relabelled"))
    lang = F.when(is_held_out(), "zz").otherwise(F.col("lang"))
    toxic = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    docs = corpus.withColumns({"lang": lang, "source": F.lit("other")})
    docs.repartition(3).write.parquet(f"{output_dir}/documents.parquet")
    tables.as_stored("labels").withColumn("toxic", toxic).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return output_dir


def test_sample_is_balanced_within_limits_and_not_truncated(spark):
    rows = [
        (n, random_text(n, 20), "rare" if n % 10 == 0 else "common")
        for n in range(1_000)
    ]
    docs = make_documents(spark, [*rows, (1_000, "x" * 50_000, "rare")])
    labels_df = docs.selectExpr("doc_id", "lang AS label")
    sample = sample_labelled_documents(
        docs, labels_df, SampleLimits(rows=150, text_bytes=10_000)
    )
    assert 9_800 < sum(map(len, sample.texts)) <= 10_000
    assert {text.decode() for text in sample.texts} <= {text for _, text, _ in rows}
    assert min(Counter(sample.labels).values()) > len(sample.labels) / 3
    assert sample.population == {"rare": 101, "common": 900}


def test_identifies_languages_of_held_out_documents(
    spark, data_dir, corpus, relabelled_dir
):
    result = queries.language_identification(spark, data_dir).collect()
    docs_by_id = {row.doc_id: row for row in corpus.collect()}
    assert len(result) == len(docs_by_id) and all(0 <= row.score <= 1 for row in result)
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, docs_by_id[row.doc_id].text or "")
        )
    held_out = [row for row in result if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean([row.lang_pred == docs_by_id[row.doc_id].lang for row in held_out])
        > 0.97
    )
    assert set(queries.language_identification(spark, relabelled_dir).collect()) == set(
        result
    )


def test_distinguishes_languages_within_a_family(spark, language_model):
    assert language_model.families == [["de"], ["es", "it", "pt"], ["xx"]]
    assert [weights.shape[1] for weights in language_model.within] == [0, 3, 0]
    languages = list(ALPHABETS) * 20
    unseen = [
        (n, random_text(f"new {n}", 12, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    predictions = identify_languages(
        make_documents(spark, unseen), language_model
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def test_one_vs_one_tie_resolves_to_first_class():
    vector = np.array([0]), np.ones(1, np.float32)
    assert predict_one_vs_one(np.zeros((1, 3), np.float32), 3, vector) == (0, 0.0)


def test_language_identification_handles_edge_cases(spark, language_model):
    mixed_text = f"{random_text('start', 2_000, ALPHABETS['de'])} {random_text('rest', 200_000, ALPHABETS['pt'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, mixed_text),
        *[(None, "жеб вгд бед")] * 2,
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "score")
    predictions = identify_languages(docs, language_model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "pt",
        "xx",
        "xx",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    filtered = filter_by_language(docs, language_model).collect()
    assert [(row.lang, row.score) for row in filtered] == [
        (lang, "score") for lang in ("pt", "xx", "xx")
    ]
    assert filter_by_language(docs, language_model, languages=["pt"]).count() == 1
    assert_passed_through(predictions + filtered)


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, [(1, "a"), (2, "1")])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_detects_toxicity_in_held_out_documents(
    spark, data_dir, corpus, tables, relabelled_dir
):
    result = queries.toxicity_scoring(spark, data_dir).collect()
    assert len(result) == corpus.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    labels = dict(tables.as_stored("labels").select("doc_id", "toxic").collect())
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.6
    )
    assert set(queries.toxicity_scoring(spark, relabelled_dir).collect()) == set(result)


def test_wide_cnn_filters_learn_word_order_at_any_position(monkeypatch):
    # A synthetic toxic bigram that is non-toxic when its words are reversed.
    def make_text(seed: int) -> bytes:
        bigram = "grum blat" if seed % 2 else "blat grum"
        return f"{random_text(seed, 10)} {bigram} {random_text(-seed - 1, 10)}".encode()

    model = text_cnn.train(
        [make_text(n) for n in range(400)], [n % 2 for n in range(400)]
    )
    scores = [text_cnn.predict(model, make_text(n)) for n in range(400, 500)]
    assert np.mean([(score > 0.5) == n % 2 for n, score in enumerate(scores)]) > 0.95
    monkeypatch.setattr(text_cnn, "_WINDOWS_PER_STEP", 11)
    chunked_scores = [text_cnn.predict(model, make_text(n)) for n in range(400, 500)]
    assert chunked_scores == pytest.approx(scores, abs=1e-5)


def test_thresholds_maximise_f1_per_language(spark):
    rng = random.Random(4)
    offsets = {"en": 0.0, "de": 0.4, None: 0.2}
    rows = [
        (n, lang, offsets[lang] + 0.2 * (n % 2) + 0.3 * rng.random())
        for n, lang in enumerate(list(offsets) * 100)
    ]
    rows.append((301, "fr", 0.3))
    scored_df = spark.createDataFrame(rows, "doc_id long, lang string, score double")
    thresholds_df = calibrate_thresholds(
        scored_df, scored_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    )

    def f1(lang: str | None, threshold: float) -> float:
        flagged_labels = [
            n % 2
            for n, row_lang, score in rows
            if row_lang == lang and score >= threshold
        ]
        return 2 * sum(flagged_labels) / (len(flagged_labels) + 50)

    result = flag_toxic(scored_df, thresholds_df).collect()
    thresholds = {row.lang: row.threshold for row in result}
    assert all(
        f1(lang, thresholds[lang]) == max(f1(lang, n / 100) for n in range(100))
        for lang in offsets
    )
    assert (
        thresholds["en"] < thresholds[None] < thresholds["de"]
        and thresholds["fr"] == 0.3
    )
    assert all(row.flagged == (row.score >= row.threshold) for row in result)


def test_calibration_uses_out_of_sample_scores_for_all_labels(spark, monkeypatch):
    # "Grumblat" is a synthetic toxic word; there are just enough toxic rows to fit a threshold.
    rows = [
        (n, f"{random_text(n, 30)} {'grumblat' * (n % 4 == 0)}", "es")
        for n in range(80)
    ]
    labels_df = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(80)], LABELS)
    training_runs = []
    scores = {}
    languages = []
    original_train = text_cnn.train

    def spy_train(texts, classes):
        training_runs.append((texts, original_train(texts, classes, steps=200)))
        return training_runs[-1][1]

    def spy_calibrate_thresholds(scored_df, calibration_labels_df):
        thresholds_df = calibrate_thresholds(scored_df, calibration_labels_df)
        scores.update(
            scored_df.join(calibration_labels_df, "doc_id")
            .select("doc_id", "score")
            .collect()
        )
        languages.extend(row.lang for row in thresholds_df.collect())
        return thresholds_df

    monkeypatch.setattr(text_cnn, "train", spy_train)
    monkeypatch.setattr(toxicity, "calibrate_thresholds", spy_calibrate_thresholds)
    detect_toxicity(
        make_documents(spark, rows),
        labels_df,
        SampleLimits(rows=50, text_bytes=100_000),
    )
    assert languages == ["es"] and len(scores) == len(rows)
    for doc_id, text, _ in rows:
        out_of_sample_models = [
            model for texts, model in training_runs if text.encode() not in texts
        ]
        out_of_sample_scores = [
            text_cnn.predict(model, text.encode()) for model in out_of_sample_models
        ]
        assert pytest.approx(scores[doc_id]) in out_of_sample_scores


def test_toxicity_detection_handles_edge_cases(spark):
    # "Grumblat" is a synthetic toxic word.
    rows = [
        (n, f"{random_text(n, 30)} {'grumblat' * (n % 4 == 0)}", "en")
        for n in range(300)
    ]
    long_text = " ".join([random_text("long", 50)] * 4_000)
    edge_cases = [
        (300, None),
        (301, ""),
        (302, long_text),
        (303, f"{long_text} GRUMBLAT!"),
    ]
    edge_cases += [(None, "grumblat")] * 2
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 1),
        (300, 1),
        (301, None),
        (999, 1),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows + edge_cases), "score", "threshold"
    )
    result = detect_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert len(result) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in result
    )
    assert {row.doc_id for row in result if row.flagged} == {
        *range(0, 300, 4),
        303,
        None,
    }


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_no_documents_are_flagged_without_labels(spark, rows):
    result = detect_toxicity(
        make_documents(spark, rows), spark.createDataFrame([], LABELS)
    ).collect()
    assert [(row.score, row.flagged) for row in result] == [(0, False)] * len(rows)
