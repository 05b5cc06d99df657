"""Toxicity scoring with a convolutional text classifier and per-language thresholds."""

import hashlib
import math
from itertools import compress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstuse.llm import text_cnn
from firstuse.llm.frames import (
    alias_passthrough_columns,
    evaluate_once,
    restore_passthrough_columns,
    materialize,
)
from firstuse.llm.sampling import (
    LabelledSample,
    SampleLimits,
    sample_labelled_documents,
)
from firstuse.llm.text_cnn import TextCNN
from firstuse.llm.texts import apply_text_udf
from firstuse.operators.joins import join_lookup

DEFAULT_SAMPLE_BOUND = SampleLimits(rows=8_000, text_bytes=24 * 1024 * 1024)
DEFAULT_THRESHOLD = 0.3
MIN_SUPPORT = 20

_THRESHOLD_STEPS = 100
_FOLDS = 3


def _to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per document, resolving conflicting labels as toxic."""
    int_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    return (
        int_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_BOUND
) -> TextCNN:
    """Train a text classifier for ``labels.toxic`` on a class-balanced sample within ``limits``.

    The bias is then corrected for the balancing, so that scores reflect the true class priors.
    Labels other than 0 and 1 are ignored. With no labelled text, every score is 0.
    """
    return _fit(sample_labelled_documents(docs, _to_binary_labels(labels), limits))


def _fit(sample: LabelledSample) -> TextCNN:
    model = text_cnn.train(sample.texts, sample.labels)
    if not sample.texts:
        model.bias[:] = -math.inf
    elif len(set(sample.labels)) == 2:
        clean_weight, toxic_weight = (
            sample.population[label] / sample.labels.count(label) for label in (0, 1)
        )
        model.bias[:] += math.log(toxic_weight / clean_weight)
    return model


def _out_of_fold_scores(sample: LabelledSample) -> dict[str, float]:
    """Return the out-of-fold score of each sampled text, keyed by its SHA-256 digest."""
    by_label = sorted(zip(sample.labels, sample.texts), key=lambda example: example[0])
    folds = {text: index % _FOLDS for index, (_, text) in enumerate(by_label)}
    scores = {}
    for fold in set(folds.values()):
        train_mask = [folds[text] != fold for text in sample.texts]
        texts, labels = (
            list(compress(values, train_mask))
            for values in (sample.texts, sample.labels)
        )
        model = _fit(LabelledSample(texts, labels, sample.population))
        for text in (text for text, text_fold in folds.items() if text_fold == fold):
            scores[hashlib.sha256(text).hexdigest()] = text_cnn.predict(model, text)
    return scores


def score_toxicity(docs: DataFrame, model: TextCNN) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic. Null text is treated as empty."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(text: bytes) -> float:
        return text_cnn.predict(TextCNN(*broadcast_weights.value), text)

    return docs.withColumn(
        "score", evaluate_once(apply_text_udf("toxicity", score, "double", "text"))
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Find the ``threshold`` per ``lang``, in steps of 0.01, that maximises ``f1`` on labelled rows.

    Ties are broken by distance to the default threshold. A null language forms its own group.
    Languages with fewer than ``min_support`` rows of either class are omitted.
    """
    step = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = (
        scored.select("doc_id", "lang", step.alias("step"))
        .join(_to_binary_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("flagged"), F.sum("label").alias("caught"))
    )
    cumulative_counts = (
        histogram.withColumn("step", F.explode(F.sequence(F.lit(0), "step")))
        .groupBy("lang", (F.col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(F.sum("flagged").alias("flagged"), F.sum("caught").alias("caught"))
    )
    lang_window = Window.partitionBy("lang")
    num_rows = F.max("flagged").over(lang_window)
    num_toxic = F.max("caught").over(lang_window)
    metrics = cumulative_counts.withColumns(
        {
            "f1": 2 * F.col("caught") / (F.col("flagged") + num_toxic),
            "support": F.least(num_toxic, num_rows - num_toxic),
        }
    )
    sort_key = F.struct(
        -F.col("f1"), F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return (
        metrics.filter(F.col("support") >= min_support)
        .groupBy("lang")
        .agg(
            F.min_by("threshold", sort_key).alias("threshold"), F.max("f1").alias("f1")
        )
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``flagged``, using the threshold for the row's ``lang`` or the default."""
    # Structs with null fields compare equal, which makes the join key null-safe.
    join_key = F.struct("lang").alias("lang")
    lookup = materialize(thresholds, "thresholds").select(join_key, "threshold")
    joined = join_lookup(
        scored.select(join_key, "score", *alias_passthrough_columns(scored)),
        lookup,
        ["lang"],
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return restore_passthrough_columns(
        joined, scored, threshold=threshold, flagged=F.col("score") >= threshold
    )


def detect_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_BOUND
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for every input row.

    Thresholds are calibrated on all labels, using out-of-fold scores for training texts and their
    duplicates. A language with fewer than ``MIN_SUPPORT`` labels of either class falls back to the
    default threshold.

    Scores depend only on the text; ``lang`` only selects the threshold. A score equal to the
    threshold is flagged. Null and empty texts are scored as having no words, rows without an id are
    scored but not used for training, and duplicate rows are preserved.
    """
    sample = sample_labelled_documents(docs, _to_binary_labels(labels), limits)
    hashed_docs = docs.select(
        "doc_id", "lang", "text", F.sha2("text", 256).alias("digest")
    )
    scored = materialize(
        score_toxicity(hashed_docs, _fit(sample)).drop("text"), "toxicity-scores"
    )
    out_of_fold = docs.sparkSession.createDataFrame(
        list(_out_of_fold_scores(sample).items()), "digest string, out_of_fold double"
    )
    calibration_scores = scored.join(
        F.broadcast(out_of_fold), "digest", "left"
    ).withColumn("score", F.coalesce("out_of_fold", "score"))
    return flag_toxic(
        scored.drop("digest"), calibrate_thresholds(calibration_scores, labels)
    )
