"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. At
the second level, a text is scored only by the classifiers for its predicted family. These are
trained on that family alone, so their weights focus on separating closely related languages.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.llm.frames import (
    alias_passthrough_columns,
    with_derived_columns,
    restore_passthrough_columns,
)
from firstuse.llm.sampling import SampleLimits, sample_labelled_documents
from firstuse.llm.svm import Vector, predict_one_vs_one, fit_one_vs_one
from firstuse.llm.texts import to_padded_lowercase_chars, apply_text_udf, mix_hash64

UNDETERMINED = "und"
MIN_SCORE = 0.5
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=4_000, text_bytes=16 * 1024 * 1024)
FEATURE_BITS = 16
MAX_MODEL_BYTES = 256 * 1024 * 1024

# ISO 639-1 codes by language family. Each unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("cy", "ga", "gd"),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Austronesian": ("id", "ms", "tl"),
}

_MAX_NGRAM_LENGTH = 3
# Augment each training text with a short excerpt so the model also learns from short texts.
_EXCERPT_WORDS = (3, 6, 12, 24)
# Maps the SVM target margin of 1 to a confidence of 0.98.
_MARGIN_SCALE = 2.0


class LanguageModel(NamedTuple):
    """Languages grouped by family, with the between-family and within-family SVM weights."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]
    feature_bits: int


def _extract_ngram_features(text: bytes, feature_bits: int) -> Vector | None:
    """Return square roots of relative letter n-gram frequencies, or None without any letters."""
    characters = to_padded_lowercase_chars(text)
    is_letter = np.strings.isalpha(characters)
    if not is_letter.any():
        return None
    # Collapse each run of non-letters into a single word boundary.
    code_points = np.where(is_letter, characters.view(np.uint32), ord(" ")).astype(
        np.uint64
    )
    code_points = code_points[is_letter | np.append(True, is_letter[:-1])]
    ngram_hashes = [mix_hash64(code_points)]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(mix_hash64(ngram_hashes[-1][:-1] + code_points[offset:]))
    feature_indices = (
        np.concatenate(ngram_hashes) >> np.uint64(64 - feature_bits)
    ).astype(np.int32)
    features, counts = np.unique(feature_indices, return_counts=True)
    return features, np.sqrt(counts / len(feature_indices), dtype=np.float32)


def _extract_excerpt(text: bytes, sample_index: int) -> bytes:
    words = text.split()
    middle = len(words) // 2
    return b" ".join(
        words[middle : middle + _EXCERPT_WORDS[sample_index % len(_EXCERPT_WORDS)]]
    )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    feature_bits: int = FEATURE_BITS,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample balanced by language.

    The sample is capped by ``sample_limits``. Rows with no id, no language or no letters are
    ignored; if none remain, the model is empty. Raises ``ValueError`` if the model would be too
    large to broadcast.
    """
    labels_df = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(docs, labels_df, sample_limits)
    examples = [
        (vector, label)
        for index, (text, label) in enumerate(zip(sample.texts, sample.labels))
        for variant in (text, _extract_excerpt(text, index))
        if (vector := _extract_ngram_features(variant, feature_bits))
    ]
    vectors = [features for features, _ in examples]
    languages = [label for _, label in examples]

    family_lookup = {
        language: name for name, members in families.items() for language in members
    }
    family_by_language = {
        language: family_lookup.get(language, (language,))
        for language in sorted(set(languages))
    }
    family_names = list(dict.fromkeys(family_by_language.values()))
    members = [
        [language for language, family in family_by_language.items() if family == name]
        for name in family_names
    ]
    num_features = 1 << feature_bits
    if (
        4
        * num_features
        * sum(math.comb(len(group), 2) for group in (family_names, *members))
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            "too many language pairs: list their families, or lower feature_bits"
        )
    family_weights = fit_one_vs_one(
        vectors,
        [family_by_language[language] for language in languages],
        family_names,
        num_features,
    )
    language_weights = [
        fit_one_vs_one(vectors, languages, group, num_features) for group in members
    ]
    return LanguageModel(members, family_weights, language_weights, feature_bits)


def _predict(text: bytes, model: LanguageModel) -> tuple[str, float]:
    vector = _extract_ngram_features(text, model.feature_bits)
    if vector is None or not model.families:
        return UNDETERMINED, 0.0
    family_index, family_margin = predict_one_vs_one(
        model.between, len(model.families), vector
    )
    languages = model.families[family_index]
    language_index, language_margin = predict_one_vs_one(
        model.within[family_index], len(languages), vector
    )
    margins = family_margin, language_margin
    return languages[language_index], math.prod(
        (1 + math.tanh(_MARGIN_SCALE * margin)) / 2 for margin in margins
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based solely on the full text.

    The score is the product, over both levels, of a logistic function of the narrowest pairwise
    margin. Null texts and texts with no letters get ``und`` and 0, as do all texts if the model is
    empty. Exact ties go to the language that sorts first. Rows are scored independently, so
    duplicate rows and nulls in other columns have no effect.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    prediction = apply_text_udf(
        "identify_language",
        lambda text: _predict(text, LanguageModel(*broadcast_model.value)),
        "lang string, score double",
        "text",
    )
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {"lang_pred": result["lang"], "score": result["score"]},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents identified with at least ``min_score``, setting ``lang`` to the prediction.

    ``languages`` is an optional allowlist. An empty model drops only texts with no letters and
    leaves ``lang`` unchanged.
    """
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(
        docs.select("text", *alias_passthrough_columns(docs)), model
    )
    language = F.col("lang_pred")
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return restore_passthrough_columns(
        scored_df.filter(is_allowed & (F.col("score") >= min_score)),
        docs,
        lang=language,
    )
