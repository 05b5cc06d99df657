"""Line-level quality filtering: remove bad lines, then reject documents that lose too much text."""

from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.llm.frames import with_derived_columns, let
from firstuse.llm.texts import WORD, apply_text_udf

MAX_REMOVED_FRACTION = 0.5
MIN_WORDS = 10
MAX_REPEAT_PCT = 20
REPEAT_WINDOW = 5

SYMBOL = r"[#*$%&|<>]"
NOISE_MARK = r"[#*$%&|<>!?~^=]"
SENTENCE_END = r"[.!?…。！？।؟]"
MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

# Web page link and button labels, matched against the whole line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "next( page)?",
    "previous( page)?",
    r"page \d+ of \d+",
    "back to top",
    "skip to (main )?content",
    "(read|learn|show|load) more",
    "(log|sign) ?(in|out|up)",
    "(about|contact) us",
    r"share( this| on \w+)?",
)

# Phrases from legal footers, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    r"(©|\(c\)|copyright) ?\d{4}",
    "licensed under",
    "released under the .{1,40} licen[cs]e",
    "terms (of use|of service|and conditions)",
    "(privacy|cookie) policy",
    "(uses?|use of|accept( all)?) cookies",
    "(enable|requires) javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

LineRule = Callable[[Column], Column]


def is_navigation(line: Column) -> Column:
    """Match menus or breadcrumbs of three or more short items, and links such as "Read more"."""
    item_count = F.regexp_count(line, F.lit(MENU_SEPARATOR)) + 1
    is_menu = item_count >= F.greatest(F.lit(3), F.length(line) / 25)
    pattern = rf"(?i)^\W*({'|'.join(NAVIGATION_PHRASES)})\W*$"
    return is_menu | ((F.length(line) <= 40) & line.rlike(pattern))


def is_boilerplate(line: Column) -> Column:
    """Match lines with a boilerplate phrase. Lines over 200 characters are treated as prose."""
    return (F.length(line) <= 200) & F.lower(line).rlike("|".join(BOILERPLATE_PHRASES))


def is_badly_punctuated(line: Column) -> Column:
    """Match lines with missing or excessive punctuation.

    A line matches if complete sentences cover less than half of it, or if it has at least four
    noise characters and they make up more than 10% of it.
    """
    sentences = F.regexp_extract(line, rf"(?s)^.*{SENTENCE_END}", 0)
    is_noisy = F.regexp_count(line, F.lit(NOISE_MARK)) > F.greatest(
        F.lit(3), F.length(line) / 10
    )
    return (2 * F.length(sentences) < F.length(F.rtrim(line))) | is_noisy


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def _word_statistics(text: bytes) -> tuple[int, int, int]:
    """Count the words, their code points, and the words covered by repeated n-grams."""
    words = text.split()
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    repeated_count = 0
    if len(set(ngrams)) < len(ngrams):
        occurrences = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64)
        repeated_count = np.count_nonzero(
            np.convolve(occurrences > 1, np.ones(REPEAT_WINDOW))
        )
    return len(words), len(b"".join(words).decode(errors="replace")), repeated_count


def _apply_line_rules(lines: Column, rules: Mapping[str, LineRule]) -> Column:
    """Annotate each line with its length and first failed rule (0 and null for blank lines)."""

    def evaluate_line(line: Column) -> Column:
        failures = [F.when(rule(line), name) for name, rule in rules.items()]
        failed_rule = F.when(
            line.rlike(WORD), F.coalesce(*failures, F.lit(None).cast("string"))
        )
        length = F.when(line.rlike(WORD), F.length(line)).otherwise(0)
        return F.struct(
            line.alias("line"), length.alias("length"), failed_rule.alias("failed")
        )

    return F.transform(lines, evaluate_line)


def _summarise_line_results(results: Column, rules: Mapping[str, LineRule]) -> Column:
    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines["length"], F.lit(0), lambda total, length: total + length
        )

    def count_failures(name: str) -> Column:
        return F.array_size(
            F.filter(results["failed"], lambda failed_rule: failed_rule == name)
        )

    passed = F.filter(results, lambda result: result["failed"].isNull())
    non_blank = F.filter(results, lambda result: result["length"] > 0)["line"]
    kept_fraction = F.coalesce(
        F.try_divide(count_chars(passed), count_chars(results)), F.lit(1.0)
    )
    return F.struct(
        F.array_join(passed["line"], "\n").alias("text"),
        (1 - kept_fraction).alias("lost_share"),
        (F.array_size(non_blank) - F.array_size(F.array_distinct(non_blank))).alias(
            "n_dup_lines"
        ),
        F.array(*[count_failures(name) for name in rules]).alias("failures"),
    )


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_removed_fraction: float = MAX_REMOVED_FRACTION,
) -> DataFrame:
    """Remove lines of ``text`` that fail a rule, and add quality metrics and a ``kept`` flag.

    Text is split on ``\\n``, and blank lines are always retained. ``n_<rule>_lines`` counts removed
    lines by the first rule they failed. ``lost_share`` is the fraction of characters in non-blank
    lines that was removed.

    These metrics describe the original text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in
    a repeated 5-gram). ``base_failed`` flags documents with fewer than ten words or over 20%
    repeated words. A document is kept unless ``base_failed`` is true or ``lost_share`` exceeds
    ``max_removed_fraction``.

    Each row is evaluated on its text alone, so duplicate rows and null ids need no special
    handling. Null text stays null; like empty text, it has 0 for every metric and is not kept.
    """
    text = F.coalesce("text", F.lit(""))
    return_type = "n_words long, word_chars long, n_repeat_words long"
    line_results = _apply_line_rules(F.split(text, "\n"), rules)
    metrics = F.struct(
        apply_text_udf("word_statistics", _word_statistics, return_type, text).alias(
            "words"
        ),
        let(
            line_results, lambda results: _summarise_line_results(results, rules)
        ).alias("lines"),
    )

    def build_columns(stats: Column) -> dict[str, Column]:
        word_stats = stats["words"]
        line_stats = stats["lines"]
        is_repetitive = (
            100 * word_stats["n_repeat_words"] > MAX_REPEAT_PCT * word_stats["n_words"]
        )
        base_failed = (word_stats["n_words"] < MIN_WORDS) | is_repetitive
        return {
            "text": F.when(F.col("text").isNotNull(), line_stats["text"]),
            "n_words": word_stats["n_words"],
            "word_chars": word_stats["word_chars"],
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": line_stats["n_dup_lines"].cast("long"),
            "n_repeat_words": word_stats["n_repeat_words"],
            "base_failed": base_failed,
            "kept": ~base_failed & (line_stats["lost_share"] <= max_removed_fraction),
            "lost_share": line_stats["lost_share"],
            **{
                f"n_{name}_lines": line_stats["failures"][i]
                for i, name in enumerate(rules)
            },
        }

    return with_derived_columns(docs, metrics, build_columns)
