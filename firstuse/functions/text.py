"""Free-text normalisation that runs entirely in the JVM."""

import string
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstuse.functions.literals import map_lookup

NULL_PLACEHOLDER = "None"


def fill_null_name(name: Column | str) -> Column:
    """Replace a null name with a placeholder that can be used as a group label."""
    return F.coalesce(name, F.lit(NULL_PLACEHOLDER))


@cache
def _build_ascii_folding_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build single- and multi-character NFKD mappings to upper-case ASCII letters and spaces.

    Spark has no Unicode normaliser, but decomposition is per character, so a lookup table
    derived from the Unicode database gives the same result without a Python UDF.
    """
    allowed_chars = set(string.ascii_letters + " ")
    single_char_map = dict(zip(string.ascii_lowercase, string.ascii_uppercase))
    multi_char_map = {}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        parts = [
            part
            for part in unicodedata.normalize("NFKD", char)
            if part in allowed_chars
        ]
        if parts:
            (single_char_map if len(parts) == 1 else multi_char_map)[char] = "".join(
                parts
            ).upper()
    return single_char_map, multi_char_map


def plain_letters(text: Column) -> Column:
    """Normalise text to upper-case A-Z words separated by single spaces, preserving nulls.

    Strips accents and folds full-width letters, ligatures and non-breaking spaces to ASCII. All
    other characters are removed rather than replaced with a space.
    """
    single_char_map, multi_char_map = _build_ascii_folding_maps()
    expanded_chars = F.transform(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        lambda char: F.coalesce(map_lookup(char, multi_char_map, "string"), char),
    )
    has_ligature = text.rlike(f"[^\\p{{ASCII}}](?<=[{''.join(multi_char_map)}])")
    expanded_text = F.when(has_ligature, F.array_join(expanded_chars, "")).otherwise(
        text
    )
    folded_text = F.translate(
        expanded_text, "".join(single_char_map), "".join(single_char_map.values())
    )
    return F.trim(
        F.regexp_replace(F.regexp_replace(folded_text, "[^A-Z ]+", ""), " {2,}", " ")
    )
