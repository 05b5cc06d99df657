"""Banded bit-parallel edit distance, implemented with native Spark expressions.

This is the diagonal form of Myers' bit-vector algorithm (Hyyrö, "A bit-vector algorithm for
computing Levenshtein and Damerau edit distances", 2003). One long holds the ``2 * limit + 1``
diagonals around the main one, and a few bit operations advance all of them by one character.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstuse.llm.frames import let

MAX_EDIT_LIMIT = 30
MAX_COUNTED_CHARACTERS = 9

_CHARACTER_BYTES = 4
_CHARACTERS_PER_CHECK = 8
# Maximum offset by which variable-width fields may shift a template's fixed text.
_MAX_SHIFT_BYTES = 6 * _CHARACTER_BYTES
# Stripping the common prefix and suffix only pays off above this size.
_TRIM_BYTES = 256
# Trying a piecewise comparison first only pays off above this size.
_PIECEWISE_BYTES = 2_048
_ANCHOR_CHARACTERS = 16
_MIN_PIECE_CHARACTERS = 64
_COUNTER_BITS = 7
_COUNTER_MAX = 2**_COUNTER_BITS - 1


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the code point Levenshtein distance of non-null strings, capped at ``limit + 1``."""
    if not 0 <= limit <= MAX_EDIT_LIMIT:
        raise ValueError(f"the edit limit must lie between 0 and {MAX_EDIT_LIMIT}")
    pair = _strip_common_affixes(left, right)
    return let(
        let(pair, lambda trimmed: _encode_pair(trimmed, limit)),
        lambda encoded: _banded_edit_distance(encoded, limit),
    )


def is_within_edit_distance(left: Column, right: Column, limit: Column) -> Column:
    """Check whether two strings are within ``limit`` edits, for bands too wide for one long."""

    def is_within_limit(source: Column, target: Column) -> Column:
        return F.call_function("levenshtein", source, target, limit) >= 0

    left = F.make_valid_utf8(left)
    right = F.make_valid_utf8(right)
    trimmed_match = let(
        _strip_common_affixes(left, right),
        lambda trimmed: is_within_limit(trimmed[0], trimmed[1]),
    )
    piecewise_match = let(
        F.array(left, right), lambda pair: _is_within_distance_piecewise(pair, limit)
    )
    return (
        F.when((F.octet_length(left) > _PIECEWISE_BYTES) & piecewise_match, True)
        .when(F.octet_length(left) > _TRIM_BYTES, trimmed_match)
        .otherwise(is_within_limit(left, right))
    )


def _is_within_distance_piecewise(pair: Column, limit: Column) -> Column:
    """Check an upper bound on the edit distance against ``limit``.

    Comparing whole strings is quadratic in their length, so both are split at short shared
    anchors. The sum of the per-piece distances is at least the true distance, which allows
    occasional false negatives but no false positives.
    """
    left, right = pair[0], pair[1]

    def make_state(
        left_pos: Column, right_pos: Column, remaining_edits: Column
    ) -> Column:
        return F.struct(
            left_pos.alias("left"),
            right_pos.alias("right"),
            remaining_edits.alias("spare"),
        )

    def advance_to(state: Column, left_pos: Column, right_pos: Column) -> Column:
        left_piece = F.substr(left, state["left"], left_pos - state["left"])
        right_piece = F.substr(right, state["right"], right_pos - state["right"])
        distance = F.call_function(
            "levenshtein", left_piece, right_piece, state["spare"]
        )
        edits = F.when(left_piece == right_piece, 0).otherwise(distance)
        remaining_edits = let(
            edits, lambda cost: F.when(cost >= 0, state["spare"] - cost).otherwise(-1)
        )
        return make_state(left_pos, right_pos, remaining_edits)

    def split_at_anchor(state: Column, left_pos: Column) -> Column:
        def advance_if_near(right_pos: Column) -> Column:
            drift = F.abs(right_pos - state["right"] - left_pos + state["left"])
            is_near = (right_pos > 0) & (drift <= state["spare"])
            return F.when(is_near, advance_to(state, left_pos, right_pos)).otherwise(
                state
            )

        anchor = F.substr(left, left_pos, F.lit(_ANCHOR_CHARACTERS))
        right_pos = F.position(
            anchor, right, state["right"] + F.shiftright(left_pos - state["left"], 1)
        )
        return F.when(state["spare"] >= 0, let(right_pos, advance_if_near)).otherwise(
            state
        )

    def finish(state: Column) -> Column:
        final_state = advance_to(state, F.length(left) + 1, F.length(right) + 1)
        return F.when(state["spare"] >= 0, final_state["spare"] >= 0).otherwise(False)

    step = F.greatest(F.sqrt(F.length(left)).cast("int"), F.lit(_MIN_PIECE_CHARACTERS))
    split_points = F.sequence(
        F.lit(1), F.greatest(F.length(left) - _ANCHOR_CHARACTERS, F.lit(1)), step
    )
    return F.aggregate(
        split_points, make_state(F.lit(1), F.lit(1), limit), split_at_anchor, finish
    )


def packed_character_counts(text: Column, characters: Sequence[str]) -> Column:
    """Pack the occurrence counts of up to nine distinct characters into a long."""
    if (
        len(set(characters)) < len(characters)
        or len(characters) > MAX_COUNTED_CHARACTERS
    ):
        raise ValueError(
            f"a tally takes up to {MAX_COUNTED_CHARACTERS} different characters"
        )
    counts = [
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char))))
        / len(char.encode())
        for char in characters
    ]
    return sum(
        (
            F.shiftleft(
                F.least(count, F.lit(_COUNTER_MAX)).cast("long"), _COUNTER_BITS * index
            )
            for index, count in enumerate(counts)
        ),
        F.lit(0).cast("long"),
    )


def character_count_distance(left: Column, right: Column) -> Column:
    """Return the L1 distance between two :func:`packed_character_counts` values.

    Each edit adds at most two to the sum of this distance and the length difference.
    """

    def unpack_count(packed: Column, index: int) -> Column:
        return F.shiftright(packed, _COUNTER_BITS * index).bitwiseAND(_COUNTER_MAX)

    return sum(
        F.abs(unpack_count(left, index) - unpack_count(right, index))
        for index in range(MAX_COUNTED_CHARACTERS)
    )


def bigram_parity(text: Column) -> Column:
    """Hash character bigrams into 64 buckets and return each count's parity as a bit of a long.

    An edit removes at most two bigrams and adds at most two; see :func:`passes_parity_filter`.
    """

    def build_sketch(encoded: Column) -> Column:
        def toggle_bit(bits: Column, offset: Column) -> Column:
            bigram = F.substr(encoded, offset + 1, F.lit(2 * _CHARACTER_BYTES))
            return bits.bitwiseXOR(_bit_mask(F.hash(bigram).bitwiseAND(63)))

        offsets = F.sequence(F.lit(0), F.length(encoded), F.lit(_CHARACTER_BYTES))
        return F.aggregate(offsets, F.lit(0).cast("long"), toggle_bit)

    return let(encode_fixed_width(text), build_sketch)


def passes_parity_filter(
    left_parity: Column, right_parity: Column, limit: int
) -> Column:
    """Prefilter on :func:`bigram_parity`; false only for texts over ``limit`` edits apart."""
    return F.bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * limit


def differing_positions(text: Column, template: Column) -> Column:
    """Return the zero-based end positions of bigrams with no nearby match in the template."""

    def find_positions(encoded_pair: Column) -> Column:
        def is_unmatched(position: Column) -> Column:
            start = (position - 1) * _CHARACTER_BYTES + 1
            width = F.lit(2 * _CHARACTER_BYTES)
            search_window = (
                F.greatest(start - _MAX_SHIFT_BYTES, F.lit(1)),
                width + 2 * _MAX_SHIFT_BYTES,
            )
            return ~F.contains(
                F.substr(encoded_pair[1], *search_window),
                F.substr(encoded_pair[0], start, width),
            )

        return F.filter(F.sequence(F.lit(1), F.length(text)), is_unmatched)

    return let(
        F.array(encode_fixed_width(text), encode_fixed_width(template)), find_positions
    )


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 to allow random access to its characters."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def characters_at(encoded: Column, position: Column, count: int) -> Column:
    """Slice ``count`` characters of :func:`encode_fixed_width` output at a zero-based position."""
    return F.substr(
        encoded, position * _CHARACTER_BYTES + 1, F.lit(count * _CHARACTER_BYTES)
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Remove the common prefix and suffix from both strings."""
    pair = F.array(left, right)
    for _ in ("suffix", "prefix"):
        pair = let(
            F.transform(pair, lambda text: F.reverse(text)), _strip_common_prefix
        )
    return pair


def _strip_common_prefix(pair: Column) -> Column:
    """Find the longest common prefix by binary search and remove it from both strings."""

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        next_length = prefix_length + F.pow(2, bit).cast("int")
        return F.when(
            F.left(pair[0], next_length) == F.left(pair[1], next_length), next_length
        ).otherwise(prefix_length)

    bits = F.sequence(F.length(F.bin(F.length(pair[0]))) - 1, F.lit(0))
    return F.aggregate(
        bits,
        F.lit(0),
        extend_prefix,
        lambda n: F.transform(pair, lambda text: F.substr(text, n + 1)),
    )


def _encode_pair(pair: Column, limit: int) -> Column:
    """Encode both strings at fixed width, padding the first to cover the top of the band."""
    padding = F.lit(b"\xff" * _CHARACTER_BYTES * limit)
    return F.struct(
        F.concat(padding, encode_fixed_width(pair[0])).alias("rows"),
        encode_fixed_width(pair[1]).alias("columns"),
        F.length(pair[1]).alias("width"),
        (F.length(pair[0]) - F.length(pair[1])).alias("gap"),
    )


def _band_state(vertical_pos: Column, vertical_neg: Column, distance: Column) -> Column:
    """Build a struct of a matrix column's +1 and -1 delta vectors and its final-diagonal value."""
    fields = {"rises": vertical_pos, "falls": vertical_neg, "distance": distance}
    return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _banded_edit_distance(encoded_pair: Column, limit: int) -> Column:
    """Advance the band across the matrix, short-circuiting once the distance exceeds ``limit``."""
    band_mask = (1 << (2 * limit + 1)) - 1
    final_diagonal_mask = _bit_mask(encoded_pair["gap"] + limit)

    def char_at(side: str, position: Column) -> Column:
        return F.substr(
            encoded_pair[side], position * _CHARACTER_BYTES + 1, F.lit(_CHARACTER_BYTES)
        )

    def build_match_mask(position: Column) -> Column:
        column_char = char_at("columns", position)
        matches = [
            char_at("rows", position + bit) == column_char
            for bit in range(2 * limit + 1)
        ]
        return sum(
            is_match.cast("long") * (1 << bit) for bit, is_match in enumerate(matches)
        )

    def advance_band(band: Column, match_mask: Column) -> Column:
        vertical_pos = band["rises"]
        vertical_neg = band["falls"]

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            shifted_zero = F.shiftright(diagonal_zero, 1)
            next_vertical_pos = diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                F.bitwise_not(shifted_zero.bitwiseOR(horizontal_pos))
            )
            distance = band["distance"] + (
                diagonal_zero.bitwiseAND(final_diagonal_mask) == 0
            ).cast("long")
            return _band_state(
                next_vertical_pos.bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos),
                distance,
            )

        carry_bits = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
            vertical_pos
        )
        return let(
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(vertical_neg)
            .bitwiseAND(band_mask),
            compute_next_state,
        )

    def advance_chunk(band: Column, chunk_start: Column) -> Column:
        chunk_end = (
            F.least(chunk_start + _CHARACTERS_PER_CHECK, encoded_pair["width"]) - 1
        )
        next_band = F.aggregate(
            F.transform(F.sequence(chunk_start, chunk_end), build_match_mask),
            band,
            advance_band,
        )
        return F.when(
            (band["distance"] <= limit) & (chunk_start <= chunk_end), next_band
        ).otherwise(band)

    upper_band_mask = (1 << limit) - 1
    initial_state = _band_state(
        F.lit(band_mask - upper_band_mask),
        F.lit(upper_band_mask),
        F.abs(encoded_pair["gap"]),
    )
    chunk_starts = F.sequence(
        F.lit(0), encoded_pair["width"], F.lit(_CHARACTERS_PER_CHECK)
    )
    final_state = F.aggregate(chunk_starts, initial_state, advance_chunk)
    return F.least(final_state["distance"], F.lit(limit + 1)).cast("int")
