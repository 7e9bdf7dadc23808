"""Bounded edit distance as a Spark expression, using Hyyrö's banded variant of Myers' bit-vector algorithm."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band has 2 * max_edits + 1 bits, and the sum of two such bit vectors must fit in a long.
MAX_EDITS = 30


def within_edit_distance(source: Column, target: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two string columns is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    min_len = F.least(F.length(source), F.length(target))

    def compare_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed_texts = (
            F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (source, target)
        )
        char_arrays = F.array(
            *(
                F.regexp_extract_all(trimmed, F.lit("(?s)."), 0)
                for trimmed in trimmed_texts
            )
        )
        return let(
            char_arrays,
            lambda pair: _banded_distance(pair[0], pair[1], max_edits) <= max_edits,
        )

    def compare_after_prefix(prefix_len: Column) -> Column:
        return let(
            _common_affix_length(F.right, source, target, min_len - prefix_len),
            lambda suffix_len: compare_trimmed(prefix_len, suffix_len),
        )

    lengths_compatible = F.abs(F.length(source) - F.length(target)) <= max_edits
    return F.when(
        lengths_compatible,
        let(
            _common_affix_length(F.left, source, target, min_len), compare_after_prefix
        ),
    ).otherwise(False)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _common_affix_length(
    get_affix: Callable[[Column, Column], Column],
    source: Column,
    target: Column,
    limit: Column,
) -> Column:
    """Find the common prefix or suffix length, up to `limit`, by binary search. Common affixes need no edits."""

    def extend_match(matched_len: Column, exponent: Column) -> Column:
        candidate_len = F.least(
            matched_len + F.pow(F.lit(2), exponent).cast("int"), limit
        )
        return F.when(
            get_affix(source, candidate_len) == get_affix(target, candidate_len),
            candidate_len,
        ).otherwise(matched_len)

    return F.aggregate(
        F.sequence(F.log2(limit + 1).cast("int"), F.lit(0)), F.lit(0), extend_match
    )


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays if it is at most `max_edits`, otherwise a value above that.

    The array lengths must differ by at most `max_edits`.

    In column j of the distance matrix, bit t represents row j - max_edits + t. `up` and `down` are the previous
    column's +1 and -1 vertical delta vectors. The distance is tracked along the diagonal that ends in the last cell.
    """
    band_mask = F.lit((1 << 2 * max_edits + 1) - 1).cast("long")
    above_diagonal = F.lit((1 << max_edits) - 1).cast("long")
    length_diff = F.size(row_chars) - F.size(column_chars)

    def bitwise_or(*vectors: Column) -> Column:
        return reduce(Column.bitwiseOR, vectors)

    def bitwise_nor(*vectors: Column) -> Column:
        return bitwise_or(*vectors).bitwiseXOR(band_mask)

    def make_state(
        column: Column, up: Column, down: Column, distance: Column
    ) -> Column:
        return F.struct(
            column.alias("column"),
            up.alias("up"),
            down.alias("down"),
            distance.alias("distance"),
        )

    def advance(state: Column, character: Column) -> Column:
        column, up, down, distance = (
            state[name] for name in ("column", "up", "down", "distance")
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return bitwise_or(
                (match_mask.bitwiseAND(up) + up).bitwiseXOR(up), match_mask, down
            ).bitwiseAND(band_mask)

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = bitwise_or(down, bitwise_nor(diagonal_zero, up))
            horizontal_neg = diagonal_zero.bitwiseAND(up)
            shifted_zero = F.shiftright(diagonal_zero, 1)
            next_distance = (
                distance + 1 - F.bit_get(diagonal_zero, max_edits + length_diff)
            )
            return make_state(
                column + 1,
                bitwise_or(horizontal_neg, bitwise_nor(shifted_zero, horizontal_pos)),
                shifted_zero.bitwiseAND(horizontal_pos),
                next_distance,
            )

        bits = range(2 * max_edits + 1)
        match_mask = bitwise_or(
            *(
                F.when(
                    F.get(row_chars, column - max_edits + t) == character, 1 << t
                ).otherwise(0)
                for t in bits
            )
        )
        return F.when(distance > max_edits, state).otherwise(
            let(let(match_mask, compute_diagonal_zero), compute_next_state)
        )

    initial_state = make_state(
        F.lit(0), bitwise_nor(above_diagonal), above_diagonal, F.abs(length_diff)
    )
    return F.aggregate(column_chars, initial_state, advance)["distance"]
