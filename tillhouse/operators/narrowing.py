"""Prefilter large tables by key to drop unneeded rows before a shuffle."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast
from tillhouse.storage.scratch import materialize

MAX_RANGES = 32
MAX_PREFIX_LENGTH = 12


def _in_ranges(key: Column, ranges: Sequence[tuple]) -> Column:
    """Test whether a key is in any of the sorted ranges, using a binary search that supports predicate pushdown."""

    def search(subranges: Sequence[tuple]) -> Column:
        if len(subranges) == 1:
            return F.lit(True)
        left = subranges[: len(subranges) // 2]
        right = subranges[len(subranges) // 2 :]
        return ((key <= max(end for _, end in left)) & search(left)) | (
            (key >= right[0][0]) & search(right)
        )

    return (
        key.between(ranges[0][0], max(end for _, end in ranges)) & search(ranges)
        if ranges
        else F.lit(False)
    )


class KeyFilter:
    """A filter on the non-null keys of a single-column DataFrame. The keys are computed lazily and cached."""

    def __init__(self, keys: DataFrame):
        self._keys = keys

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Return a superset of the rows whose `column` matches one of the keys.

        A few ranges covering the keys are pushed down to the scan. When keys increase over time, as document numbers
        do, this skips most files, even if a few old keys are included. A semi join on the exact keys is added if they
        are small enough to broadcast.
        """
        if fits_broadcast(df):
            return df
        df = df.filter(_in_ranges(F.col(column), self._ranges))
        if fits_broadcast(self._distinct):
            return df.join(
                F.broadcast(self._distinct),
                F.col(column) == F.col("_wanted"),
                "left_semi",
            )
        return df

    @cached_property
    def _distinct(self) -> DataFrame:
        return materialize(self._keys.toDF("_wanted").dropna().distinct())

    @cached_property
    def _ranges(self) -> list:
        """The min and max key per prefix, using the longest prefix that yields at most about `MAX_RANGES` ranges."""
        prefixes = [
            F.substring(F.col("_wanted").cast("string"), 1, length)
            for length in range(MAX_PREFIX_LENGTH + 1)
        ]
        counts = self._distinct.agg(*map(F.approx_count_distinct, prefixes)).first()
        *_, prefix = (
            prefix for prefix, count in zip(prefixes, counts) if count <= MAX_RANGES
        )
        bounds = self._distinct.groupBy(prefix).agg(F.min("_wanted"), F.max("_wanted"))
        return sorted((start, end) for _, start, end in bounds.collect())


def should_prefilter(documents: DataFrame, condition: Column) -> bool:
    """Return whether to prefilter other tables to the matching documents.

    Prefiltering costs more than it saves when most rows of a large table match.
    """
    if fits_broadcast(documents):
        return True
    matched_count, total_count = documents.agg(
        F.count_if(condition), F.count("*")
    ).first()
    return 2 * matched_count < total_count


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key occurs in `keys_df`."""
    return KeyFilter(keys_df.select(key)).narrow(df, key)
