"""Top-N selection and deduplication by key.

Spark applies a limit on `row_number` both before and after the shuffle, so each map task emits
at most N rows per key, even for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. The ordering must break all ties between non-identical rows."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Unlike `distinct`, this lets Spark prune columns that are unused downstream.
    """
    return first_per_key(df, keys, keys[-1:])
