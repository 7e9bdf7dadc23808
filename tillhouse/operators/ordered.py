"""Order-dependent operators for groups too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.money import null_as_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import union_by_name
from tillhouse.storage.scratch import materialize

BLOCK_BITS = 21
BLOCK_LEVELS = 3
NUMBERS_PER_ARRAY = 4096


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add `running_<name>` (including the current row) and `total_<name>` for each measure.

    Rows are range-partitioned and summed in parallel; only the partition subtotals go through a
    per-group window. Range boundaries are sampled, so the partitioned data is materialized before
    it is reused. Group keys must not be null, and the ordering must have no ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(f"_sum_{name}") for name, value in measures.items()))
        .select(
            *partition_keys,
            *(
                F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(f"_sum_{name}").over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": null_as_zero(f"_before_{name}")
        + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    with_totals = lookup(partitioned, offsets, partition_keys).withColumns(
        running_totals
    )
    return with_totals.drop("_range", *(f"_before_{name}" for name in measures))


def find_sequence_gaps(
    df: DataFrame, group_by: Sequence[str], number_col: str
) -> DataFrame:
    """Return the gaps in each group's number sequence as inclusive ranges from first_no to last_no.

    `df` must have one row per group and non-negative number. Adjacent values are compared within blocks of
    2^21 numbers, then block boundaries are compared hierarchically; three levels cover every bigint.
    No window partition exceeds 2^21 rows, however dense or sparse a group is.
    """
    spans = df.select(
        *group_by, F.col(number_col).alias("_low"), F.col(number_col).alias("_high")
    )
    gaps = []
    for level in range(1, BLOCK_LEVELS + 1):
        blocks = spans.withColumn("_block", F.shiftright("_low", level * BLOCK_BITS))
        prev_high = F.lag("_high").over(
            Window.partitionBy(*group_by, "_block").orderBy("_low")
        )
        candidates = blocks.select(
            *group_by,
            (prev_high + 1).alias("first_no"),
            (F.col("_low") - 1).alias("last_no"),
        )
        gaps.append(candidates.filter(F.col("first_no") <= F.col("last_no")))
        spans = blocks.groupBy(*group_by, "_block").agg(
            F.min("_low").alias("_low"), F.max("_high").alias("_high")
        )
    return union_by_name(*gaps)


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for the numbers 1 to `stop` inclusive, exploding in chunks to limit the array size."""
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), stop, F.lit(NUMBERS_PER_ARRAY)))
    )
    numbers = F.sequence(
        "_first", F.least(stop, F.col("_first") + NUMBERS_PER_ARRAY - 1)
    )
    return chunks.withColumn(output_col, F.explode(numbers)).drop("_first")
