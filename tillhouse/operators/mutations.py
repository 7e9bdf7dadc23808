"""UPDATE, DELETE and MERGE as DataFrame transformations. A null condition never matches a row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import AmbiguousMatchError
from tillhouse.functions.columns import all_not_null, null_as_false
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import align_to_schema

Assignments = Mapping[str, Column | int | bool | str]


def update_where(
    df: DataFrame, condition: Column, assignments: Assignments
) -> DataFrame:
    """Update columns in the rows that match the condition. All assignments are evaluated on the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(~null_as_false(condition))


def replace_where(
    df: DataFrame, condition: Column, replacement_df: DataFrame
) -> DataFrame:
    """Replace the rows that match the condition with `replacement_df`, which must conform to the schema of `df`."""
    return delete_where(df, condition).unionByName(
        align_to_schema(replacement_df, df.schema)
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `AmbiguousMatchError` on duplicate keys. Null keys never match in a join, so they are ignored."""
    duplicates = (
        df.filter(all_not_null(*keys)).groupBy(*keys).count().filter(F.col("count") > 1)
    )
    if not duplicates.isEmpty():
        raise AmbiguousMatchError(
            f"several source rows share one value of ({', '.join(keys)})"
        )


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    condition: Column,
    assignments: Assignments,
) -> DataFrame:
    """Update the target rows that match a source row and satisfy the condition, without inserts or deletes.

    The condition and the assignments may reference source columns. The target's column types are preserved.
    """
    require_unique(source, keys)
    joined = lookup(target, source.withColumn("_matched", F.lit(True)), keys)
    updated = update_where(joined, F.col("_matched") & condition, assignments)
    return updated.select(
        *(F.col(field.name).cast(field.dataType) for field in target.schema)
    )
