"""Helpers for aligning DataFrame schemas."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import InvalidBatchError

Transform = Callable[[DataFrame], DataFrame]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match the schema and add the missing ones as typed nulls.

    Unknown columns and type mismatches are rejected, since dropping or casting them would lose data silently.
    """
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = dict(rows.dtypes)
    if unknown := [name for name in actual if name not in expected]:
        raise InvalidBatchError(f"unknown columns: {', '.join(unknown)}")
    if mismatched := [
        name for name, dtype in actual.items() if dtype not in (expected[name], "void")
    ]:
        raise InvalidBatchError(
            "; ".join(
                f"{name} is {actual[name]}, not {expected[name]}" for name in mismatched
            )
        )
    return (
        rows if rows.dtypes == list(expected.items()) else rows.to(schema.toNullable())
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return align_to_schema(spark.range(0).select(), schema).limit(0)


def cast_columns(rows: DataFrame, result_type: str, *names: str) -> DataFrame:
    """Cast the named columns to `result_type`, preserving their names and positions."""
    return rows.withColumns({name: F.col(name).cast(result_type) for name in names})
