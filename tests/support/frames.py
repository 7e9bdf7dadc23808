"""Helpers for building small test DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'id int, name string'."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(spark: SparkSession, expression, schema_ddl: str, rows) -> list:
    """Evaluate a column expression on each row and return the results in input order."""
    return [
        row[0]
        for row in create_df(spark, schema_ddl, rows).select(expression).collect()
    ]


class InMemoryTables(dict):
    """An in-memory table reader that maps table names to DataFrames."""

    read = dict.__getitem__
