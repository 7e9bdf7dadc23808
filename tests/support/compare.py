"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(df: DataFrame, expected) -> None:
    assert collect_row_counts(df) == Counter(expected)


def _sort_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first, so that floating-point noise can't change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields]).to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing a small tolerance for floats."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=False
    ):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not diffs, f"(found, expected) in the row {row}"
    assert actual.num_rows == expected.num_rows


def rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet files under a directory, including files that no table references."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
