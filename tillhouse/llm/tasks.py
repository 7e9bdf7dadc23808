"""Helpers for running NumPy code in Spark tasks, slicing Arrow batches to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.arrays import sizes_to_offsets, run_starts
from tillhouse.storage.scratch import create_scratch_folder

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The JVM and Python each hold several batches per task off-heap, so Spark's default is too large for text data.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "6m"


@cache
def _prepare_executors(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so that it only needs to be installed on the driver."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    folder.write(f"{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `slice_size` bytes (for strings) or elements (for lists). Values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = run_starts(
        sizes_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
        // slice_size
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_size` bytes in the text column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], slice_size):
            yield batch[row_slice]


def make_arrow_udf(
    func: Callable[..., pa.Array | np.ndarray | dict],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps arrays to an array, or to a dict of struct field arrays.

    Batches are sliced according to the size of the UDF's first argument.
    """
    _prepare_executors(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def eval_multi_arg(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for args in batches:
            for row_slice in iter_slices(args[0], slice_size):
                yield _to_arrow_array(
                    func(*(values[row_slice] for values in args)), arrow_type
                )
        _release_memory()

    def eval_single_arg(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return eval_multi_arg((values,) for values in batches)

    def apply_udf(*cols: Column | str) -> Column:
        # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
        return F.arrow_udf(
            eval_single_arg if len(cols) == 1 else eval_multi_arg, spark_type
        ).asNondeterministic()(*cols)

    return apply_udf


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields dicts of arrays or lists keyed by column name."""
    _prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `applyInArrow` with a function that returns a dict of arrays or lists keyed by column name.

    Groups must be bounded in size.
    """
    _prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        return _to_record_batch(values, pa.schema(arrow_type)).to_struct_array()
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type, from_pandas=True)
    )
