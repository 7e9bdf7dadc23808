"""Corpus-wide counts, using map-side aggregation to reduce the rows sent to the JVM and shuffled."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import whole_text
from tillhouse.llm.tasks import map_batches, slice_batches
from tillhouse.llm.words import Words

MAX_BUFFERED_ROWS = 1_200_000
COUNT_BATCH_BYTES = 8 << 20

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_OF_TEXT = ""


def count_words(docs: DataFrame, split_fn: Callable[[pa.Array], Words]) -> DataFrame:
    """Return each distinct `word` with its `total` count, plus an `END_OF_TEXT` row with the number of texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, COUNT_BATCH_BYTES):
            yield pa.table(
                split_fn(batch["text"]).strings().value_counts().flatten(),
                ["word", "total"],
            )
            yield pa.table({"word": [END_OF_TEXT], "total": [len(batch)]})

    texts = docs.select(whole_text().alias("text"))
    partial_counts = map_batches(
        texts,
        lambda batches: sum_by_key(count_batches(batches), ["word"]),
        "word string, total long",
    )
    return partial_counts.groupBy("word").agg(F.sum("total").alias("total"))


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the rows with the highest `total`, using the lowest log-scale threshold that keeps at most `limit`.

    Sorting for the top rows would instead send `limit` rows from every partition to a single task.
    """
    log_bucket = F.floor(16 * F.log2("total"))
    histogram = sorted(counts.groupBy(log_bucket).count().collect(), reverse=True)
    top_buckets = [
        bucket
        for (bucket, _), cum_rows in zip(histogram, accumulate(n for _, n in histogram))
        if cum_rows <= limit
    ]
    return counts.filter(log_bucket >= min(top_buckets, default=math.inf)).toArrow()


def sum_by_key(tables: Iterable[pa.Table], keys: list[str]) -> Iterator[dict]:
    """Yield partial sums of the non-key columns. The buffer is flushed to bound memory, so keys may repeat."""
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += table.num_rows
        if n_rows >= MAX_BUFFERED_ROWS:
            yield _sum_tables(buffer, keys)
            buffer, n_rows = [], 0
    if buffer:
        yield _sum_tables(buffer, keys)


def _sum_tables(tables: list[pa.Table], keys: list[str]) -> dict:
    table = pa.concat_tables(tables)
    value_cols = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return {name: sums[name] for name in keys} | {
        name: sums[f"{name}_sum"] for name in value_cols
    }
