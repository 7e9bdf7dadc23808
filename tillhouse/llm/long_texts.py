"""Split long texts into chunks that separate tasks can process in parallel."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import whole_text
from tillhouse.llm.tasks import map_batches, slice_batches

# Grouping key shared by all chunks of a text. `copies` is the number of input rows with the same id and text.
TEXT_KEY = ["doc_id", "text_hash", "n_bytes", "copies"]


def split_by_length(docs: DataFrame, max_chars: int) -> tuple[DataFrame, DataFrame]:
    """Return (texts up to `max_chars` characters, longer texts), each with doc_id, text, text_hash and n_bytes."""
    texts = docs.select(
        F.col("doc_id").cast("long"), whole_text().alias("text")
    ).withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "n_bytes": F.octet_length("text").cast("long"),
        }
    )
    is_long = (F.col("n_bytes") > max_chars) & (F.length("text") > max_chars)
    return texts.filter(~is_long), texts.filter(is_long)


def distribute_chunks(
    texts: DataFrame, get_chunk_ranges: Callable[[int], list[tuple[int, int]]]
) -> DataFrame:
    """Split each text by `get_chunk_ranges(len(text))` and shuffle the chunks evenly across the cluster.

    Returns the `TEXT_KEY` columns, the chunk index (`piece`), `is_last` and the chunk's text. The shuffle
    also deduplicates chunks from duplicate rows, so each group holds only one copy of its text.
    """

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches):
            chunks = [
                (row_index, chunk_index, stop == len(text), text[start:stop])
                for row_index, text in enumerate(batch["text"].to_pylist())
                for chunk_index, (start, stop) in enumerate(get_chunk_ranges(len(text)))
            ]
            row_indices, *columns = map(list, zip(*chunks))
            keys = {
                name: batch[name].take(row_indices)
                for name in ("doc_id", "text_hash", "n_bytes")
            }
            yield keys | dict(zip(["piece", "is_last", "text"], columns))

    schema = "doc_id long, text_hash long, n_bytes long, piece int, is_last boolean, text string"
    chunked = map_batches(texts, split_into_chunks, schema)
    return chunked.groupBy(*chunked.columns).agg(F.count("*").alias("copies"))


def restore_duplicates(results: DataFrame) -> DataFrame:
    """Expand each deduplicated result back to one row per input row."""
    return results.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )
