"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.operators.shapes import empty_frame
from tillhouse.storage.area import TableArea
from tillhouse.storage.table import StreamProgress

BATCH_BYTES = 64 << 30


def process_available_batches(
    mart: TableArea,
    stream_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, StreamProgress], None],
    mode: str = "append",
) -> None:
    """Process all available input, calling `process_batch` for each micro-batch.

    After a restart, Spark replays the unfinished batch with the same batch ID. To be idempotent,
    `process_batch` should pass its progress to each table it writes and skip tables that have already applied it.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{mart.folder}/_streams/{stream_name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, {stream_name: batch_id})
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not any(batch["numInputRows"] for batch in query.recentProgress):
        # Process an empty batch so the output tables exist for readers even before any data arrives.
        process_batch(empty_frame(mart.spark, stream.schema), {})
