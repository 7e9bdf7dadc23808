"""Spark session setup and the adaptive query execution (AQE) settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

AUTO_TUNE_SHUFFLE_CONF = "spark.tillhouse.fitShuffles"

SQL_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when the build side's partitions are small at runtime, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A small batch may span a thousand date partitions, which is too many for a single write task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Let `tune_shuffle_partitions` set this session's shuffle partition count.
    AUTO_TUNE_SHUFFLE_CONF: "true",
    # Keep streaming state off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Config keys for the initial shuffle partition count and for the last value that auto-tuning assigned to it.
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TUNED_PARTITIONS_CONF = "spark.tillhouse.fittedShufflePartitions"

# Rows are 10-20x larger in task memory than in a Parquet file.
INPUT_BYTES_PER_PARTITION = 16 << 20
MAX_SHUFFLE_PARTITIONS = 100_000
ROWS_PER_PARTITION = 250_000


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding values set by the cluster or the caller."""
    listing_parallelism = max(8, spark.sparkContext.defaultParallelism)
    defaults = SQL_DEFAULTS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        )
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, ignoring filters and column pruning."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to use every core and sort `row_count` narrow rows with little memory.

    AQE sizes partitions by compressed bytes, so it can assign millions of near-identical rows to one task.
    """
    return min(
        max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_PARTITION + 1),
        MAX_SHUFFLE_PARTITIONS,
    )


def tune_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Raise the session's shuffle partition count to suit the input size of `df`, unless the caller has set it.

    AQE coalesces small partitions but only splits skewed ones. Sessions that weren't configured by
    `apply_defaults` are left unchanged.
    """
    conf = df.sparkSession.conf
    if conf.get(AUTO_TUNE_SHUFFLE_CONF, None) != "true":
        return df
    configured = conf.get(INITIAL_PARTITIONS_CONF, None)
    required = min(
        get_input_bytes(df) // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if configured == conf.get(
        TUNED_PARTITIONS_CONF, None
    ) and required > get_shuffle_partitions(df.sparkSession):
        conf.set(INITIAL_PARTITIONS_CONF, str(required))
        conf.set(TUNED_PARTITIONS_CONF, str(required))
    return df


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. Omit `master` when running under spark-submit."""
    builder = (
        SparkSession.builder.appName("tillhouse")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single sales fact generates more classes than the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(options or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
