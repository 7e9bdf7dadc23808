"""Detect hot keys so that a skewed join can be salted across multiple tasks.

Adaptive query execution measures skew by compressed size, so it misses keys whose rows are nearly identical.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast
from tillhouse.storage.scratch import materialize_and_count

# Row count threshold for a hot key. A key at the threshold appears about 20 times in the sample.
HOT_KEY_ROWS = 50_000
SAMPLE_FRACTION = 20 / HOT_KEY_ROWS

MAX_SALT_BUCKETS = 4096

# Broadcast up to this many hot keys regardless of the session threshold; otherwise their lookup would itself be skewed.
MAX_BROADCAST_KEYS = 500_000


def hot_keys(keys: DataFrame) -> DataFrame | None:
    """Return the hot keys (`_hot`) of a single-column DataFrame and their salt bucket counts (`_lanes`).

    Returns None if there are no hot keys. The result is an estimate that affects only the query plan, not
    correctness: an undetected hot key is joined without salting.
    """
    if fits_broadcast(keys):
        return None
    counts = (
        keys.toDF("_hot")
        .dropna()
        .sample(SAMPLE_FRACTION, seed=1)
        .groupBy("_hot")
        .count()
    )
    skewed = counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    hot_df, num_keys = materialize_and_count(
        skewed.select("_hot", F.least("count", F.lit(MAX_SALT_BUCKETS)).alias("_lanes"))
    )
    if not num_keys:
        return None
    return F.broadcast(hot_df) if num_keys <= MAX_BROADCAST_KEYS else hot_df
