"""Temporary SQL config overrides for the shared Spark session."""

from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable automatic broadcasts so joins are planned as if all tables were large.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def options_set(spark: SparkSession, options: dict[str, str]):
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
