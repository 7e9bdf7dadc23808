"""Materialization of intermediate results with eager shuffle file cleanup."""

from pyspark.sql import DataFrame

from tillhouse.storage.scratch import MaterializationScope

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ShuffleCleanupSteps(MaterializationScope):
    """A scope in which Spark deletes a step's shuffle files once it is written, without waiting for garbage collection.

    A job that shuffles the corpus several times then only needs enough disk space for its largest step.
    """

    def write(self, df: DataFrame) -> DataFrame:
        if self.spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
            return super().write(df)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return super().write(df)
        finally:
            self.spark.conf.unset(SHUFFLE_CLEANUP)
