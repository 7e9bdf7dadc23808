"""Intermediate results materialized to the cluster's shared storage, so they survive executor loss."""

import tempfile
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import OwnedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without that setting."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = OwnedFolder(spark, tempfile.gettempdir(), "tillhouse-")
    folder.remove_at_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a folder in the checkpoint directory. It is deleted on application exit at the latest."""
    folder = OwnedFolder(spark, get_checkpoint_dir(spark), f"tillhouse-{purpose}-")
    folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a folder with `create_scratch_folder` and return its path."""
    return create_scratch_folder(spark, purpose).path


class MaterializationScope:
    """Context manager that materializes intermediate results and deletes them all on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: list[OwnedFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def write(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back to truncate its lineage and give Spark accurate size statistics."""
        folder = create_scratch_folder(self.spark, "step")
        self._folders.append(folder)
        df.write.parquet(f"{folder.path}/rows")
        return self.spark.read.schema(df.schema).parquet(f"{folder.path}/rows")

    def write_and_count(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like `write`, but also count all rows, or those matching `condition`, in the same pass."""
        observation = Observation()
        count_expr = F.count("*") if condition is None else F.count_if(condition)
        materialized_df = self.write(df.observe(observation, count_expr.alias("rows")))
        return materialized_df, observation.get["rows"]

    def remove(self) -> None:
        while self._folders:
            self._folders.pop().remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame and keep it until application exit, so lazily evaluated results can read it.

    Pass `spark` to move a streaming micro-batch, which has its own session, into the job's session.
    """
    return MaterializationScope(spark or df.sparkSession).write(df)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count all rows, or those matching `condition`, in the same pass."""
    return MaterializationScope(df.sparkSession).write_and_count(df, condition)
