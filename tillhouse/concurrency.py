"""Run independent jobs concurrently, so that small jobs use the cluster capacity that large ones leave idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[str, Callable],
    timeout_seconds: float | None = None,
) -> list:
    """Run jobs concurrently and return their results in input order. Cancel the rest on the first failure or timeout."""
    context = spark.sparkContext
    tag = f"tillhouse-{uuid4().hex}"

    def run_with_tag(job: Callable):
        context.addJobTag(tag)
        return job()

    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for name, job in jobs.items()
        }
        finished, unfinished = wait(futures.values(), timeout_seconds, FIRST_EXCEPTION)
        # A job may be between two Spark actions, so one cancellation isn't enough.
        while wait(unfinished, timeout=0.1).not_done:
            context.cancelJobsWithTag(tag)
    results = [future.result() for future in futures.values() if future in finished]
    if unfinished:
        timed_out_jobs = ", ".join(
            name for name, future in futures.items() if future in unfinished
        )
        raise TimeoutError(
            f"not finished within {timeout_seconds} seconds: {timed_out_jobs}"
        )
    return results
