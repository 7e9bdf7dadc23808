"""Run a test class's jobs concurrently. On small tables, single-threaded query planning dominates the runtime."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 5


def prefetch_job_results(
    request: pytest.FixtureRequest,
    jobs: Mapping[str, Callable],
    spark: SparkSession,
    raw_dir: str,
) -> Iterator[dict[str, Future]]:
    """Submit the job for each selected test's `name` parameter and yield the futures. Use in a class-scoped fixture."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, raw_dir).toArrow(), jobs[name])
            for name in names
        }
        pool.shutdown(cancel_futures=True)
