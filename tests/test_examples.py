"""Check job output against hand-computed examples."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from tests.examples import orders, reports, sales, stock
from tests.support.ahead import prefetch_job_results
from tests.support.extracts import write_extract
from tillhouse.jobs import JOBS

EXAMPLES = sales.EXAMPLES | stock.EXAMPLES | orders.EXAMPLES | reports.EXAMPLES


def on_its_example(name: str, spark, folder: str):
    example = EXAMPLES[name]
    return JOBS[name](
        spark, write_extract(Path(folder, name), **example.tables)
    ).select(example.columns.split())


@pytest.mark.parametrize("name", EXAMPLES)
class TestExamples:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tmp_path_factory):
        jobs = {name: partial(on_its_example, name) for name in EXAMPLES}
        yield from prefetch_job_results(
            request, jobs, spark, str(tmp_path_factory.mktemp("examples"))
        )

    def test_job_returns_expected_rows(self, results, name):
        rows = (row.values() for row in results[name].result().to_pylist())
        rounded = (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        assert Counter(rounded) == Counter(EXAMPLES[name].expected)
