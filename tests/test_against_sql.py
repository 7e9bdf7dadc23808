"""Check that every job with a reference SQL query produces the same result as that query."""

import pytest

from tests.support.ahead import prefetch_job_results
from tests.support.compare import assert_same_table
from tests.support.extracts import Extract, write_extract
from tests.support.options import NO_BROADCAST, options_set
from tillhouse.jobs import JOBS
from tillhouse.statements import PACKAGE_FOLDER, load_statement

JOBS_WITH_SQL = sorted(
    JOBS.keys() & {path.stem for path in PACKAGE_FOLDER.rglob("*.sql")}
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample):
        yield from prefetch_job_results(request, JOBS, spark, sample.folder)

    def test_job_matches_reference_sql(self, results, sample, name):
        expected = sample.query(load_statement(name))
        assert expected.num_rows > 0
        assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestOnCorruptedDataWithShuffleJoins:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, soiled):
        with options_set(spark, NO_BROADCAST):
            yield from prefetch_job_results(request, JOBS, spark, soiled.folder)

    def test_job_matches_reference_sql(self, results, soiled, name):
        assert_same_table(results[name].result(), soiled.query(load_statement(name)))


@pytest.mark.parametrize("name", JOBS)
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def empty(cls, spark, tmp_path_factory):
        return Extract(spark, write_extract(tmp_path_factory.mktemp("empty")))

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty):
        yield from prefetch_job_results(request, JOBS, spark, empty.folder)

    def test_job_matches_reference_sql_or_returns_no_rows(self, results, empty, name):
        if name in JOBS_WITH_SQL:
            assert_same_table(results[name].result(), empty.query(load_statement(name)))
        else:
            assert results[name].result().num_rows == 0
