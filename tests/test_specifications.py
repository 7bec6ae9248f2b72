"""Check that each job with a SQL specification produces matching results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_specification
from vouchlens.catalog import all_jobs, get_package_jobs
from vouchlens.plans.audit.lookups import materialize_joins
from vouchlens.sources.tables import open_tables
from vouchlens.specs import specification_files

SPECIFIED_JOBS = [name for name in all_jobs() if name in specification_files()]


@pytest.fixture(scope="module")
def results(request, spark, strained, sample, odd, empty):
    """Run the selected cases concurrently, since query planning dominates on small tables."""
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    settings = {
        "sample": (spark, sample),
        "odd": (strained, odd),
        "empty": (non_ansi_spark, empty),
    }
    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]

    def run_case(dataset, name):
        session, folder = settings[dataset]
        return all_jobs()[name](session, folder).toArrow(), folder

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_job_matches_specification(results, data, name):
    actual, folder = results[data, name].result()
    assert_matches_specification(actual, name, folder)
    assert data == "empty" or actual.num_rows > 0


@pytest.mark.parametrize(
    "package",
    [
        "abuse",
        "audit",
        "history",
        "metrics",
        "quality",
        "rewards",
        "rule_studies",
        "steps",
    ],
)
def test_materialized_joins_preserve_results(spark, odd, package):
    tables = materialize_joins(open_tables(spark, odd))
    jobs = get_package_jobs(f"plans.{package}")

    def check_job(name):
        assert_matches_specification(jobs[name](spark, tables), name, odd)

    with ThreadPoolExecutor(max_workers=6) as pool:
        assert list(pool.map(check_job, jobs.keys() & SPECIFIED_JOBS))
