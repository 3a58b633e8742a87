"""Every job with a SQL equivalent returns exactly the same result as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.statements import SQL_BY_JOB, name_of
from tests.tables import TIGHT_LIMITS


@pytest.fixture(
    scope="module",
    params=[
        ("small_dir", {}),
        ("odd_dir", {}),
        ("odd_dir", TIGHT_LIMITS),
        ("empty_dir", {}),
    ],
    ids=["sample", "odd", "odd beyond all bounds", "empty"],
)
def comparisons(spark, request):
    """Run the selected jobs' comparisons concurrently, since each leaves most cores idle."""
    data_fixture, settings = request.param
    data_dir = request.getfixturevalue(data_fixture)
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))

    def compare(job):
        assert_matches_sql(job(session, data_dir), SQL_BY_JOB[job], data_dir)

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
