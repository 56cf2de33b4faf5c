"""Check that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grantscope.cli import JOBS
from grantscope.jobs import sql
from tests.support.results import assert_rows_equal, query_duckdb

# Jobs that use a separate code path for hot keys, or that could depend on the session time zone.
SPLITTING_JOBS = [
    "access_history",
    "database_access_review",
    "effective_access",
    "expand_future_grants",
    "grant_history",
    "memberships_as_of",
    "overlapping_database_locations",
    "plan_access_impact",
    "role_blast_radius",
    "role_identity_changes",
    "similar_roles",
    "storage_exposure",
    "stream_drift_alerts",
    "stream_export_health",
    "stream_grant_changes",
    "top_privileged_principals",
]

CASES = [
    *(
        (name, dataset, "spark")
        for dataset in ("tangle", "small_catalog")
        for name in sql.names()
    ),
    *((name, "tangle", "splitting_spark") for name in SPLITTING_JOBS),
]


@pytest.fixture(scope="module")
def results(request):
    """Yield a future for each selected case. Jobs run concurrently because they mostly wait on inputs this small."""

    def run_job(job_name, folder, session):
        return JOBS[job_name](session, folder).toArrow()

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, case[0], *map(request.getfixturevalue, case[1:]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(request, results, case):
    job_name, dataset, _ = case
    expected = query_duckdb(request.getfixturevalue(dataset), sql.load_sql(job_name))
    assert_rows_equal(results[case].result(), expected)
    assert (
        expected.num_rows > 0 or dataset != "tangle"
    ), "the tangled catalog must exercise every job"
