import duckdb
import pytest

from grantscope.llm import jobs, statements
from tests.support.results import assert_rows_equal

SQL_BY_JOB = {
    jobs.judge_quality: statements.TEXT_COUNTS_SQL,
    jobs.find_exact_duplicates: statements.EXACT_DUPLICATES_SQL,
    jobs.remove_repeated_passages: statements.REPEATED_PASSAGES_SQL,
    jobs.report_licenses: statements.LICENSE_NAMES_SQL,
    jobs.mine_hard_negatives: statements.TRAINING_TRIPLETS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, medium_catalog, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_catalog}/{table}.parquet'"
            )
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_rows_equal(
        job(spark, medium_catalog).select(expected.column_names).toArrow(), expected
    )
