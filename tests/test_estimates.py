"""Sketches and samples stay within their error bounds."""

from collections import Counter, defaultdict
from itertools import product
from math import sqrt

import pytest

from grantscope.audit.grants import review_sample
from grantscope.jobs import access, sql
from grantscope.sources.tables import Tables
from tests.support.results import to_multiset, query_duckdb, rows
from tests.support.tables import grant, role

PRINCIPAL_COLUMNS = ("organization_id", "principal_kind", "principal_id")


@pytest.fixture(params=["tangle", "medium_catalog"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_error_bounds(spark, folder):
    audiences = defaultdict(set)
    for *principal, warehouse in to_multiset(
        query_duckdb(folder, sql.load_sql("effective_access")),
        *PRINCIPAL_COLUMNS,
        "warehouse_id",
    ):
        for group in (warehouse, None):
            audiences[principal[0], group].add(tuple(principal))
    estimates = {
        row[:2]: row[2] for row in rows(access.approx_warehouse_audience(spark, folder))
    }
    assert estimates == pytest.approx(
        {group: len(principals) for group, principals in audiences.items()},
        rel=0.05,
        abs=2,
    )


def test_large_overlapping_audiences_are_not_double_counted(spark, catalog):
    members = [str(i) for i in range(60_000)]
    roles = [role("r", ["s"], members[:40_000]), role("s", members=members[20_000:])]
    folder = catalog(
        catalog_roles=roles, role_grants=[grant("A"), grant("B", role_id="s-id")]
    )
    estimates = dict(
        rows(
            access.approx_warehouse_audience(spark, folder), "warehouse_id", "audience"
        )
    )
    assert estimates == pytest.approx({"w": 60_000, None: 60_000}, rel=0.03)


def test_quantile_estimates_are_within_error_bounds(spark, folder):
    sizes = defaultdict(list)
    for principal, size in to_multiset(
        query_duckdb(folder, sql.load_sql("effective_access")), *PRINCIPAL_COLUMNS
    ).items():
        for group in (principal[0], None):
            sizes[group].append(size)
    quantiles = rows(access.approx_access_quantiles(spark, folder))
    assert sorted((row[:2] for row in quantiles), key=str) == sorted(
        product(sizes, (50, 90, 99)), key=str
    )
    for group, percentile, principal_count, size in quantiles:
        assert principal_count == len(sizes[group]) and size in sizes[group]
        assert (
            100 * sum(other < size for other in sizes[group])
            <= (percentile + 1) * principal_count
        )
        assert (
            100 * sum(other <= size for other in sizes[group])
            >= (percentile - 1) * principal_count
        )


def test_sample_covers_every_stratum_and_estimates_totals(spark, folder):
    grants = rows(query_duckdb(folder, sql.load_sql("observed_grants")))
    strata = defaultdict(list)
    for row in grants:
        strata[row[0], row[5]].append(row[4])
    sample = rows(access.access_review_sample(spark, folder))
    assert {row[:6] for row in sample} <= grants
    sample_sizes = Counter((row[0], row[5]) for row in sample)
    assert sample_sizes == {
        key: min(len(stratum), 25) for key, stratum in strata.items()
    }
    assert sum(row[6] for row in sample) == pytest.approx(len(grants))

    for privilege in ("LIST_TABLES", "FUTURE_SELECT"):
        counts = [
            (len(stratum), stratum.count(privilege)) for stratum in strata.values()
        ]
        variance = sum(
            hits * (size - hits) * (size - 25) / (25 * (size - 1))
            for size, hits in counts
            if size > 25
        )
        estimate = sum(row[6] for row in sample if row[4] == privilege)
        assert estimate == pytest.approx(
            sum(hits for _, hits in counts), abs=4 * sqrt(variance)
        )


def test_sample_depends_on_seed_but_not_on_duplicates_or_partitioning(
    spark, small_catalog
):
    grants_df = Tables(spark, small_catalog).role_grants
    sample = rows(review_sample(grants_df, 25, seed=1))
    assert (
        rows(review_sample(grants_df.union(grants_df).repartition(7), 25, seed=1))
        == sample
    )
    assert rows(review_sample(grants_df, 25, seed=2)) != sample
