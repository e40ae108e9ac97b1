"""Plan checks: jobs stay in JVM expressions (no row-at-a-time Python UDF)
and ratings scans read only the columns they need with the filter pushed."""

import pytest


def test_rated_scan_prunes_and_pushes(spark, sf0001):
    from sparkrec.plans import ratings_jobs
    plan = ratings_jobs.heavy_users(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,10)" in plan
    assert "ReadSchema: struct<user_id:bigint,rating:int>" in plan
