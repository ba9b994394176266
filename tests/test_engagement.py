"""Stored engagement documents and the report on one user, on small rows made up by the test, and sketches on the test tables."""

from datetime import datetime

import pytest

from adpulse import catalog
from adpulse.plans import approx

T0 = datetime(2024, 3, 5, 8, 0, 0, 250)


def test_distinct_user_sketch_is_close(spark, tiny):
    facts = catalog.impression_facts(spark, tiny)
    exact = {r.campaign_id: r.n for r in facts.selectExpr("campaign_id", "user_id").distinct().groupBy("campaign_id").agg({"user_id": "count"}).toDF("campaign_id", "n").collect()}
    got = {r[0]: r[1] for r in catalog.approx_distinct_users_per_campaign(spark, tiny).collect()}
    assert got.keys() == exact.keys() and exact
    assert all(abs(got[c] - n) <= max(1, 0.1 * n) for c, n in exact.items())


def test_sketches_of_many_campaigns_stay_small(spark):
    """100,000 campaigns with two users each; a sketch of full size for each would take over 700 MB."""
    rows = spark.range(200_000).selectExpr("id div 2 as campaign_id", "id as user_id")
    sketches = approx.approx_distinct_users_per_campaign(rows)
    plan = sketches._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
    assert sketches.where("reach_estimate <> 2 or impressions <> 2").count() == 0
