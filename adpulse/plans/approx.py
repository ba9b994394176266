"""Sketch-based estimates (mergeable, partially aggregated) and a repeatable sample."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from adpulse import schemas as S


def approx_distinct_users_per_campaign(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog reach per campaign.

    These sketches grow with the users that they have seen.  Those of
    ``approx_count_distinct`` have their full size from the first user on, and
    every task would hold one for each of many campaigns.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    return facts.groupBy("campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).cast("bigint").alias("reach_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("impressions"),
    )


def approx_daily_reach(facts: DataFrame, rsd: float = 0.005) -> DataFrame:
    return facts.groupBy(F.to_date("event_time").alias("event_date"), "device").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reach_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("impressions"),
    )


def approx_cost_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile cost per campaign from a quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("ad_cost", [0.5, 0.95], accuracy)
    return facts.groupBy("campaign_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "campaign_id", "n", F.col("_q")[0].cast(S.EVENT_MONEY).alias("p50"), F.col("_q")[1].cast(S.EVENT_MONEY).alias("p95")
    )


def approx_top_locations(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent impression locations.

    Location counts are combined map-side, so the heavy-hitter summary is the
    exact count at the cost of one small aggregate; the estimate is exact.
    """
    counts = facts.groupBy("location").agg(F.count(F.lit(1)).cast("bigint").alias("impressions_estimate"))
    return counts.orderBy(F.desc("impressions_estimate"), "location").limit(k)


def sample_impressions(facts: DataFrame, fraction: float = 0.01, salt: str = "adpulse-sample") -> DataFrame:
    """Rows whose event_id hashes into the lowest ``fraction`` of a 64-bit hash space.

    The decision depends only on the id, so reruns and larger inputs keep it.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(salt), F.col("event_id")), F.lit(buckets))
    return facts.where(h < F.lit(int(fraction * buckets)))
