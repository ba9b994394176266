"""The seven campaign reports and the date-range CTR report.

Impressions are paired with their click rows as a left join would pair them
(an impression with two click rows counts twice).  Instead of materialising
that one-to-many join, click rows are first counted per event_id, and each
impression carries ``pairs = max(click_rows, 1)``: the same totals, with a
one-to-one join on a unique key and no row explosion.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, functions as F

from adpulse import schemas as S
from adpulse.functions.numeric import round_ratio
from adpulse.functions.text import fold
from adpulse.plans.warehouse import Warehouse
from adpulse.runtime import checkpoint_dir


def click_counts(clicks: DataFrame) -> DataFrame:
    """event_id -> number of click rows (partial aggregation before the shuffle)."""
    return clicks.groupBy("event_id").agg(F.count(F.lit(1)).alias("click_rows"))


def paired_impressions(facts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions with ``click_rows`` (0 when none) and ``pairs`` (left-join multiplicity)."""
    joined = facts.join(click_counts(clicks), on="event_id", how="left")
    rows = F.coalesce(F.col("click_rows"), F.lit(0)).cast("bigint")
    return joined.withColumn("click_rows", rows).withColumn("pairs", F.greatest(rows, F.lit(1)).cast("bigint"))


def _sums() -> list[Column]:
    """What the reports add up: pairs, click rows, the cost of all pairs and the revenue of the impressions."""
    cost = F.col("ad_cost") * F.col("pairs").cast("decimal(12,0)")
    return [
        F.sum("pairs").alias("impressions"), F.sum("click_rows").alias("clicks"),
        F.sum(cost).alias("cost"), F.sum("ad_revenue").alias("revenue"),
    ]


#: The columns by which the reports add up impressions.
TOTAL_KEYS = ("campaign_id", "user_id", "device", "location")


def with_totals(wh: Warehouse) -> Warehouse:
    """The same tables with the reports' sums by every key, counted in one pass over the impressions."""
    checkpoint_dir(wh.ad_events.sparkSession)
    paired = paired_impressions(wh.ad_events, wh.flagged_clicks)
    by = F.coalesce(*[F.when(F.grouping(key) == 0, F.lit(key)) for key in TOTAL_KEYS]).alias("by")
    totals = paired.groupingSets([[F.col(key)] for key in TOTAL_KEYS], *TOTAL_KEYS).agg(by, *_sums())
    return replace(wh, totals=totals.checkpoint())


def _totals_by(wh: Warehouse, key: str) -> DataFrame:
    if wh.totals is None:
        return paired_impressions(wh.ad_events, wh.flagged_clicks).groupBy(key).agg(*_sums())
    return wh.totals.where(F.col("by") == key).select(key, "impressions", "clicks", "cost", "revenue")


def _ctr_by_campaign(paired: DataFrame, campaigns: DataFrame) -> DataFrame:
    return _campaign_ctr(paired.groupBy("campaign_id").agg(*_sums()), campaigns)


def _campaign_ctr(sums: DataFrame, campaigns: DataFrame) -> DataFrame:
    return sums.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id").select(
        "campaign_id", "campaign_name", F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
        round_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )


def top_campaigns_by_ctr(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k campaigns with the highest rounded CTR (ties: lower campaign_id)."""
    out = _campaign_ctr(_totals_by(wh, "campaign_id"), wh.campaigns)
    return out.orderBy(F.desc("ctr"), "campaign_id").limit(k)


def top_advertisers_by_spend(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k advertisers with the largest spend over impression-click pairs."""
    per_campaign = _totals_by(wh, "campaign_id").join(wh.campaigns.select("campaign_id", "advertiser_id"), "campaign_id")
    agg = per_campaign.groupBy("advertiser_id").agg(
        F.sum("cost").alias("spent"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    out = agg.join(wh.advertisers, "advertiser_id").select(
        F.col("advertiser_id").cast("int"), "advertiser_name",
        F.round("spent", 2).cast(S.TOTAL_MONEY).alias("total_spent"),
        F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
    )
    return out.orderBy(F.desc("total_spent"), "advertiser_id").limit(k)


def campaign_cpc_cpm(wh: Warehouse) -> DataFrame:
    """Cost per click (null without clicks) and per thousand impressions, per campaign."""
    cost = F.col("cost").cast("decimal(24,2)")
    out = _totals_by(wh, "campaign_id").join(wh.campaigns.select("campaign_id", "campaign_name"), "campaign_id").select(
        "campaign_id", "campaign_name",
        F.round(F.try_divide(cost, F.col("clicks").cast("decimal(20,0)")), 4).cast("double").alias("avg_cpc"),
        F.round(F.try_divide(cost * F.lit(1000), F.col("impressions").cast("decimal(20,0)")), 4).cast("double").alias("avg_cpm"),
    )
    return out.orderBy(F.asc_nulls_first("avg_cpc"), "campaign_id")


def top_locations_by_revenue(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k impression-location groups (case and accents ignored) with the most revenue.

    Impressions are added up by exact spelling first, so only spellings are compared without case and accents.
    """
    if wh.totals is None:
        spellings = wh.ad_events.groupBy("location").agg(F.sum("ad_revenue").alias("revenue"))
    else:
        spellings = _totals_by(wh, "location")
    agg = spellings.groupBy(fold(F.col("location")).alias("_k")).agg(
        F.min("location").alias("location"), F.sum("revenue").alias("rev")
    )
    out = agg.select("location", F.round("rev", 2).cast(S.TOTAL_MONEY).alias("total_revenue"))
    return out.orderBy(F.desc_nulls_last("total_revenue"), "location").limit(k)


def top_users_by_clicks(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k users with the most click rows, with their home profile."""
    if wh.totals is None:
        clicked = wh.ad_events.select("event_id", "user_id").join(click_counts(wh.flagged_clicks), "event_id")
        per_user = clicked.groupBy("user_id").agg(F.sum("click_rows").alias("clicks"))
    else:
        per_user = _totals_by(wh, "user_id").where("clicks > 0")
    out = per_user.join(wh.users, "user_id").select(
        "user_id", "age", "gender", "location", F.col("clicks").cast("bigint")
    )
    return out.orderBy(F.desc("clicks"), "user_id").limit(k)


def campaigns_near_budget_limit(wh: Warehouse, threshold: str = "0.8") -> DataFrame:
    """Campaigns whose spent share of budget is strictly above the threshold."""
    spent = F.col("budget") - F.col("remaining_budget")
    share = F.try_divide(spent, F.col("budget"))
    return wh.campaigns.where(share > F.lit(threshold).cast("decimal(4,3)")).select(
        "campaign_id", "campaign_name", "budget", "remaining_budget",
        F.round(F.try_divide(spent * F.lit(100), F.col("budget")), 2).cast("double").alias("percent_spent"),
    )


def device_ctr(wh: Warehouse) -> DataFrame:
    """CTR per device."""
    return _totals_by(wh, "device").select(
        "device", F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
        round_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )


def ctr_in_date_range(wh: Warehouse, date1: dt.date = dt.date(2024, 3, 10), date2: dt.date = dt.date(2024, 3, 20)) -> DataFrame:
    """Per-campaign CTR of impressions from date1 00:00 to date2 00:00, both inclusive."""
    lo = dt.datetime.combine(date1, dt.time())
    hi = dt.datetime.combine(date2, dt.time())
    facts = wh.ad_events.where(F.col("event_time").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))
    return _ctr_by_campaign(paired_impressions(facts, wh.flagged_clicks), wh.campaigns)


REPORTS = {
    "top_campaigns_by_ctr": top_campaigns_by_ctr,
    "top_advertisers_by_spend": top_advertisers_by_spend,
    "campaign_cpc_cpm": campaign_cpc_cpm,
    "top_locations_by_revenue": top_locations_by_revenue,
    "top_users_by_clicks": top_users_by_clicks,
    "campaigns_near_budget_limit": campaigns_near_budget_limit,
    "device_ctr": device_ctr,
}


def report_bundle(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write each report as CSV (with header, also when empty) under ``out_dir``/name.

    The impressions are read once for all reports.  Returns one row per report
    with the number of rows written.
    """
    spark = wh.ad_events.sparkSession
    wh = with_totals(wh)
    counts = []
    for name, fn in REPORTS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        fn(wh).write.mode("overwrite").option("header", True).csv(path)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


# Reference SQL (DuckDB dialect) over the stored tables ad_events, clicks and
# campaigns, stating what the pair-counting reports return.  Cost ratios are
# rounded half away from zero in exact integer arithmetic on cents (costs are
# never negative).
CAMPAIGN_CTR_SQL = """
SELECT e.campaign_id, c.campaign_name,
       count(*) AS impressions, count(k.event_id) AS clicks,
       round(count(k.event_id)::DECIMAL(24,2) / count(*), 4)::DOUBLE AS ctr
FROM stored_ad_events e LEFT JOIN stored_clicks k ON k.event_id = e.event_id
JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
GROUP BY e.campaign_id, c.campaign_name
"""

CAMPAIGN_CPC_CPM_SQL = """
SELECT e.campaign_id, c.campaign_name,
       ((2 * cents * 100 + clicks) // nullif(2 * clicks, 0) / 10000)::DOUBLE AS avg_cpc,
       ((2 * cents * 100000 + n) // (2 * n) / 10000)::DOUBLE AS avg_cpm
FROM (
  SELECT e.campaign_id, count(*)::HUGEINT AS n, count(k.event_id)::HUGEINT AS clicks,
         sum((e.ad_cost * 100)::HUGEINT) AS cents
  FROM stored_ad_events e LEFT JOIN stored_clicks k ON k.event_id = e.event_id
  GROUP BY e.campaign_id
) e
JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
"""

DEVICE_CTR_SQL = """
SELECT e.device, count(*) AS impressions, count(k.event_id) AS clicks,
       round(count(k.event_id)::DECIMAL(24,2) / count(*), 4)::DOUBLE AS ctr
FROM stored_ad_events e LEFT JOIN stored_clicks k ON k.event_id = e.event_id
GROUP BY e.device
"""

TOP_CAMPAIGNS_BY_CTR_SQL = f"""
SELECT * FROM ({CAMPAIGN_CTR_SQL}) ORDER BY ctr DESC, campaign_id LIMIT 5
"""

CTR_IN_DATE_RANGE_SQL = """
SELECT e.campaign_id, c.campaign_name,
       count(*) AS impressions, count(k.event_id) AS clicks,
       round(count(k.event_id)::DECIMAL(24,2) / count(*), 4)::DOUBLE AS ctr
FROM stored_ad_events e LEFT JOIN stored_clicks k ON k.event_id = e.event_id
JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
WHERE e.event_time BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-20 00:00:00'
GROUP BY e.campaign_id, c.campaign_name
"""

TOP_ADVERTISERS_BY_SPEND_SQL = """
SELECT c.advertiser_id, a.advertiser_name,
       round(sum(e.ad_cost), 2)::DECIMAL(18,2) AS total_spent,
       count(*) AS impressions, count(k.event_id) AS clicks
FROM stored_ad_events e LEFT JOIN stored_clicks k ON k.event_id = e.event_id
JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
JOIN stored_advertisers a ON a.advertiser_id = c.advertiser_id
GROUP BY c.advertiser_id, a.advertiser_name
ORDER BY total_spent DESC, c.advertiser_id
LIMIT 10
"""

TOP_LOCATIONS_BY_REVENUE_SQL = """
SELECT min(location) AS location, round(sum(ad_revenue), 2)::DECIMAL(18,2) AS total_revenue
FROM stored_ad_events
GROUP BY lower(strip_accents(location))
ORDER BY total_revenue DESC NULLS LAST, location
LIMIT 10
"""

TOP_USERS_BY_CLICKS_SQL = """
SELECT u.user_id, u.age, u.gender, u.location, count(*) AS clicks
FROM stored_ad_events e JOIN stored_clicks k ON k.event_id = e.event_id
JOIN stored_users u ON u.user_id = e.user_id
GROUP BY u.user_id, u.age, u.gender, u.location
ORDER BY clicks DESC, u.user_id
LIMIT 10
"""

CAMPAIGNS_NEAR_BUDGET_LIMIT_SQL = """
SELECT campaign_id, campaign_name, budget, remaining_budget,
       (sign(spent) * sign(total)
        * ((2 * abs(spent) * 10000 + abs(total)) // (2 * abs(total))) / 100)::DOUBLE AS percent_spent
FROM (
  SELECT *, ((budget - remaining_budget) * 100)::HUGEINT AS spent, (budget * 100)::HUGEINT AS total
  FROM stored_campaigns
)
WHERE (total > 0 AND spent * 10 > total * 8) OR (total < 0 AND spent * 10 < total * 8)
"""
