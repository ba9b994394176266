"""Campaign, audience and budget analytics over the validated tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from adpulse import schemas as S
from adpulse.functions.numeric import ratio
from adpulse.functions.text import fold, second_part
from adpulse.operators.running import first_crossing
from adpulse.operators.topk import top_per_group
from adpulse.plans.warehouse import Warehouse
from adpulse.runtime import checkpoint_dir


def with_clicked(facts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions with ``clicked`` = 1 when they have at least one click row, else 0."""
    ids = clicks.select("event_id").distinct().withColumn("clicked", F.lit(1))
    return facts.join(ids, "event_id", "left").withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(0)))


def campaign_daily_performance(wh: Warehouse) -> DataFrame:
    rows = with_clicked(wh.ad_events, wh.flagged_clicks)
    return rows.groupBy("campaign_id", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("impressions"),
        F.sum("clicked").cast("bigint").alias("clicked"),
        F.sum("ad_cost").cast(S.TOTAL_MONEY).alias("spend"),
        F.coalesce(F.sum("ad_revenue"), F.lit(0)).cast(S.TOTAL_MONEY).alias("revenue"),
    )


def rolling_7day_ctr(wh: Warehouse, days: int = 7) -> DataFrame:
    """Trailing-window CTR per campaign and serving day (window over daily totals)."""
    daily = with_clicked(wh.ad_events, wh.flagged_clicks).groupBy(
        "campaign_id", F.to_date("event_time").alias("event_date")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("c"))
    w = Window.partitionBy("campaign_id").orderBy(F.unix_date("event_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "campaign_id", "event_date",
        F.sum("n").over(w).cast("bigint").alias("impressions_7d"),
        F.sum("c").over(w).cast("bigint").alias("clicked_7d"),
    ).withColumn("ctr_7d", ratio(F.col("clicked_7d"), F.col("impressions_7d")))


def _per_user_activity(wh: Warehouse) -> DataFrame:
    return with_clicked(wh.ad_events, wh.flagged_clicks).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("clicked").alias("clicked")
    )


def signup_cohort_activity(wh: Warehouse) -> DataFrame:
    users = wh.users.select("user_id", F.trunc("signup_date", "month").alias("cohort_month"))
    joined = users.join(_per_user_activity(wh), "user_id", "left")
    return joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count("impressions").cast("bigint").alias("active_users"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicked"), F.lit(0)).cast("bigint").alias("clicked"),
    )


def device_switching_users(wh: Warehouse) -> DataFrame:
    per_user = wh.ad_events.groupBy("user_id").agg(
        F.sort_array(F.collect_set("device")).alias("devices"), F.count(F.lit(1)).cast("bigint").alias("impressions")
    )
    return per_user.where(F.size("devices") >= 2)


def high_frequency_traffic(wh: Warehouse, limit: int = 5) -> DataFrame:
    t = F.col("event_time")
    minute = F.unix_date(F.to_date(t)).cast("bigint") * 1440 + F.hour(t) * 60 + F.minute(t)
    per_minute = wh.ad_events.groupBy("user_id", minute.alias("_m")).agg(F.count(F.lit(1)).alias("n"))
    per_user = per_minute.groupBy("user_id").agg(
        F.count_if(F.col("n") > limit).cast("bigint").alias("flagged_minutes"),
        F.max("n").cast("bigint").alias("max_per_minute"),
        F.sum("n").cast("bigint").alias("impressions"),
    )
    return per_user.where("flagged_minutes > 0")


def _spend_by_campaign(wh: Warehouse) -> DataFrame:
    return wh.ad_events.groupBy("campaign_id").agg(
        F.sum("ad_cost").cast(S.TOTAL_MONEY).alias("spend"), F.count(F.lit(1)).alias("impressions")
    )


def budget_overspend(wh: Warehouse) -> DataFrame:
    joined = wh.campaigns.select("campaign_id", "budget").join(_spend_by_campaign(wh), "campaign_id")
    return joined.where(F.col("spend") > F.col("budget")).select(
        "campaign_id", "budget", "spend", (F.col("spend") - F.col("budget")).cast("decimal(19,2)").alias("overspend")
    )


def budget_exhaustion_time(wh: Warehouse) -> DataFrame:
    """The impression at which each campaign's running spend first reaches its budget."""
    rows = wh.ad_events.select("campaign_id", "event_id", "event_time", "ad_cost").join(
        wh.campaigns.where(F.col("budget") > 0).select("campaign_id", "budget"), "campaign_id"
    )
    hit = first_crossing(rows, "campaign_id", "event_time", "event_id", "ad_cost", "budget", strict=False)
    return hit.select(
        "campaign_id", "event_id", "event_time", F.col("running_sum").cast(S.TOTAL_MONEY).alias("spend_at"),
        F.col("rows_before").alias("impressions_before"),
    )


def advertiser_roas(wh: Warehouse) -> DataFrame:
    rows = wh.ad_events.join(wh.campaigns.select("campaign_id", "advertiser_id"), "campaign_id")
    agg = rows.groupBy("advertiser_id").agg(
        F.sum("ad_cost").cast(S.TOTAL_MONEY).alias("spend"),
        F.coalesce(F.sum("ad_revenue"), F.lit(0)).cast(S.TOTAL_MONEY).alias("revenue"),
    )
    return agg.join(wh.advertisers, "advertiser_id").select(
        "advertiser_id", "advertiser_name", "spend", "revenue", ratio(F.col("revenue"), F.col("spend")).alias("roas")
    )


def campaign_pacing(wh: Warehouse, as_of_date: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    spend = _spend_by_campaign(wh).select("campaign_id", "spend")
    c = wh.campaigns.join(spend, "campaign_id", "left")
    flight = F.date_diff("end_date", "start_date") + 1
    elapsed = F.greatest(F.lit(0), F.least(flight, F.date_diff(F.lit(as_of_date), "start_date") + 1))
    c = c.select(
        "campaign_id", flight.cast("int").alias("flight_days"), elapsed.cast("int").alias("elapsed_days"),
        F.coalesce(F.col("spend"), F.lit(0)).cast(S.TOTAL_MONEY).alias("spend"), "budget",
    )
    expected = F.when(
        F.col("flight_days") >= 1,
        F.col("budget").cast("double") * F.col("elapsed_days").cast("double") / F.col("flight_days").cast("double"),
    )
    expected = F.when(expected != 0, expected)
    return c.withColumn("expected_spend", expected).select(
        "campaign_id", "flight_days", "elapsed_days", "spend", "expected_spend",
        ratio(F.col("spend"), F.col("expected_spend")).alias("pacing"),
    )


def interest_ctr(wh: Warehouse) -> DataFrame:
    holders = wh.user_interests.select("user_id", fold(F.col("interest")).alias("_k"), "interest")
    spelling = holders.groupBy("_k").agg(
        F.min("interest").alias("interest"), F.count_distinct("user_id").cast("bigint").alias("users")
    )
    held = holders.select("user_id", "_k").distinct()
    activity = held.join(_per_user_activity(wh), "user_id").groupBy("_k").agg(
        F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicked").cast("bigint").alias("clicked")
    )
    return spelling.join(activity, "_k").where(F.col("impressions") > 0).select(
        "interest", "users", "impressions", "clicked", ratio(F.col("clicked"), F.col("impressions")).alias("ctr")
    )


def _age_band(age):
    return (
        F.when(age < 13, "other").when(age <= 17, "13-17").when(age <= 24, "18-24").when(age <= 34, "25-34")
        .when(age <= 44, "35-44").when(age <= 54, "45-54").when(age <= 64, "55-64").otherwise("65+")
    )


def demographic_ctr(wh: Warehouse) -> DataFrame:
    rows = _per_user_activity(wh).join(wh.users, "user_id")
    agg = rows.groupBy(_age_band(F.col("age")).alias("age_band"), "gender").agg(
        F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicked").cast("bigint").alias("clicked")
    )
    return agg.withColumn("ctr", ratio(F.col("clicked"), F.col("impressions")))


def click_latency(wh: Warehouse) -> DataFrame:
    """Fastest, lower-median and slowest click latency per campaign (exact, via value counts)."""
    rows = wh.flagged_clicks.join(wh.ad_events.select("event_id", "campaign_id", "event_time"), "event_id")
    lat = F.timestamp_diff("SECOND", F.col("event_time"), F.col("click_timestamp"))
    rows = rows.withColumn("latency", lat)
    return rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks"),
        F.min("latency").cast("bigint").alias("min_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").cast("bigint").alias("median_seconds"),
        F.max("latency").cast("bigint").alias("max_seconds"),
    )


def frequency_over_cap(wh: Warehouse, cap: int = 10) -> DataFrame:
    agg = wh.ad_events.groupBy("user_id", "campaign_id", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("impressions"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
    )
    return agg.where(F.col("impressions") > cap)


def location_mismatch(wh: Warehouse) -> DataFrame:
    rows = wh.ad_events.select("campaign_id", "user_id", "location").join(
        wh.users.select("user_id", F.col("location").alias("home")), "user_id"
    )
    away = fold(F.col("location")) != fold(F.col("home"))
    agg = rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("impressions"), F.count_if(away).cast("bigint").alias("away")
    )
    return agg.withColumn("away_share", ratio(F.col("away"), F.col("impressions")))


def events_outside_flight(wh: Warehouse) -> DataFrame:
    rows = wh.ad_events.select("event_id", "campaign_id", "event_time").join(
        wh.campaigns.select("campaign_id", "start_date", "end_date"), "campaign_id"
    )
    d = F.to_date("event_time")
    side = F.when(d > F.col("end_date"), "after").when(
        (d < F.col("start_date")) | (F.col("end_date") < F.col("start_date")), "before"
    )
    return rows.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "event_id", "campaign_id", "event_time", "start_date", "end_date", "side"
    )


def top_campaigns_per_advertiser(wh: Warehouse, k: int = 3) -> DataFrame:
    per_campaign = with_clicked(wh.ad_events, wh.flagged_clicks).groupBy("campaign_id").agg(F.sum("clicked").alias("clicked"))
    rows = per_campaign.join(wh.campaigns.select("campaign_id", "advertiser_id"), "campaign_id")
    top = top_per_group(rows, ["advertiser_id"], [F.desc("clicked"), "campaign_id"], k, rank_col="rank")
    return top.select("advertiser_id", "campaign_id", F.col("clicked").cast("bigint"), F.col("rank").cast("int"))


def advertiser_campaign_rollup(wh: Warehouse) -> DataFrame:
    """Campaign, advertiser and overall totals; the rollup runs over per-campaign totals."""
    per_campaign = _spend_by_campaign(wh).join(wh.campaigns.select("campaign_id", "advertiser_id"), "campaign_id")
    rolled = per_campaign.rollup("advertiser_id", "campaign_id").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("spend").cast(S.TOTAL_MONEY).alias("spend"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "campaign").when(F.col("_g") == 1, "advertiser").otherwise("total")
    return rolled.select(level.alias("level"), "advertiser_id", "campaign_id", "impressions", "spend")


def targeting_match_ctr(wh: Warehouse) -> DataFrame:
    rows = with_clicked(wh.ad_events, wh.flagged_clicks).join(
        wh.campaigns.select("campaign_id", "targeting_criteria"), "campaign_id"
    ).withColumn("_cat", fold(second_part(F.col("targeting_criteria"))))
    held = wh.user_interests.select("user_id", fold(F.col("interest")).alias("_cat")).distinct().withColumn(
        "_hit", F.lit(True)
    )
    rows = rows.join(held, ["user_id", "_cat"], "left").withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False)))
    agg = rows.groupBy("matched").agg(
        F.count(F.lit(1)).cast("bigint").alias("impressions"), F.sum("clicked").cast("bigint").alias("clicked")
    )
    return agg.withColumn("ctr", ratio(F.col("clicked"), F.col("impressions")))


def campaign_frequency_distribution(wh: Warehouse, top: int = 10) -> DataFrame:
    """Users per campaign and number of its impressions they saw; ``top`` stands for that many or more."""
    seen = wh.ad_events.groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return seen.groupBy("campaign_id", F.least("n", F.lit(top)).cast("int").alias("frequency")).agg(
        F.count(F.lit(1)).alias("users")
    )


def campaign_reach_growth(wh: Warehouse) -> DataFrame:
    """Users, first-time users and users so far of every campaign on each day with impressions."""
    days = wh.ad_events.select("campaign_id", "user_id", F.to_date("event_time").alias("event_date")).distinct()
    first = F.min("event_date").over(Window.partitionBy("campaign_id", "user_id"))
    daily = days.withColumn("_new", (F.col("event_date") == first).cast("int")).groupBy("campaign_id", "event_date").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_new").alias("new_users")
    )
    so_far = Window.partitionBy("campaign_id").orderBy("event_date")
    return daily.withColumn("reach", F.sum("new_users").over(so_far))


def ctr_by_exposure(wh: Warehouse, last: int = 10) -> DataFrame:
    """Click-through rate of each campaign's first, second, ... impression to the same user.

    ``last`` stands for that exposure and every later one.  Only the exposures
    before it are ranked, so that a user with very many impressions sends a few
    rows per task; the rest is what the campaign's totals leave over.
    """
    checkpoint_dir(wh.ad_events.sparkSession)
    rows = with_clicked(wh.ad_events, wh.flagged_clicks).select(
        "campaign_id", "user_id", "event_time", "event_id", "clicked"
    ).checkpoint()
    counts = [F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("c")]
    ranked = top_per_group(rows, ["campaign_id", "user_id"], ["event_time", "event_id"], last - 1, "exposure")
    early = ranked.groupBy("campaign_id", "exposure").agg(*counts)
    totals = rows.groupBy("campaign_id").agg(*counts).select("campaign_id", F.lit(last).alias("exposure"), "n", "c")
    own = F.struct("exposure", "n", "c")
    taken = F.struct(F.lit(last).alias("exposure"), (-F.col("n")).alias("n"), (-F.col("c")).alias("c"))
    parts = early.select("campaign_id", F.inline(F.array(own, taken)).alias("exposure", "n", "c")).unionByName(totals)
    return parts.groupBy("campaign_id", "exposure").agg(
        F.sum("n").alias("impressions"), F.sum("c").alias("clicked")
    ).where("impressions > 0").withColumn("ctr", ratio(F.col("clicked"), F.col("impressions")))


#: Spark SQL over the stored tables: which interest groups each advertiser reaches, and at what cost.
#: Impressions are added up per advertiser and user before the user's interests multiply them.
INTEREST_AUDIENCE_QUERY = """
WITH interest_groups AS (
  SELECT interest COLLATE UNICODE_CI_AI AS name_group, min(interest) AS interest
  FROM user_interests GROUP BY interest COLLATE UNICODE_CI_AI
), reached AS (
  SELECT c.advertiser_id, e.user_id, count(*) AS impressions, count(k.event_id) AS clicked, sum(e.ad_cost) AS spend
  FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
  LEFT JOIN (SELECT DISTINCT event_id FROM clicks) k ON k.event_id = e.event_id
  GROUP BY c.advertiser_id, e.user_id
)
SELECT a.advertiser_id, a.advertiser_name, g.interest, count(*) AS users, sum(r.impressions) AS impressions,
       sum(r.clicked) AS clicked, CAST(sum(r.spend) AS DECIMAL(18,2)) AS spend
FROM reached r
JOIN user_interests i ON i.user_id = r.user_id
JOIN interest_groups g ON g.name_group = i.interest COLLATE UNICODE_CI_AI
JOIN advertisers a ON a.advertiser_id = r.advertiser_id
GROUP BY a.advertiser_id, a.advertiser_name, g.interest
"""


def erase_users_cascade(wh: Warehouse, min_age: int = 13) -> tuple[DataFrame, DataFrame]:
    """(remaining users, remaining user_interests) after erasing under-age users without impressions."""
    erased = wh.users.where(F.col("age") < min_age).select("user_id").join(
        wh.ad_events.select("user_id"), "user_id", "left_anti"
    )
    users = wh.users.join(erased, "user_id", "left_anti")
    interests = wh.user_interests.join(erased, "user_id", "left_anti")
    return users, interests


def campaign_audience_overlap(wh: Warehouse) -> DataFrame:
    """Shared and combined audiences of every pair of same-advertiser campaigns.

    Each (advertiser, user) is reduced to the sorted set of that advertiser's
    campaigns the user saw, and users are counted per distinct set first.
    Only then are campaign pairs expanded, once per distinct set rather than
    once per user, so a heavy user or a hot advertiser adds a count, not rows;
    a set never holds more campaigns than its advertiser owns.
    """
    reach = (
        wh.ad_events.select("campaign_id", "user_id").distinct()
        .join(wh.campaigns.select("campaign_id", "advertiser_id"), "campaign_id")
    )
    audience = reach.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("audience"))
    sets = (
        reach.groupBy("advertiser_id", "user_id")
        .agg(F.array_sort(F.collect_list("campaign_id")).alias("cs"))
        .where(F.size("cs") > 1)
        .groupBy("advertiser_id", "cs")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    pairs = sets.select(
        "advertiser_id", "users", F.posexplode("cs").alias("i", "campaign_a"), "cs"
    ).select(
        "advertiser_id", "users", "campaign_a",
        F.explode(F.slice("cs", F.col("i") + 2, F.size("cs"))).alias("campaign_b"),
    )
    shared = pairs.groupBy("advertiser_id", "campaign_a", "campaign_b").agg(
        F.sum("users").cast("bigint").alias("shared_users")
    )
    a = audience.select(F.col("campaign_id").alias("campaign_a"), F.col("audience").alias("n_a"))
    b = audience.select(F.col("campaign_id").alias("campaign_b"), F.col("audience").alias("n_b"))
    union = F.col("n_a") + F.col("n_b") - F.col("shared_users")
    return shared.join(a, "campaign_a").join(b, "campaign_b").select(
        F.col("advertiser_id").cast("int"),
        F.col("campaign_a").cast("int"),
        F.col("campaign_b").cast("int"),
        "shared_users",
        union.cast("bigint").alias("union_users"),
        (F.col("shared_users") / union).cast("double").alias("jaccard"),
    )


# Reference SQL (DuckDB dialect) over the stored ad_events and campaigns tables:
# the audience overlap by direct pairing of users, without pre-aggregation.
CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH reach AS (
  SELECT DISTINCT e.campaign_id, e.user_id, c.advertiser_id
  FROM stored_ad_events e JOIN stored_campaigns c USING (campaign_id)
), size AS (SELECT campaign_id, count(*) AS n FROM reach GROUP BY campaign_id),
shared AS (
  SELECT a.advertiser_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users
  FROM reach a JOIN reach b
    ON a.advertiser_id = b.advertiser_id AND a.user_id = b.user_id AND a.campaign_id < b.campaign_id
  GROUP BY ALL
)
SELECT s.advertiser_id, s.campaign_a, s.campaign_b, s.shared_users,
       sa.n + sb.n - s.shared_users AS union_users,
       s.shared_users / (sa.n + sb.n - s.shared_users) AS jaccard
FROM shared s JOIN size sa ON sa.campaign_id = s.campaign_a JOIN size sb ON sb.campaign_id = s.campaign_b
"""

# Reference SQL (DuckDB dialect) over the stored tables: daily delivery figures,
# each impression counted once however many click rows it has.
CAMPAIGN_DAILY_PERFORMANCE_SQL = """
SELECT campaign_id, event_time::DATE AS event_date, count(*) AS impressions,
       count(*) FILTER (WHERE event_id IN (SELECT event_id FROM stored_clicks)) AS clicked,
       sum(ad_cost)::DECIMAL(18,2) AS spend, coalesce(sum(ad_revenue), 0)::DECIMAL(18,2) AS revenue
FROM stored_ad_events
GROUP BY campaign_id, event_time::DATE
"""

# Reference SQL (DuckDB dialect) over the stored tables for the per-campaign,
# per-advertiser and per-user checks above.
ADVERTISER_ROAS_SQL = """
SELECT c.advertiser_id, a.advertiser_name, sum(e.ad_cost)::DECIMAL(18,2) AS spend,
       coalesce(sum(e.ad_revenue), 0)::DECIMAL(18,2) AS revenue,
       CASE WHEN sum(e.ad_cost) <> 0 THEN coalesce(sum(e.ad_revenue), 0)::DOUBLE / sum(e.ad_cost)::DOUBLE END AS roas
FROM stored_ad_events e JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
JOIN stored_advertisers a ON a.advertiser_id = c.advertiser_id
GROUP BY c.advertiser_id, a.advertiser_name
"""

BUDGET_OVERSPEND_SQL = """
SELECT c.campaign_id, c.budget, s.spend, (s.spend - c.budget)::DECIMAL(19,2) AS overspend
FROM stored_campaigns c
JOIN (SELECT campaign_id, sum(ad_cost)::DECIMAL(18,2) AS spend FROM stored_ad_events GROUP BY campaign_id) s
  ON s.campaign_id = c.campaign_id
WHERE s.spend > c.budget
"""

DEVICE_SWITCHING_USERS_SQL = """
SELECT user_id, list_sort(list(DISTINCT device)) AS devices, count(*) AS impressions
FROM stored_ad_events GROUP BY user_id HAVING count(DISTINCT device) >= 2
"""

EVENTS_OUTSIDE_FLIGHT_SQL = """
SELECT e.event_id, e.campaign_id, e.event_time, c.start_date, c.end_date,
       CASE WHEN e.event_time::DATE > c.end_date THEN 'after' ELSE 'before' END AS side
FROM stored_ad_events e JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
WHERE e.event_time::DATE < c.start_date OR e.event_time::DATE > c.end_date
"""

LOCATION_MISMATCH_SQL = """
SELECT e.campaign_id, count(*) AS impressions,
       count(*) FILTER (WHERE lower(strip_accents(e.location)) <> lower(strip_accents(u.location))) AS away,
       (count(*) FILTER (WHERE lower(strip_accents(e.location)) <> lower(strip_accents(u.location))))::DOUBLE
         / count(*) AS away_share
FROM stored_ad_events e JOIN stored_users u ON u.user_id = e.user_id
GROUP BY e.campaign_id
"""

FREQUENCY_OVER_CAP_SQL = """
SELECT user_id, campaign_id, event_time::DATE AS event_date, count(*) AS impressions,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM stored_ad_events GROUP BY user_id, campaign_id, event_time::DATE HAVING count(*) > 10
"""

DEMOGRAPHIC_CTR_SQL = """
SELECT age_band, gender, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
       (count(*) FILTER (WHERE clicked))::DOUBLE / count(*) AS ctr
FROM (
  SELECT CASE WHEN u.age < 13 THEN 'other' WHEN u.age <= 17 THEN '13-17' WHEN u.age <= 24 THEN '18-24'
              WHEN u.age <= 34 THEN '25-34' WHEN u.age <= 44 THEN '35-44' WHEN u.age <= 54 THEN '45-54'
              WHEN u.age <= 64 THEN '55-64' ELSE '65+' END AS age_band,
         u.gender, e.event_id IN (SELECT event_id FROM stored_clicks) AS clicked
  FROM stored_ad_events e JOIN stored_users u ON u.user_id = e.user_id
)
GROUP BY age_band, gender
"""

CLICK_LATENCY_SQL = """
SELECT campaign_id, count(*) AS clicks, min(latency) AS min_seconds,
       min(latency) FILTER (WHERE pos = (n + 1) // 2) AS median_seconds, max(latency) AS max_seconds
FROM (
  SELECT e.campaign_id, (epoch(k.click_timestamp) - epoch(e.event_time))::BIGINT AS latency,
         row_number() OVER (PARTITION BY e.campaign_id ORDER BY epoch(k.click_timestamp) - epoch(e.event_time)) AS pos,
         count(*) OVER (PARTITION BY e.campaign_id) AS n
  FROM stored_clicks k JOIN stored_ad_events e ON e.event_id = k.event_id
)
GROUP BY campaign_id
"""

SIGNUP_COHORT_ACTIVITY_SQL = """
WITH activity AS (
  SELECT user_id, count(*) AS impressions,
         count(*) FILTER (WHERE event_id IN (SELECT event_id FROM stored_clicks)) AS clicked
  FROM stored_ad_events GROUP BY user_id
)
SELECT date_trunc('month', u.signup_date)::DATE AS cohort_month, count(*) AS users,
       count(a.user_id) AS active_users, coalesce(sum(a.impressions), 0)::BIGINT AS impressions,
       coalesce(sum(a.clicked), 0)::BIGINT AS clicked
FROM stored_users u LEFT JOIN activity a ON a.user_id = u.user_id
GROUP BY date_trunc('month', u.signup_date)::DATE
"""

INTEREST_CTR_SQL = """
WITH holders AS (
  SELECT DISTINCT user_id, lower(strip_accents(interest)) AS k FROM stored_user_interests
), activity AS (
  SELECT user_id, count(*) AS impressions,
         count(*) FILTER (WHERE event_id IN (SELECT event_id FROM stored_clicks)) AS clicked
  FROM stored_ad_events GROUP BY user_id
), spelling AS (
  SELECT lower(strip_accents(interest)) AS k, min(interest) AS interest, count(DISTINCT user_id) AS users
  FROM stored_user_interests GROUP BY 1
)
SELECT s.interest, s.users, sum(a.impressions)::BIGINT AS impressions, sum(a.clicked)::BIGINT AS clicked,
       sum(a.clicked)::DOUBLE / sum(a.impressions)::DOUBLE AS ctr
FROM holders h JOIN activity a ON a.user_id = h.user_id JOIN spelling s ON s.k = h.k
GROUP BY s.interest, s.users
"""

TOP_CAMPAIGNS_PER_ADVERTISER_SQL = """
SELECT advertiser_id, campaign_id, clicked, rank FROM (
  SELECT c.advertiser_id, e.campaign_id,
         count(*) FILTER (WHERE e.event_id IN (SELECT event_id FROM stored_clicks)) AS clicked,
         (row_number() OVER (PARTITION BY c.advertiser_id
                             ORDER BY count(*) FILTER (WHERE e.event_id IN (SELECT event_id FROM stored_clicks)) DESC,
                                      e.campaign_id))::INT AS rank
  FROM stored_ad_events e JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
  GROUP BY c.advertiser_id, e.campaign_id
)
WHERE rank <= 3
"""

ADVERTISER_CAMPAIGN_ROLLUP_SQL = """
SELECT CASE grouping(c.advertiser_id, e.campaign_id) WHEN 0 THEN 'campaign' WHEN 1 THEN 'advertiser' ELSE 'total' END
         AS level,
       c.advertiser_id, e.campaign_id, count(*) AS impressions, sum(e.ad_cost)::DECIMAL(18,2) AS spend
FROM stored_ad_events e JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
GROUP BY GROUPING SETS ((c.advertiser_id, e.campaign_id), (c.advertiser_id), ())
"""

TARGETING_MATCH_CTR_SQL = """
WITH rows AS (
  SELECT e.event_id IN (SELECT event_id FROM stored_clicks) AS clicked,
         EXISTS (
           SELECT 1 FROM stored_user_interests i
           WHERE i.user_id = e.user_id
             AND lower(strip_accents(i.interest)) = lower(strip_accents(
                   CASE WHEN len(string_split(c.targeting_criteria, ',')) >= 2
                        THEN regexp_replace(string_split(c.targeting_criteria, ',')[2],
                                            '^[\\s\\pZ\\x0B\\x85]+|[\\s\\pZ\\x0B\\x85]+$', '', 'g') END))
         ) AS matched
  FROM stored_ad_events e JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
)
SELECT matched, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
       (count(*) FILTER (WHERE clicked))::DOUBLE / count(*) AS ctr
FROM rows GROUP BY matched
"""

ROLLING_7DAY_CTR_SQL = """
WITH daily AS (
  SELECT campaign_id, event_time::DATE AS event_date, count(*) AS n,
         count(*) FILTER (WHERE event_id IN (SELECT event_id FROM stored_clicks)) AS c
  FROM stored_ad_events GROUP BY 1, 2
)
SELECT d.campaign_id, d.event_date, sum(p.n)::BIGINT AS impressions_7d, sum(p.c)::BIGINT AS clicked_7d,
       sum(p.c)::DOUBLE / sum(p.n)::DOUBLE AS ctr_7d
FROM daily d JOIN daily p
  ON p.campaign_id = d.campaign_id AND p.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY d.campaign_id, d.event_date
"""

CAMPAIGN_PACING_SQL = """
SELECT campaign_id, flight_days, elapsed_days, spend,
       CASE WHEN flight_days >= 1 AND budget * elapsed_days <> 0
            THEN budget::DOUBLE * elapsed_days::DOUBLE / flight_days::DOUBLE END AS expected_spend,
       CASE WHEN flight_days >= 1 AND budget * elapsed_days <> 0
            THEN spend::DOUBLE / (budget::DOUBLE * elapsed_days::DOUBLE / flight_days::DOUBLE) END AS pacing
FROM (
  SELECT c.campaign_id, (c.end_date - c.start_date + 1)::INT AS flight_days,
         greatest(0, least(c.end_date - c.start_date + 1, DATE '2024-03-31' - c.start_date + 1))::INT AS elapsed_days,
         coalesce(s.spend, 0)::DECIMAL(18,2) AS spend, c.budget
  FROM stored_campaigns c
  LEFT JOIN (SELECT campaign_id, sum(ad_cost) AS spend FROM stored_ad_events GROUP BY 1) s
    ON s.campaign_id = c.campaign_id
)
"""

HIGH_FREQUENCY_TRAFFIC_SQL = """
SELECT user_id, count(*) FILTER (WHERE n > 5) AS flagged_minutes, max(n) AS max_per_minute,
       sum(n)::BIGINT AS impressions
FROM (SELECT user_id, date_trunc('minute', event_time) AS m, count(*) AS n FROM stored_ad_events GROUP BY 1, 2)
GROUP BY user_id HAVING count(*) FILTER (WHERE n > 5) > 0
"""

BUDGET_EXHAUSTION_TIME_SQL = """
SELECT campaign_id, event_id, event_time, run::DECIMAL(18,2) AS spend_at, pos - 1 AS impressions_before
FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY pos) AS hit
  FROM (
    SELECT e.campaign_id, e.event_id, e.event_time, c.budget,
           sum(e.ad_cost) OVER (PARTITION BY e.campaign_id ORDER BY e.event_time, e.event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
           row_number() OVER (PARTITION BY e.campaign_id ORDER BY e.event_time, e.event_id) AS pos
    FROM stored_ad_events e JOIN stored_campaigns c ON c.campaign_id = e.campaign_id
    WHERE c.budget > 0
  )
  WHERE run >= budget
)
WHERE hit = 1
"""

ERASE_USERS_CASCADE_SQL = """
SELECT user_id, interest FROM stored_user_interests
WHERE user_id NOT IN (
  SELECT user_id FROM stored_users
  WHERE age < 13 AND user_id NOT IN (SELECT user_id FROM stored_ad_events)
)
"""

CAMPAIGN_FREQUENCY_DISTRIBUTION_SQL = """
SELECT campaign_id, least(n, 10)::INT AS frequency, count(*) AS users
FROM (SELECT campaign_id, user_id, count(*) AS n FROM stored_ad_events GROUP BY ALL)
GROUP BY ALL
"""

CAMPAIGN_REACH_GROWTH_SQL = """
WITH days AS (SELECT DISTINCT campaign_id, user_id, event_time::DATE AS event_date FROM stored_ad_events),
firsts AS (SELECT campaign_id, user_id, min(event_date) AS first_date FROM days GROUP BY ALL)
SELECT d.campaign_id, d.event_date, count(*) AS users,
       count(*) FILTER (f.first_date = d.event_date) AS new_users,
       (SELECT count(*) FROM firsts x WHERE x.campaign_id = d.campaign_id AND x.first_date <= d.event_date) AS reach
FROM days d JOIN firsts f USING (campaign_id, user_id)
GROUP BY d.campaign_id, d.event_date
"""

CTR_BY_EXPOSURE_SQL = """
SELECT campaign_id, least(k, 10)::INT AS exposure, count(*) AS impressions, count(*) FILTER (clicked) AS clicked,
       count(*) FILTER (clicked) / count(*) AS ctr
FROM (
  SELECT campaign_id, event_id IN (SELECT event_id FROM stored_clicks) AS clicked,
         row_number() OVER (PARTITION BY campaign_id, user_id ORDER BY event_time, event_id) AS k
  FROM stored_ad_events
)
GROUP BY 1, 2
"""

INTEREST_AUDIENCE_SQL = """
SELECT a.advertiser_id, a.advertiser_name, g.interest, count(DISTINCT e.user_id) AS users, count(*) AS impressions,
       count(*) FILTER (e.event_id IN (SELECT event_id FROM stored_clicks)) AS clicked,
       sum(e.ad_cost)::DECIMAL(18,2) AS spend
FROM stored_ad_events e
JOIN stored_campaigns c USING (campaign_id)
JOIN stored_advertisers a USING (advertiser_id)
JOIN stored_user_interests i ON i.user_id = e.user_id
JOIN (
  SELECT lower(strip_accents(interest)) AS name_group, min(interest) AS interest FROM stored_user_interests GROUP BY 1
) g ON g.name_group = lower(strip_accents(i.interest))
GROUP BY ALL
"""
