"""The relational model: advertisers, campaigns, users, interests, impressions, clicks.

Each builder validates raw lines against the table's rules, keeps the first
valid line per key, and can also return the rejected lines with a reason so
that accepted, losing-repeat and rejected lines account for the whole input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from adpulse import schemas as S
from adpulse.functions.text import fold, strip_ws
from adpulse.functions.timefn import round_to_second
from adpulse.operators.dedupe import first_per_key
from adpulse.operators.numbering import dense_number


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason text of the first failed check, null when all pass."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) for ok, reason in checks])


# ---------------------------------------------------------------- advertisers

def advertiser_groups(campaigns: DataFrame) -> DataFrame:
    """One row per advertiser name group: folded key, canonical spelling, first line."""
    named = campaigns.where(
        F.col("advertiser_name").isNotNull() & (F.length("advertiser_name") <= S.MAX_ADVERTISER_NAME)
    )
    return named.groupBy(fold(F.col("advertiser_name")).alias("_name_key")).agg(
        F.min("line_no").alias("first_line"),
        F.min_by("advertiser_name", "line_no").alias("advertiser_name"),
    )


def advertiser_dimension(campaigns: DataFrame) -> DataFrame:
    """advertiser_id (1, 2, ... by first appearance) and the first spelling of each name group."""
    groups = advertiser_groups(campaigns).select("first_line", "advertiser_name")
    numbered = dense_number(groups, ["first_line"], "advertiser_id")
    return numbered.select(F.col("advertiser_id").cast("int"), "advertiser_name")


def append_new_advertisers(existing: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Existing advertiser rows unchanged, plus one new row per unseen name group.

    New ids continue from the current maximum id, in order of each new group's
    first line.  Running it again on the same lines adds nothing.
    """
    groups = advertiser_groups(campaigns)
    known = existing.select(fold(F.col("advertiser_name")).alias("_name_key"))
    new = groups.join(known, on="_name_key", how="left_anti").select("first_line", "advertiser_name")
    top = existing.agg(F.max("advertiser_id").alias("m")).collect()[0]["m"] or 0
    numbered = dense_number(new, ["first_line"], "advertiser_id", start=int(top) + 1)
    added = numbered.select(F.col("advertiser_id").cast("int"), "advertiser_name")
    return existing.select(F.col("advertiser_id").cast("int"), "advertiser_name").unionByName(added)


def advertiser_name_variants(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Spellings of advertiser names that share a group with another spelling."""
    named = campaigns.where(
        F.col("advertiser_name").isNotNull() & (F.length("advertiser_name") <= S.MAX_ADVERTISER_NAME)
    )
    spellings = named.groupBy("advertiser_name").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "_name_key", fold(F.col("advertiser_name"))
    )
    multi = spellings.groupBy("_name_key").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    dim = advertisers.select(
        fold(F.col("advertiser_name")).alias("_name_key"),
        "advertiser_id",
        F.col("advertiser_name").alias("_canonical"),
    )
    return (
        spellings.join(multi, "_name_key")
        .join(dim, "_name_key")
        .select(
            "advertiser_name",
            F.col("advertiser_id").cast("int"),
            F.col("lines").cast("bigint"),
            (F.col("advertiser_name") == F.col("_canonical")).alias("is_canonical"),
        )
    )


# ------------------------------------------------------------------ campaigns

CAMPAIGN_REQUIRED = (
    "campaign_id", "advertiser_name", "campaign_name", "start_date", "end_date",
    "targeting_criteria", "ad_slot_size", "budget", "remaining_budget",
)


def check_campaigns(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    adv = advertisers.select(fold(F.col("advertiser_name")).alias("_name_key"), F.col("advertiser_id").alias("_adv_id"))
    lines = campaigns.withColumn("_name_key", fold(F.col("advertiser_name")))
    lines = lines.join(adv, on="_name_key", how="left")
    limit = F.lit(S.CAMPAIGN_MONEY_LIMIT)
    checks = [(F.col(c).isNotNull(), f"{c} is null") for c in CAMPAIGN_REQUIRED]
    checks += [
        (F.col("campaign_id").between(S.INT32_MIN, S.INT32_MAX), "campaign_id outside 32-bit range"),
        (F.col("_adv_id").isNotNull(), "advertiser_name does not resolve to an advertiser"),
        (F.length("campaign_name") <= S.MAX_CAMPAIGN_NAME, "campaign_name longer than 200"),
        (F.length("ad_slot_size") <= S.MAX_SLOT_SIZE, "ad_slot_size longer than 20"),
        (F.abs("budget") < limit, "budget out of range"),
        (F.abs("remaining_budget") < limit, "remaining_budget out of range"),
    ]
    return lines.withColumn("reason", _first_failure(checks))


def accepted_campaigns(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Every valid campaign line with the resolved advertiser_id, in the columns of the table and its ``line_no``."""
    return check_campaigns(campaigns, advertisers).where(F.col("reason").isNull()).select(
        F.col("campaign_id").cast("int"),
        F.col("_adv_id").cast("int").alias("advertiser_id"),
        "campaign_name", "start_date", "end_date", "targeting_criteria", "ad_slot_size",
        F.col("budget").cast(S.CAMPAIGN_MONEY), F.col("remaining_budget").cast(S.CAMPAIGN_MONEY), "line_no",
    )


def campaign_dimension(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """First valid line per campaign_id, with the resolved advertiser_id."""
    return first_per_key(accepted_campaigns(campaigns, advertisers), ["campaign_id"], ["line_no"]).drop("line_no")


def campaign_rejects(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    bad = check_campaigns(campaigns, advertisers).where(F.col("reason").isNotNull())
    return bad.select(
        F.lit("campaigns").alias("source_table"), F.col("line_no").cast("bigint").alias("source_line"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        "reason",
    )


def unresolved_advertiser_names(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Distinct advertiser names of campaign lines that match no advertiser."""
    checked = check_campaigns(campaigns, advertisers)
    return checked.where(F.col("_adv_id").isNull()).groupBy("advertiser_name").agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------- users

def check_users(users: DataFrame) -> DataFrame:
    g = F.lower(F.col("gender"))
    canonical = F.coalesce(*[F.when(g == v.lower(), F.lit(v)) for v in S.GENDERS])
    checks = [(F.col(c).isNotNull(), f"{c} is null") for c in ("user_id", "age", "gender", "location", "signup_date")]
    checks += [
        (canonical.isNotNull(), "gender outside Male, Female, Non-Binary"),
        (F.length("location") <= S.MAX_LOCATION, "location longer than 50"),
    ]
    return users.withColumn("_gender", canonical).withColumn("reason", _first_failure(checks))


def user_dimension(users: DataFrame) -> DataFrame:
    """First valid line per user_id."""
    ok = check_users(users).where(F.col("reason").isNull())
    first = first_per_key(ok, ["user_id"], ["line_no"])
    return first.select(
        F.col("user_id").cast("bigint"), F.col("age").cast("int"), F.col("_gender").alias("gender"),
        "location", "signup_date",
    )


def user_rejects(users: DataFrame) -> DataFrame:
    bad = check_users(users).where(F.col("reason").isNotNull())
    return bad.select(
        F.lit("users").alias("source_table"), F.col("line_no").cast("bigint").alias("source_line"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        "reason",
    )


def user_interests(users: DataFrame, user_dim: DataFrame) -> DataFrame:
    """One cleaned row per distinct (user, interest) over all lines of accepted users."""
    lines = users.join(user_dim.select("user_id"), on="user_id", how="left_semi")
    tokens = lines.select(
        "user_id", "line_no", F.posexplode(F.split(F.col("interests"), ",")).alias("pos", "raw")
    ).select("user_id", "line_no", "pos", strip_ws(F.col("raw")).alias("interest"))
    tokens = tokens.where(
        (F.col("interest") != "") & (F.col("interest") != "nan") & (F.length("interest") <= S.MAX_INTEREST)
    )
    return tokens.groupBy("user_id", fold(F.col("interest")).alias("_k")).agg(
        F.min_by("interest", F.struct("line_no", "pos")).alias("interest")
    ).select(F.col("user_id").cast("bigint"), "interest")


# ---------------------------------------------------------------- impressions

def campaign_name_map(campaigns: DataFrame) -> DataFrame:
    """campaign_name -> campaign_id of the last line carrying that exact name."""
    return (
        campaigns.where(F.col("campaign_name").isNotNull())
        .groupBy("campaign_name")
        .agg(F.max_by("campaign_id", "line_no").alias("_resolved_id"))
    )


def validate_impressions(
    rows: DataFrame, campaigns: DataFrame, campaign_dim: DataFrame, user_dim: DataFrame
) -> DataFrame:
    """Resolve each row's campaign by name and add ``reason`` (null when accepted).

    Works for the stored log and for parsed feed rows alike; adds
    ``campaign_id``, the canonical ``device`` spelling and ``_resolved_id``.
    """
    resolved = rows.join(campaign_name_map(campaigns), on="campaign_name", how="left")
    known_campaigns = campaign_dim.select(F.col("campaign_id").cast("bigint").alias("_resolved_id"), F.lit(True).alias("_c_ok"))
    known_users = user_dim.select("user_id", F.lit(True).alias("_u_ok"))
    checked = resolved.join(known_campaigns, on="_resolved_id", how="left").join(known_users, on="user_id", how="left")
    d = F.lower(F.col("device"))
    canonical = F.coalesce(*[F.when(d == v.lower(), F.lit(v)) for v in S.DEVICES])
    lim = F.lit(S.EVENT_MONEY_LIMIT)
    checks = [
        (F.col("_resolved_id").isNotNull(), "campaign_name does not resolve to a campaign"),
        (F.col("_c_ok").isNotNull(), "campaign is not in the campaign table"),
        (F.col("_u_ok").isNotNull(), "user_id is not in the user table"),
        (F.col("event_id").isNotNull() & (F.length("event_id") <= S.MAX_EVENT_ID), "event_id null or longer than 36"),
        (canonical.isNotNull(), "device outside Mobile, Desktop, Tablet"),
        (F.col("location").isNotNull() & (F.length("location") <= S.MAX_LOCATION), "location null or longer than 50"),
        (F.col("event_time").isNotNull(), "event_time is null"),
        (F.col("bid_amount").isNotNull() & (F.abs("bid_amount") < lim), "bid_amount null or out of range"),
        (F.col("ad_cost").isNotNull() & (F.abs("ad_cost") < lim), "ad_cost null or out of range"),
        (F.col("ad_revenue").isNull() | (F.abs("ad_revenue") < lim), "ad_revenue out of range"),
    ]
    return (
        checked.withColumn("reason", _first_failure(checks))
        .withColumn("campaign_id", F.col("_resolved_id").cast("int"))
        .withColumn("device", F.coalesce(canonical, F.col("device")))
    )


FACT_COLUMNS = (
    "event_id", "campaign_id", "user_id", "device", "location", "event_time", "bid_amount", "ad_cost", "ad_revenue",
)


def fact_select(df: DataFrame, *more: Column | str) -> DataFrame:
    """The columns of the stored impression table, and ``more`` after them."""
    return df.select(
        "event_id", F.col("campaign_id").cast("int"), F.col("user_id").cast("bigint"), "device", "location",
        round_to_second(F.col("event_time")).alias("event_time"),
        F.col("bid_amount").cast(S.EVENT_MONEY), F.col("ad_cost").cast(S.EVENT_MONEY),
        F.col("ad_revenue").cast(S.EVENT_MONEY), *more,
    )


def check_impressions(
    rows: DataFrame, campaigns: DataFrame, campaign_dim: DataFrame, user_dim: DataFrame, order: str = "received_at"
) -> DataFrame:
    """Each row as it would be stored, with its click, its place in ``order`` and the reason if it is rejected.

    Written once, this serves the stored impressions, their clicks and the
    rejected rows, so that a load validates its log only once.  With the
    delivered ``campaign_name`` beside them, rejected rows can be checked again.
    """
    checked = validate_impressions(rows, campaigns, campaign_dim, user_dim)
    return checked.select(*FACT_COLUMNS, "campaign_name", "was_clicked", "click_time", order, "reason")


def accepted_impressions(checked: DataFrame, order: str = "received_at") -> DataFrame:
    """The first accepted row per event_id of a written check."""
    return fact_select(first_per_key(checked.where("reason is null"), ["event_id"], [order]))


def accepted_clicks(checked: DataFrame, facts: DataFrame) -> DataFrame:
    """The flagged clicks of a written check whose impressions are stored, whatever row of theirs carries the flag."""
    flagged = checked.where("was_clicked and click_time is not null and campaign_id is not null")
    return flagged.select("event_id", round_to_second(F.col("click_time")).alias("click_timestamp")).join(
        facts.select("event_id"), "event_id", "left_semi"
    )


def rejected_impressions(checked: DataFrame) -> DataFrame:
    return checked.where("reason is not null").select(
        F.lit("ad_events").alias("source_table"), F.lit(None).cast("bigint").alias("source_line"), "event_id", "received_at", "reason",
    )


def impression_facts(ad_events: DataFrame, campaigns: DataFrame, campaign_dim: DataFrame, user_dim: DataFrame) -> DataFrame:
    """First accepted row (earliest arrival) per event_id."""
    ok = validate_impressions(ad_events, campaigns, campaign_dim, user_dim).where(F.col("reason").isNull())
    return fact_select(first_per_key(ok, ["event_id"], ["received_at"]))


def flagged_clicks(ad_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(event_id, click_timestamp) of every flagged, timed row with a known campaign, its impression stored or not."""
    flagged = ad_events.where(F.col("was_clicked") & F.col("click_time").isNotNull()).select(
        "event_id", "campaign_name", "click_time"
    )
    resolved = flagged.join(campaign_name_map(campaigns), on="campaign_name", how="inner").where(
        F.col("_resolved_id").isNotNull()
    )
    return resolved.select("event_id", round_to_second(F.col("click_time")).alias("click_timestamp"))


def click_facts(ad_events: DataFrame, campaigns: DataFrame, facts: DataFrame) -> DataFrame:
    """The flagged clicks of stored impressions."""
    return flagged_clicks(ad_events, campaigns).join(facts.select("event_id"), on="event_id", how="left_semi")


def number_clicks(clicks: DataFrame, start: int = 1) -> DataFrame:
    """Add a surrogate click_id start, start + 1, ... (ordered by event and time)."""
    keyed = clicks.withColumn("_tie", F.monotonically_increasing_id())
    return dense_number(keyed, ["event_id", "click_timestamp", "_tie"], "click_id", start).drop("_tie").select(
        "click_id", "event_id", "click_timestamp"
    )


# ------------------------------------------------------------------- the model

@dataclass
class Warehouse:
    """The six related tables, as DataFrames.

    ``flagged_clicks`` may also hold clicks of impressions that are not stored.
    Reports that join clicks to ``ad_events`` read it, so that the log is not
    validated a second time only to limit the clicks.  ``totals`` may hold the
    sums that the campaign reports share, once they have been counted.
    """

    advertisers: DataFrame
    campaigns: DataFrame
    users: DataFrame
    user_interests: DataFrame
    ad_events: DataFrame
    clicks: DataFrame
    flagged_clicks: DataFrame
    totals: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_warehouse(ad_events: DataFrame, campaigns: DataFrame, users: DataFrame) -> Warehouse:
    """Lazily define all six tables from the three raw inputs."""
    adv = advertiser_dimension(campaigns)
    camp = campaign_dimension(campaigns, adv)
    usr = user_dimension(users)
    facts = impression_facts(ad_events, campaigns, camp, usr)
    return Warehouse(
        advertisers=adv, campaigns=camp, users=usr, user_interests=user_interests(users, usr),
        ad_events=facts, clicks=click_facts(ad_events, campaigns, facts),
        flagged_clicks=flagged_clicks(ad_events, campaigns),
    )


def rejected_rows(campaigns: DataFrame, advertisers: DataFrame, users: DataFrame, checked: DataFrame) -> DataFrame:
    """Every raw line that fails a rule of the campaign or user table, or that a written check of the log rejects."""
    return campaign_rejects(campaigns, advertisers).unionByName(user_rejects(users)).unionByName(rejected_impressions(checked))


# Reference SQL (DuckDB dialect) over the raw inputs ad_events, campaigns and
# users: the six validated tables as common table expressions named
# stored_<table>; ``accepted_arrivals`` holds every valid raw impression row, and
# ``first_arrivals`` the winning one of each stored impression, with its click flag.
# Report SQL is stated over these names, so a report's reference is this prefix followed by ``SELECT * FROM (<report SQL>)``.
# Name grouping uses lower-cased, accent-stripped text, which agrees with the
# root collation at primary strength on the names and places of the inputs.
STORED_TABLES_SQL = """
WITH stored_advertisers AS (
  SELECT (row_number() OVER (ORDER BY first_line))::INT AS advertiser_id, advertiser_name
  FROM (
    SELECT min(line_no) AS first_line, arg_min(advertiser_name, line_no) AS advertiser_name
    FROM campaigns
    WHERE advertiser_name IS NOT NULL AND length(advertiser_name) <= 100
    GROUP BY lower(strip_accents(advertiser_name))
  )
),
stored_campaigns AS (
  SELECT campaign_id::INT AS campaign_id, advertiser_id, campaign_name, start_date, end_date,
         targeting_criteria, ad_slot_size, budget::DECIMAL(12,2) AS budget,
         remaining_budget::DECIMAL(12,2) AS remaining_budget
  FROM (
    SELECT c.*, a.advertiser_id, row_number() OVER (PARTITION BY c.campaign_id ORDER BY c.line_no) AS rn
    FROM campaigns c
    JOIN stored_advertisers a
      ON lower(strip_accents(a.advertiser_name)) = lower(strip_accents(c.advertiser_name))
    WHERE c.campaign_id BETWEEN -2147483648 AND 2147483647
      AND c.campaign_name IS NOT NULL AND length(c.campaign_name) <= 200
      AND c.start_date IS NOT NULL AND c.end_date IS NOT NULL AND c.targeting_criteria IS NOT NULL
      AND c.ad_slot_size IS NOT NULL AND length(c.ad_slot_size) <= 20
      AND abs(c.budget) < 10000000000 AND abs(c.remaining_budget) < 10000000000
  )
  WHERE rn = 1
),
stored_users AS (
  SELECT user_id, age,
         CASE lower(gender) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE 'Non-Binary' END AS gender,
         location, signup_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS rn
    FROM users
    WHERE user_id IS NOT NULL AND age IS NOT NULL AND signup_date IS NOT NULL
      AND lower(gender) IN ('male', 'female', 'non-binary')
      AND location IS NOT NULL AND length(location) <= 50
  )
  WHERE rn = 1
),
stored_user_interests AS (
  SELECT user_id, arg_min(interest, struct_pack(l := line_no, p := pos)) AS interest
  FROM (
    SELECT user_id, line_no, pos,
           regexp_replace(parts[pos], '^[\\s\\pZ\\x0B\\x85]+|[\\s\\pZ\\x0B\\x85]+$', '', 'g') AS interest
    FROM (
      SELECT user_id, line_no, parts, unnest(range(1, len(parts) + 1)) AS pos
      FROM (SELECT user_id, line_no, string_split(interests, ',') AS parts FROM users
            WHERE user_id IN (SELECT user_id FROM stored_users))
    )
  )
  WHERE interest <> '' AND interest <> 'nan' AND length(interest) <= 50
  GROUP BY user_id, lower(strip_accents(interest))
),
resolved_names AS (
  SELECT campaign_name, arg_max_null(campaign_id, line_no) AS resolved_id
  FROM campaigns WHERE campaign_name IS NOT NULL GROUP BY campaign_name
),
accepted_arrivals AS (
  SELECT e.event_id, m.resolved_id::INT AS campaign_id, e.user_id,
         CASE lower(e.device) WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop' ELSE 'Tablet' END AS device,
         e.location,
         date_trunc('second', e.event_time)
           + CASE WHEN microsecond(e.event_time) % 1000000 >= 500000 THEN INTERVAL 1 SECOND
                  ELSE INTERVAL 0 SECOND END AS event_time,
         e.bid_amount::DECIMAL(8,2) AS bid_amount, e.ad_cost::DECIMAL(8,2) AS ad_cost,
         e.ad_revenue::DECIMAL(8,2) AS ad_revenue,
         coalesce(e.was_clicked, false) AND e.click_time IS NOT NULL AS clicked, e.received_at,
         row_number() OVER (PARTITION BY e.event_id ORDER BY e.received_at) AS rn
  FROM ad_events e JOIN resolved_names m ON m.campaign_name = e.campaign_name
  WHERE m.resolved_id IN (SELECT campaign_id FROM stored_campaigns)
    AND e.user_id IN (SELECT user_id FROM stored_users)
    AND length(e.event_id) <= 36
    AND lower(e.device) IN ('mobile', 'desktop', 'tablet')
    AND e.location IS NOT NULL AND length(e.location) <= 50
    AND e.event_time IS NOT NULL
    AND abs(e.bid_amount) < 1000000 AND abs(e.ad_cost) < 1000000
    AND (e.ad_revenue IS NULL OR abs(e.ad_revenue) < 1000000)
),
first_arrivals AS (
  SELECT * FROM accepted_arrivals WHERE rn = 1
),
stored_ad_events AS (
  SELECT event_id, campaign_id, user_id, device, location, event_time, bid_amount, ad_cost, ad_revenue
  FROM first_arrivals
),
stored_clicks AS (
  SELECT e.event_id,
         date_trunc('second', e.click_time)
           + CASE WHEN microsecond(e.click_time) % 1000000 >= 500000 THEN INTERVAL 1 SECOND
                  ELSE INTERVAL 0 SECOND END AS click_timestamp
  FROM ad_events e JOIN resolved_names m ON m.campaign_name = e.campaign_name
  WHERE e.was_clicked AND e.click_time IS NOT NULL AND m.resolved_id IS NOT NULL
    AND e.event_id IN (SELECT event_id FROM stored_ad_events)
)
"""

# Every raw line that fails a rule, with the first failed rule as its reason,
# stated over the raw inputs and the stored_* tables above.
REJECTED_ROWS_SQL = """
SELECT 'campaigns' AS source_table, line_no AS source_line, NULL::VARCHAR AS event_id,
       NULL::TIMESTAMP AS received_at, reason
FROM (
  SELECT c.line_no, CASE
    WHEN c.campaign_id IS NULL THEN 'campaign_id is null'
    WHEN c.advertiser_name IS NULL THEN 'advertiser_name is null'
    WHEN c.campaign_name IS NULL THEN 'campaign_name is null'
    WHEN c.start_date IS NULL THEN 'start_date is null'
    WHEN c.end_date IS NULL THEN 'end_date is null'
    WHEN c.targeting_criteria IS NULL THEN 'targeting_criteria is null'
    WHEN c.ad_slot_size IS NULL THEN 'ad_slot_size is null'
    WHEN c.budget IS NULL THEN 'budget is null'
    WHEN c.remaining_budget IS NULL THEN 'remaining_budget is null'
    WHEN c.campaign_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'campaign_id outside 32-bit range'
    WHEN a.advertiser_id IS NULL THEN 'advertiser_name does not resolve to an advertiser'
    WHEN length(c.campaign_name) > 200 THEN 'campaign_name longer than 200'
    WHEN length(c.ad_slot_size) > 20 THEN 'ad_slot_size longer than 20'
    WHEN abs(c.budget) >= 10000000000 THEN 'budget out of range'
    WHEN abs(c.remaining_budget) >= 10000000000 THEN 'remaining_budget out of range'
  END AS reason
  FROM campaigns c
  LEFT JOIN stored_advertisers a
    ON lower(strip_accents(a.advertiser_name)) = lower(strip_accents(c.advertiser_name))
)
WHERE reason IS NOT NULL
UNION ALL
SELECT 'users', line_no, NULL, NULL, reason
FROM (
  SELECT line_no, CASE
    WHEN user_id IS NULL THEN 'user_id is null'
    WHEN age IS NULL THEN 'age is null'
    WHEN gender IS NULL THEN 'gender is null'
    WHEN location IS NULL THEN 'location is null'
    WHEN signup_date IS NULL THEN 'signup_date is null'
    WHEN lower(gender) NOT IN ('male', 'female', 'non-binary') THEN 'gender outside Male, Female, Non-Binary'
    WHEN length(location) > 50 THEN 'location longer than 50'
  END AS reason
  FROM users
)
WHERE reason IS NOT NULL
UNION ALL
SELECT 'ad_events', NULL, event_id, received_at, reason
FROM (
  SELECT e.event_id, e.received_at, CASE
    WHEN m.resolved_id IS NULL THEN 'campaign_name does not resolve to a campaign'
    WHEN m.resolved_id NOT IN (SELECT campaign_id FROM stored_campaigns) THEN 'campaign is not in the campaign table'
    WHEN e.user_id IS NULL OR e.user_id NOT IN (SELECT user_id FROM stored_users) THEN 'user_id is not in the user table'
    WHEN e.event_id IS NULL OR length(e.event_id) > 36 THEN 'event_id null or longer than 36'
    WHEN e.device IS NULL OR lower(e.device) NOT IN ('mobile', 'desktop', 'tablet')
      THEN 'device outside Mobile, Desktop, Tablet'
    WHEN e.location IS NULL OR length(e.location) > 50 THEN 'location null or longer than 50'
    WHEN e.event_time IS NULL THEN 'event_time is null'
    WHEN e.bid_amount IS NULL OR abs(e.bid_amount) >= 1000000 THEN 'bid_amount null or out of range'
    WHEN e.ad_cost IS NULL OR abs(e.ad_cost) >= 1000000 THEN 'ad_cost null or out of range'
    WHEN abs(e.ad_revenue) >= 1000000 THEN 'ad_revenue out of range'
  END AS reason
  FROM ad_events e LEFT JOIN resolved_names m ON m.campaign_name = e.campaign_name
)
WHERE reason IS NOT NULL
"""

ADVERTISER_NAME_VARIANTS_SQL = """
WITH spellings AS (
  SELECT advertiser_name, lower(strip_accents(advertiser_name)) AS k, count(*) AS lines
  FROM campaigns WHERE advertiser_name IS NOT NULL AND length(advertiser_name) <= 100
  GROUP BY advertiser_name
)
SELECT s.advertiser_name, a.advertiser_id, s.lines, s.advertiser_name = a.advertiser_name AS is_canonical
FROM spellings s JOIN stored_advertisers a ON lower(strip_accents(a.advertiser_name)) = s.k
WHERE s.k IN (SELECT k FROM spellings GROUP BY k HAVING count(*) >= 2)
"""
