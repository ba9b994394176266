"""Named jobs over a folder of raw inputs.

Each function takes a SparkSession and the folder holding the raw tables
(``ad_events``, ``campaigns``, ``users``, ``event_feed`` as Parquet) and
returns the job's result as a lazy DataFrame.  They are thin: they load the
inputs, build the tables a job reads, and call the plan that does the work.
Jobs that must also write (exports, loads, bundles) write under a fresh
folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.plans import analytics, approx, engagement, history, load, merge, quality, reports, restatement, upkeep, warehouse
from adpulse.runtime import checkpoint_dir, scratch_path
from adpulse.sinks import write_csv, write_json
from adpulse.sources.feed import parse_feed
from adpulse.sources.tables import RawInputs, load_table


def _raw(spark: SparkSession, root: str) -> RawInputs:
    return RawInputs.load(spark, root, with_feed=False)


def _wh(spark: SparkSession, root: str) -> warehouse.Warehouse:
    raw = _raw(spark, root)
    return warehouse.build_warehouse(raw.ad_events, raw.campaigns, raw.users)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return engagement.engagement_impressions(raw.ad_events, raw.users, raw.campaigns)


def _written(spark: SparkSession, name: str, rows: DataFrame, **beside: DataFrame) -> DataFrame:
    """Write a table to a new folder below the checkpoint folder and return the stored rows.

    Results that belong to it, such as its rejected lines, are written beside it.
    """
    path = scratch_path(spark, name)
    for part, content in {name: rows, **beside}.items():
        content.write.parquet(f"{path}/{part}")
    return spark.read.parquet(f"{path}/{name}")


def _loaded(spark: SparkSession, raw: RawInputs, name: str) -> str:
    """Load the six tables into a new folder and return its path."""
    target = scratch_path(spark, name)
    load.full_import(spark, raw, target)
    return target


# ----------------------------------------------------------- relational load

def advertiser_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "advertisers", warehouse.advertiser_dimension(load_table(spark, root, "campaigns")))


def campaign_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The campaign table, written with its rejected lines and the advertiser names that match nothing."""
    campaigns = load_table(spark, root, "campaigns")
    advertisers = warehouse.advertiser_dimension(campaigns)
    return _written(
        spark, "campaigns", warehouse.campaign_dimension(campaigns, advertisers),
        rejected=warehouse.campaign_rejects(campaigns, advertisers),
        unresolved_names=warehouse.unresolved_advertiser_names(campaigns, advertisers),
    )


def campaign_history(spark: SparkSession, root: str) -> DataFrame:
    campaigns = load_table(spark, root, "campaigns")
    return _written(spark, "campaign_history", history.campaign_history(campaigns, warehouse.advertiser_dimension(campaigns)))


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    users = load_table(spark, root, "users")
    return _written(spark, "users", warehouse.user_dimension(users), rejected=warehouse.user_rejects(users))


def user_interests(spark: SparkSession, root: str) -> DataFrame:
    users = load_table(spark, root, "users")
    return _written(spark, "user_interests", warehouse.user_interests(users, warehouse.user_dimension(users)))


def _checked(spark: SparkSession, raw: RawInputs) -> DataFrame:
    """Validate the log once and store the result, which serves accepted and rejected rows."""
    advertisers = warehouse.advertiser_dimension(raw.campaigns)
    campaign_dim, user_dim = warehouse.campaign_dimension(raw.campaigns, advertisers), warehouse.user_dimension(raw.users)
    return _written(spark, "checked", warehouse.check_impressions(raw.ad_events, raw.campaigns, campaign_dim, user_dim))


def impression_facts(spark: SparkSession, root: str) -> DataFrame:
    checked = _checked(spark, _raw(spark, root))
    return _written(spark, "ad_events", warehouse.accepted_impressions(checked), rejected=warehouse.rejected_impressions(checked))


def click_facts(spark: SparkSession, root: str) -> DataFrame:
    """The click table, written with a click_id; returned without it."""
    return _written(spark, "clicks", warehouse.number_clicks(_wh(spark, root).clicks)).drop("click_id")


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    advertisers = warehouse.advertiser_dimension(raw.campaigns)
    return _written(spark, "rejected", warehouse.rejected_rows(raw.campaigns, advertisers, raw.users, _checked(spark, raw)))


def advertiser_name_variants(spark: SparkSession, root: str) -> DataFrame:
    campaigns = load_table(spark, root, "campaigns")
    return warehouse.advertiser_name_variants(campaigns, warehouse.advertiser_dimension(campaigns))


def erase_users_cascade(spark: SparkSession, root: str) -> DataFrame:
    """The interests left after the erasure, written together with the users left."""
    users, interests = analytics.erase_users_cascade(_wh(spark, root))
    return _written(spark, "user_interests", interests, users=users)


def full_import(spark: SparkSession, root: str) -> DataFrame:
    return load.full_import(spark, _raw(spark, root), scratch_path(spark, "full-import"))


# ------------------------------------------------------------------- reports

def top_campaigns_by_ctr(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_campaigns_by_ctr(_wh(spark, root))


def top_advertisers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_advertisers_by_spend(_wh(spark, root))


def campaign_cpc_cpm(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_cpc_cpm(_wh(spark, root))


def top_locations_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_locations_by_revenue(_wh(spark, root))


def top_users_by_clicks(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_users_by_clicks(_wh(spark, root))


def campaigns_near_budget_limit(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaigns_near_budget_limit(_wh(spark, root))


def device_ctr(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_ctr(_wh(spark, root))


def ctr_in_date_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.ctr_in_date_range(_wh(spark, root))


def report_bundle(spark: SparkSession, root: str) -> DataFrame:
    """All reports over one load of the tables."""
    wh = load.stored_warehouse(spark, _loaded(spark, _raw(spark, root), "report-tables"))
    return reports.report_bundle(wh, scratch_path(spark, "report-bundle"))


def interest_audience(spark: SparkSession, root: str) -> DataFrame:
    """Which interest groups each advertiser reaches, asked in SQL over the stored tables."""
    load.open_sql(spark, _loaded(spark, _raw(spark, root), "sql-tables"))
    return spark.sql(analytics.INTEREST_AUDIENCE_QUERY)


# ----------------------------------------------------------------- analytics

def campaign_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_daily_performance(_wh(spark, root))


def rolling_7day_ctr(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_7day_ctr(_wh(spark, root))


def signup_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.signup_cohort_activity(_wh(spark, root))


def device_switching_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.device_switching_users(_wh(spark, root))


def high_frequency_traffic(spark: SparkSession, root: str) -> DataFrame:
    return analytics.high_frequency_traffic(_wh(spark, root))


def budget_overspend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.budget_overspend(_wh(spark, root))


def budget_exhaustion_time(spark: SparkSession, root: str) -> DataFrame:
    return analytics.budget_exhaustion_time(_wh(spark, root))


def advertiser_roas(spark: SparkSession, root: str) -> DataFrame:
    return analytics.advertiser_roas(_wh(spark, root))


def campaign_pacing(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_pacing(_wh(spark, root))


def interest_ctr(spark: SparkSession, root: str) -> DataFrame:
    return analytics.interest_ctr(_wh(spark, root))


def demographic_ctr(spark: SparkSession, root: str) -> DataFrame:
    return analytics.demographic_ctr(_wh(spark, root))


def click_latency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.click_latency(_wh(spark, root))


def frequency_over_cap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.frequency_over_cap(_wh(spark, root))


def location_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return analytics.location_mismatch(_wh(spark, root))


def events_outside_flight(spark: SparkSession, root: str) -> DataFrame:
    return analytics.events_outside_flight(_wh(spark, root))


def top_campaigns_per_advertiser(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_campaigns_per_advertiser(_wh(spark, root))


def advertiser_campaign_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.advertiser_campaign_rollup(_wh(spark, root))


def campaign_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_audience_overlap(_wh(spark, root))


def campaign_frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_frequency_distribution(_wh(spark, root))


def campaign_reach_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_reach_growth(_wh(spark, root))


def ctr_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ctr_by_exposure(_wh(spark, root))


def targeting_match_ctr(spark: SparkSession, root: str) -> DataFrame:
    return analytics.targeting_match_ctr(_wh(spark, root))


def corrected_costs(spark: SparkSession, root: str) -> DataFrame:
    """Campaign spend as stored and with the costs of corrected deliveries."""
    raw = _raw(spark, root)
    return restatement.corrected_costs(raw.ad_events, raw.campaigns, _wh(spark, root))


def user_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return engagement.user_engagement_summary(wh.ad_events, wh.flagged_clicks)


# ---------------------------------------------------------------- sketches

def approx_distinct_users_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_users_per_campaign(_wh(spark, root).ad_events)


def approx_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_reach(_wh(spark, root).ad_events)


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_cost_quantiles(_wh(spark, root).ad_events)


def approx_top_locations(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_locations(_wh(spark, root).ad_events)


def sample_impressions(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_impressions(_wh(spark, root).ad_events)


# ---------------------------------------------------------- sessions and docs

def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    return engagement.sessionize_events(load_table(spark, root, "ad_events"))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return engagement.session_summary(load_table(spark, root, "ad_events"))


def _exported(spark: SparkSession, result: DataFrame, name: str, fmt: str) -> DataFrame:
    """Compute a result once into the checkpoint folder, export it, and return the stored rows.

    The export goes to a new folder below the checkpoint folder as JSON Lines
    or as CSV with a header (also when there are no rows).
    """
    checkpoint_dir(spark)
    stored = result.checkpoint(eager=True)
    path = scratch_path(spark, name)
    if fmt == "json":
        write_json(stored, path)
    else:
        write_csv(stored, path, keep_empty=True)
    return stored


def user_interactions(spark: SparkSession, root: str) -> DataFrame:
    return _exported(spark, engagement.user_interactions(_docs(spark, root)), "user_interactions", "json")


def last_five_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _exported(spark, engagement.last_five_sessions(_docs(spark, root)), "last_five_sessions", "json")


def last_five_sessions_by_time(spark: SparkSession, root: str) -> DataFrame:
    return engagement.last_five_sessions_by_time(_docs(spark, root))


def clicks_per_hour_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    result = engagement.clicks_per_hour_by_campaign(_docs(spark, root))
    return _exported(spark, result, "clicks_per_hour_by_campaign", "csv")


def ad_fatigued_users(spark: SparkSession, root: str) -> DataFrame:
    return _exported(spark, engagement.ad_fatigued_users(_docs(spark, root)), "ad_fatigued_users", "json")


def top_ad_categories(spark: SparkSession, root: str) -> DataFrame:
    return _exported(spark, engagement.top_ad_categories(_docs(spark, root)), "top_ad_categories", "csv")


def user_activity_report(spark: SparkSession, root: str, user_id: int = 100_000_000) -> DataFrame:
    """Answer a request about one user from stored engagement documents, and export what the user did.

    The interactions and last sessions go out as JSON, the top categories as CSV.
    """
    path = scratch_path(spark, "user_activity")
    engagement.store_documents(_docs(spark, root), f"{path}/documents")
    stored = spark.read.parquet(f"{path}/documents")
    own = stored.where(F.col("user_id") == user_id)
    write_json(engagement.user_interactions(own), f"{path}/interactions")
    write_json(engagement.last_five_sessions(own), f"{path}/last_sessions")
    write_csv(engagement.top_ad_categories(own), f"{path}/top_categories", keep_empty=True)
    return engagement.user_activity(stored, user_id)


# ------------------------------------------------------------ load health

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, root, name) for name in ("ad_events", "campaigns", "users", "event_feed")}


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_profile(_raw_tables(spark, root))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_summary(_raw_tables(spark, root))


def arrival_preview(spark: SparkSession, root: str) -> DataFrame:
    return quality.arrival_preview(load_table(spark, root, "ad_events"))


def unresolved_campaign_names(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return quality.unresolved_campaign_names(raw.ad_events, raw.campaigns)


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_report(load_table(spark, root, "ad_events"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(load_table(spark, root, "ad_events"))


def repair_targeting_criteria(spark: SparkSession, root: str) -> DataFrame:
    return quality.repair_targeting_criteria(load_table(spark, root, "ad_events"))


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_event_audit(load_table(spark, root, "ad_events"))


# ------------------------------------------------------------ delivered feed

def parse_event_feed(spark: SparkSession, root: str) -> DataFrame:
    rows, rejected = parse_feed(load_table(spark, root, "event_feed"))
    return _written(spark, "feed", rows, rejected=rejected)


def event_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "rejected_feed", parse_feed(load_table(spark, root, "event_feed"))[1])


def merge_event_feed(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs.load(spark, root)
    return merge.merge_event_feed(spark, _loaded(spark, raw, "merge"), *parse_feed(raw.event_feed), raw.campaigns)


def refresh_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily figures of a load, merge the later deliveries, and refresh the days that they change."""
    raw = RawInputs.load(spark, root)
    target = _loaded(spark, raw, "daily")
    upkeep.store_daily_performance(spark, target)
    delivered, malformed = parse_feed(raw.event_feed)
    merge.merge_event_feed(spark, target, delivered, malformed, raw.campaigns)
    return upkeep.refresh_daily_performance(spark, target, delivered)
