"""The validated tables and campaign reports against reference SQL run in DuckDB on the raw inputs."""

import os

import duckdb
import pytest

from adpulse import catalog
from adpulse.plans import analytics, history, quality, reports, restatement, warehouse
from adpulse.plans.warehouse import STORED_TABLES_SQL, build_warehouse
from adpulse.sources.tables import RawInputs

from test_reports import _compare


@pytest.fixture(scope="module")
def both(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    raw = RawInputs.load(spark, root, with_feed=False)
    wh = build_warehouse(raw.ad_events, raw.campaigns, raw.users)
    con = duckdb.connect()
    for name in ("ad_events", "campaigns", "users"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return wh, con


def _over_stored(sql):
    return f"{STORED_TABLES_SQL} SELECT * FROM ({sql})"


@pytest.mark.parametrize("table,key", [
    ("advertisers", ["advertiser_id"]),
    ("campaigns", ["campaign_id"]),
    ("users", ["user_id"]),
    ("user_interests", ["user_id", "interest"]),
    ("ad_events", ["event_id"]),
])
def test_table(both, table, key):
    wh, con = both
    _compare(wh.table(table), con, _over_stored(f"SELECT * FROM stored_{table}"), key)


def test_clicks_as_a_multiset(both):
    wh, con = both
    got = sorted(tuple(r) for r in wh.clicks.select("event_id", "click_timestamp").collect())
    want = sorted(con.execute(_over_stored("SELECT event_id, click_timestamp FROM stored_clicks")).fetchall())
    assert got == want


@pytest.mark.parametrize("fn,sql,key", [
    (reports.top_campaigns_by_ctr, reports.TOP_CAMPAIGNS_BY_CTR_SQL, ["campaign_id"]),
    (reports.top_advertisers_by_spend, reports.TOP_ADVERTISERS_BY_SPEND_SQL, ["advertiser_id"]),
    (reports.top_locations_by_revenue, reports.TOP_LOCATIONS_BY_REVENUE_SQL, ["location"]),
    (reports.top_users_by_clicks, reports.TOP_USERS_BY_CLICKS_SQL, ["user_id"]),
    (reports.campaigns_near_budget_limit, reports.CAMPAIGNS_NEAR_BUDGET_LIMIT_SQL, ["campaign_id"]),
    (reports.ctr_in_date_range, reports.CTR_IN_DATE_RANGE_SQL, ["campaign_id"]),
    (analytics.campaign_daily_performance, analytics.CAMPAIGN_DAILY_PERFORMANCE_SQL, ["campaign_id", "event_date"]),
    (analytics.advertiser_roas, analytics.ADVERTISER_ROAS_SQL, ["advertiser_id"]),
    (analytics.budget_overspend, analytics.BUDGET_OVERSPEND_SQL, ["campaign_id"]),
    (analytics.device_switching_users, analytics.DEVICE_SWITCHING_USERS_SQL, ["user_id"]),
    (analytics.events_outside_flight, analytics.EVENTS_OUTSIDE_FLIGHT_SQL, ["event_id"]),
    (analytics.location_mismatch, analytics.LOCATION_MISMATCH_SQL, ["campaign_id"]),
    (analytics.frequency_over_cap, analytics.FREQUENCY_OVER_CAP_SQL, ["user_id", "campaign_id", "event_date"]),
    (analytics.demographic_ctr, analytics.DEMOGRAPHIC_CTR_SQL, ["age_band", "gender"]),
    (analytics.click_latency, analytics.CLICK_LATENCY_SQL, ["campaign_id"]),
    (analytics.signup_cohort_activity, analytics.SIGNUP_COHORT_ACTIVITY_SQL, ["cohort_month"]),
    (analytics.interest_ctr, analytics.INTEREST_CTR_SQL, ["interest"]),
    (analytics.top_campaigns_per_advertiser, analytics.TOP_CAMPAIGNS_PER_ADVERTISER_SQL, ["advertiser_id", "campaign_id"]),
    (analytics.advertiser_campaign_rollup, analytics.ADVERTISER_CAMPAIGN_ROLLUP_SQL, ["level", "advertiser_id", "campaign_id"]),
    (analytics.targeting_match_ctr, analytics.TARGETING_MATCH_CTR_SQL, ["matched"]),
    (analytics.rolling_7day_ctr, analytics.ROLLING_7DAY_CTR_SQL, ["campaign_id", "event_date"]),
    (analytics.campaign_pacing, analytics.CAMPAIGN_PACING_SQL, ["campaign_id"]),
    (analytics.high_frequency_traffic, analytics.HIGH_FREQUENCY_TRAFFIC_SQL, ["user_id"]),
    (analytics.budget_exhaustion_time, analytics.BUDGET_EXHAUSTION_TIME_SQL, ["campaign_id"]),
    (analytics.campaign_frequency_distribution, analytics.CAMPAIGN_FREQUENCY_DISTRIBUTION_SQL, ["campaign_id", "frequency"]),
    (analytics.ctr_by_exposure, analytics.CTR_BY_EXPOSURE_SQL, ["campaign_id", "exposure"]),
    (analytics.campaign_reach_growth, analytics.CAMPAIGN_REACH_GROWTH_SQL, ["campaign_id", "event_date"]),
])
def test_report(both, fn, sql, key):
    wh, con = both
    _compare(fn(wh), con, _over_stored(sql), key)


@pytest.fixture(scope="module")
def raw_con(data_root):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for name in ("ad_events", "campaigns", "users", "event_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


@pytest.mark.parametrize("job,sql,key", [
    ("rejected_rows", _over_stored(warehouse.REJECTED_ROWS_SQL), None),
    ("campaign_history", _over_stored(history.CAMPAIGN_HISTORY_SQL), ["campaign_id", "version"]),
    ("advertiser_name_variants", _over_stored(warehouse.ADVERTISER_NAME_VARIANTS_SQL), ["advertiser_name"]),
    ("erase_users_cascade", _over_stored(analytics.ERASE_USERS_CASCADE_SQL), ["user_id", "interest"]),
    ("interest_audience", _over_stored(analytics.INTEREST_AUDIENCE_SQL), ["advertiser_id", "interest"]),
    ("corrected_costs", _over_stored(restatement.CORRECTED_COSTS_SQL), ["campaign_id"]),
    ("table_profile", quality.TABLE_PROFILE_SQL, ["table_name"]),
    ("data_quality_summary", quality.DATA_QUALITY_SUMMARY_SQL, ["table_name", "column_name"]),
    ("unresolved_campaign_names", quality.UNRESOLVED_CAMPAIGN_NAMES_SQL, ["campaign_name"]),
    ("duplicate_event_report", quality.DUPLICATE_EVENT_REPORT_SQL, ["event_id"]),
    ("late_arrival_report", quality.LATE_ARRIVAL_REPORT_SQL, ["event_date"]),
    ("repair_targeting_criteria", quality.REPAIR_TARGETING_CRITERIA_SQL, None),
    ("arrival_preview", quality.ARRIVAL_PREVIEW_SQL, None),
    ("late_event_audit", quality.LATE_EVENT_AUDIT_SQL, ["event_date"]),
])
def test_raw_input_job(spark, raw_con, job, sql, key):
    root, con = raw_con
    df = getattr(catalog, job)(spark, root)
    if key is None:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        assert df.columns == names
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(cur.fetchall(), key=repr)
    else:
        _compare(df, con, sql, key)
