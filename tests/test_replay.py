"""Rejected impressions tried again after a later campaign delivery, and the versions that deliveries give a campaign."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.plans import history, warehouse
from adpulse.sources.tables import RawInputs


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, tiny):
    return RawInputs.load(spark, tiny, with_feed=False)


@pytest.fixture(scope="module")
def early(raw):
    """The inputs as they were when only the campaigns that start before March had been delivered."""
    return RawInputs(raw.ad_events, raw.campaigns.where(F.col("start_date") < dt.date(2024, 3, 1)), raw.users)


@pytest.fixture(scope="module")
def wanted(spark, raw, early):
    """The early load's impressions, and those of a load with all campaigns that the early one lacks."""
    first, whole = (warehouse.build_warehouse(x.ad_events, x.campaigns, x.users).ad_events for x in (early, raw))
    late = whole.join(first, "event_id", "left_anti")
    return _rows(first.withColumn("replayed", F.lit(False)).union(late.select(*first.columns, F.lit(True))))


def test_campaign_versions_across_spans(spark):
    # Made-up lines of one campaign: its budget changes, stays, changes back and changes again.
    budgets = [5, 5, 7, 7, 5, 5, 5, 9]
    day = dt.date(2024, 1, 1)
    lines = [(n, 1, "Ácme" if n % 2 else "acme", "c", day, day, "t", "s", b, b) for n, b in enumerate(budgets, 1)]
    columns = "line_no long, campaign_id long, advertiser_name string, campaign_name string, start_date date, end_date date, " \
        "targeting_criteria string, ad_slot_size string, budget decimal(20,2), remaining_budget decimal(20,2)"
    campaigns = spark.createDataFrame([(*x[:8], *map(Decimal, x[8:])) for x in lines], columns)
    advertisers = warehouse.advertiser_dimension(campaigns)
    for span in (1, 2, 3, 1 << 20):
        rows = history.campaign_history(campaigns, advertisers, span)
        got = sorted((r.version, int(r.budget), r.from_line, r.to_line) for r in rows.collect())
        assert got == [(1, 5, 1, 3), (2, 7, 3, 5), (3, 5, 5, 8), (4, 9, 8, None)]
