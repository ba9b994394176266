"""Merging a later delivery into the stored tables, and the tables that load jobs write."""

import os

import pytest

from adpulse import catalog
from adpulse.plans import merge
from adpulse.sources.tables import RawInputs


@pytest.fixture(scope="module")
def raw(spark, tiny):
    return RawInputs.load(spark, tiny)


def test_click_report_validates_the_log_once(spark, tiny):
    plan = catalog.top_campaigns_by_ctr(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("device outside Mobile") == 1
