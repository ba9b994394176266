"""Reports over the validated tables compared with their reference SQL in DuckDB."""

import math
import os
import tempfile

import duckdb
import pytest

from adpulse.plans import analytics, reports
from adpulse.plans.warehouse import build_warehouse
from adpulse.sources.tables import RawInputs


@pytest.fixture(scope="module")
def stored(spark, data_root):
    raw = RawInputs.load(spark, os.path.join(data_root, "sf0.01"), with_feed=False)
    wh = build_warehouse(raw.ad_events, raw.campaigns, raw.users)
    folder = tempfile.mkdtemp(prefix="adpulse-wh-")
    for name in ("ad_events", "clicks", "campaigns"):
        getattr(wh, name).write.parquet(os.path.join(folder, name))
    con = duckdb.connect()
    for name in ("ad_events", "clicks", "campaigns"):
        con.execute(f"CREATE VIEW stored_{name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    stored_wh = build_warehouse(raw.ad_events, raw.campaigns, raw.users)
    for name in ("ad_events", "clicks", "campaigns"):
        setattr(stored_wh, name, spark.read.parquet(os.path.join(folder, name)))
    return stored_wh, con


def _rows(df_rows, key):
    return {tuple(r[k] for k in key): tuple(r) for r in df_rows}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _compare(spark_df, con, sql, key):
    got = [r.asDict() for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    g = {tuple(r[k] for k in key): r for r in got}
    w = {tuple(r[k] for k in key): r for r in want}
    assert g.keys() == w.keys()
    for k in g:
        for col in names:
            assert _same(g[k][col], w[k][col]) or (g[k][col] is None and w[k][col] is None), (k, col, g[k][col], w[k][col])


def test_campaign_ctr(stored):
    wh, con = stored
    _compare(reports._ctr_by_campaign(reports.paired_impressions(wh.ad_events, wh.clicks), wh.campaigns),
             con, reports.CAMPAIGN_CTR_SQL, ["campaign_id"])


def test_top_campaigns_by_ctr_takes_the_first_five(stored):
    wh, con = stored
    want = con.execute(f"SELECT campaign_id FROM ({reports.CAMPAIGN_CTR_SQL}) ORDER BY ctr DESC, campaign_id LIMIT 5").fetchall()
    assert [r.campaign_id for r in reports.top_campaigns_by_ctr(wh).collect()] == [w[0] for w in want]


def test_campaign_cpc_cpm(stored):
    wh, con = stored
    _compare(reports.campaign_cpc_cpm(wh), con, reports.CAMPAIGN_CPC_CPM_SQL, ["campaign_id"])


def test_device_ctr(stored):
    wh, con = stored
    _compare(reports.device_ctr(wh), con, reports.DEVICE_CTR_SQL, ["device"])


def test_campaign_audience_overlap_matches_direct_pairing(stored):
    wh, con = stored
    _compare(analytics.campaign_audience_overlap(wh), con, analytics.CAMPAIGN_AUDIENCE_OVERLAP_SQL,
             ["campaign_a", "campaign_b"])
