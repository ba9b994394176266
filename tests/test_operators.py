"""Operators checked against straightforward Python versions on small built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from adpulse.operators.dedupe import first_per_key
from adpulse.operators.numbering import dense_number
from adpulse.operators.topk import top_per_group

T0 = dt.datetime(2024, 3, 1, 23, 20, 0)


def _brute_sessions(rows, gap):
    out, by_key = {}, {}
    for key, ts, tie in rows:
        by_key.setdefault(key, []).append((ts, tie))
    for key, items in by_key.items():
        items.sort()
        no, start, prev = -1, None, None
        for ts, tie in items:
            if prev is None or (ts - prev).total_seconds() > gap:
                no, start = no + 1, ts
            out[(key, tie)] = (no, start)
            prev = ts
    return out


def test_dense_number_is_gapless_in_order(spark):
    keys = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(7)
    got = sorted((r.k, r.n) for r in dense_number(df, ["k"], "n", start=5).collect())
    assert got == [(k, i + 5) for i, k in enumerate(sorted(keys))]


def test_first_per_key_keeps_first_in_order(spark):
    rows = [("x", 3, "c"), ("x", 1, "a"), ("x", 1, "b"), ("y", 2, "z"), ("y", None, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], [F.col("o").asc_nulls_last(), "v"]).collect()}
    assert got == {"x": "a", "y": "z"}


def test_top_per_group_ties_and_short_groups(spark):
    rows = [("g", 5, 1), ("g", 5, 2), ("g", 4, 3), ("g", 9, 4), ("h", 1, 5)]
    df = spark.createDataFrame(rows, "k string, score int, id int")
    got = sorted((r.k, r.id) for r in top_per_group(df, ["k"], [F.desc("score"), "id"], 3).collect())
    assert got == [("g", 1), ("g", 2), ("g", 4), ("h", 5)]
