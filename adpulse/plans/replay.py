"""Second chance for rejected impressions once the campaigns that they name have been delivered.

A load keeps its rejected rows, whole, in its written check of the log.  A
replay checks them again, stores what passes now and leaves the rest for the
next one.  Each replay has a numbered folder inside that check, so a new load
clears them too.  What it has found out is published there before the tables
change.  A replay that stopped is therefore finished, not started anew, when
it is called again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.plans import warehouse
from adpulse.plans.load import CHECKED, stored_warehouse, table_path
from adpulse.runtime import checkpoint_dir, path_exists, publish_folder, write_marker

DONE = "_REPLAYED"


def _folder(target: str, number: int) -> str:
    return f"{table_path(target, CHECKED)}/_replays/{number:06d}"


def _finished(spark: SparkSession, target: str) -> int:
    """How many replays of this load are finished."""
    number = 0
    while path_exists(spark, f"{_folder(target, number)}/{DONE}"):
        number += 1
    return number


def _once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The rows published at ``path``; built and published first where they are missing."""
    if not path_exists(spark, path):
        written = f"{path}-{uuid.uuid4().hex[:12]}"
        build().write.parquet(written)
        publish_folder(spark, written, path)
    return spark.read.parquet(path)


def quarantined_impressions(spark: SparkSession, target: str) -> DataFrame:
    """The impression rows that are still rejected, each with its newest reason."""
    finished = _finished(spark, target)
    path = f"{_folder(target, finished - 1)}/checked" if finished else table_path(target, CHECKED)
    return spark.read.parquet(path).where("reason is not null")


def deliver_campaigns(spark: SparkSession, target: str, campaigns: DataFrame) -> None:
    """Append the advertisers and campaigns that ``campaigns`` adds; stored rows and ids stay as they are."""
    checkpoint_dir(spark)
    wh = stored_warehouse(spark, target)
    advertisers = warehouse.append_new_advertisers(wh.advertisers, campaigns).checkpoint()
    new = advertisers.join(wh.advertisers.select("advertiser_id"), "advertiser_id", "left_anti")
    new.write.mode("append").parquet(table_path(target, "advertisers"))
    rows = warehouse.campaign_dimension(campaigns, advertisers)
    new = rows.join(wh.campaigns.select("campaign_id"), "campaign_id", "left_anti")
    new.select(*wh.campaigns.columns).write.mode("append").parquet(table_path(target, "campaigns"))


def replay_rejected(spark: SparkSession, target: str, campaigns: DataFrame) -> DataFrame:
    """Check the quarantined impressions of the load under ``target`` again and store those that pass now.

    ``campaigns`` holds all lines delivered so far; new ones among them are
    stored first.  Rows of a stored event_id are skipped; of the others, the
    earliest arrival per event_id is appended, with its clicks.  Returns the
    stored impressions; ``replayed`` marks those that came from a replay.
    """
    number = _finished(spark, target)
    folder = _folder(target, number)
    deliver_campaigns(spark, target, campaigns)
    wh = stored_warehouse(spark, target)

    checked = _once(spark, f"{folder}/checked", lambda: warehouse.check_impressions(
        quarantined_impressions(spark, target), campaigns, wh.campaigns, wh.users
    ))
    added = _once(spark, f"{folder}/added", lambda: warehouse.accepted_impressions(checked).join(
        wh.ad_events.select("event_id"), "event_id", "left_anti"
    ))
    # Clicks go first and only to impressions without any, so that a stop between the two appends does no harm.
    new = added.join(wh.ad_events.select("event_id"), "event_id", "left_anti").checkpoint()
    clicks = warehouse.accepted_clicks(checked, new).join(wh.clicks.select("event_id"), "event_id", "left_anti")
    last = wh.clicks.agg(F.max("click_id")).first()[0] or 0
    warehouse.number_clicks(clicks, last + 1).write.mode("append").parquet(table_path(target, "clicks"))
    new.select(*wh.ad_events.columns).write.mode("append").parquet(table_path(target, "ad_events"))
    write_marker(spark, f"{folder}/{DONE}", "complete")
    return replayed_impressions(spark, target)


def replayed_impressions(spark: SparkSession, target: str) -> DataFrame:
    """The stored impressions; ``replayed`` is true for those that a replay added."""
    stored = spark.read.parquet(table_path(target, "ad_events"))
    finished = _finished(spark, target)
    if not finished:
        return stored.withColumn("replayed", F.lit(False))
    ids = spark.read.parquet(*[f"{_folder(target, n)}/added" for n in range(finished)])
    return stored.join(ids.select("event_id", F.lit(True).alias("replayed")), "event_id", "left").withColumn(
        "replayed", F.coalesce("replayed", F.lit(False))
    )
