"""Upsert a later impression delivery into the stored impression table.

Parsed feed rows are resolved and validated by the same rules as the stored
log.  Rows whose event_id is already stored are skipped (an anti join on the
unique key, so stored rows never change); among the rest the first accepted
row per event_id, in file then line order, is inserted.  Because the result is
a function of the stored table and the delivery only, merging the same
delivery twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.operators.dedupe import first_per_key
from adpulse.plans import warehouse
from adpulse.plans.load import stored_warehouse, table_path
from adpulse.runtime import checkpoint_dir, path_exists


def new_feed_impressions(
    stored: DataFrame, parsed: DataFrame, campaigns: DataFrame, campaign_dim: DataFrame, user_dim: DataFrame
) -> DataFrame:
    """Accepted feed rows with an event_id not yet stored, first per event_id, in fact columns."""
    checked = warehouse.validate_impressions(parsed, campaigns, campaign_dim, user_dim)
    fresh = checked.where(F.col("reason").isNull()).join(stored.select("event_id"), on="event_id", how="left_anti")
    return first_per_key(fresh, ["event_id"], ["file_name", "line_no"])


def feed_rejects(parsed: DataFrame, campaigns: DataFrame, campaign_dim: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Parsed feed rows that fail an impression rule, with the file position and reason."""
    checked = warehouse.validate_impressions(parsed, campaigns, campaign_dim, user_dim)
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def merge_event_feed(
    spark: SparkSession, target: str, parsed: DataFrame, malformed: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Append a delivery's new impressions and their clicks to the tables under ``target``; return the impressions.

    Clicks are appended first, but only for impressions without stored clicks.
    A merge that stopped between the two steps is finished by running it again:
    the clicks are found in place, and the impressions still count as new.
    Rejected and malformed lines are added to ``rejected_feed``, each once.
    """
    checkpoint_dir(spark)
    wh = stored_warehouse(spark, target)
    new = new_feed_impressions(wh.ad_events, parsed, campaigns, wh.campaigns, wh.users).checkpoint()
    clicks = (
        warehouse.flagged_clicks(parsed, campaigns)
        .join(new.select("event_id"), "event_id", "left_semi")
        .join(wh.clicks.select("event_id"), "event_id", "left_anti")
    )
    last = wh.clicks.agg(F.max("click_id")).first()[0] or 0
    warehouse.number_clicks(clicks, last + 1).write.mode("append").parquet(table_path(target, "clicks"))
    warehouse.fact_select(new).write.mode("append").parquet(table_path(target, "ad_events"))

    rejected = feed_rejects(parsed, campaigns, wh.campaigns, wh.users).unionByName(
        malformed.select("file_name", "line_no", "reason")
    )
    quarantine = table_path(target, "rejected_feed")
    if path_exists(spark, quarantine):
        rejected = rejected.join(spark.read.parquet(quarantine), ["file_name", "line_no"], "left_anti")
    rejected.write.mode("append").parquet(quarantine)
    return spark.read.parquet(table_path(target, "ad_events"))
