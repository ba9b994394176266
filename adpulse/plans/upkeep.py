"""Stored daily figures that follow later deliveries without a rebuild.

The table has one folder per day.  After a delivery has been merged, only days
that its lines name are counted again, from the stored impressions, and only
days whose figures differ are written.  Nothing is added to old figures, so a
refresh that stopped, or is run twice, ends in the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.functions.timefn import round_to_second
from adpulse.plans.analytics import campaign_daily_performance
from adpulse.plans.load import stored_warehouse, table_path
from adpulse.plans.warehouse import Warehouse
from adpulse.runtime import checkpoint_dir

DAILY = "campaign_daily"
COLUMNS = ("campaign_id", "event_date", "impressions", "clicked", "spend", "revenue")


def _write_days(rows: DataFrame, target: str) -> None:
    """Replace the days that ``rows`` holds, and no others."""
    dealt = rows.repartition("event_date").write.partitionBy("event_date").mode("overwrite")
    dealt.option("partitionOverwriteMode", "dynamic").parquet(table_path(target, DAILY))


def daily_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored figures: one row per campaign and day."""
    schema = "campaign_id int, impressions bigint, clicked bigint, spend decimal(18,2), revenue decimal(18,2), event_date date"
    return spark.read.schema(schema).parquet(table_path(target, DAILY)).select(*COLUMNS)


def store_daily_performance(spark: SparkSession, target: str) -> DataFrame:
    """Count all days of the tables under ``target`` and store the figures beside them."""
    _write_days(campaign_daily_performance(stored_warehouse(spark, target)), target)
    return daily_table(spark, target)


def refresh_daily_performance(spark: SparkSession, target: str, delivered: DataFrame) -> DataFrame:
    """Bring the stored figures up to date after the rows of ``delivered`` have been merged into the tables."""
    checkpoint_dir(spark)
    days = delivered.select(F.to_date(round_to_second(F.col("event_time"))).alias("event_date")).where(
        "event_date is not null"
    ).distinct().checkpoint()
    first, last = days.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None:
        return daily_table(spark, target)
    wh = stored_warehouse(spark, target)
    # The bounds let the scan skip stored row groups; the join then keeps the very days.
    near = wh.ad_events.where(F.col("event_time").between(
        F.lit(dt.datetime.combine(first, dt.time.min)).cast("timestamp_ntz"), F.lit(dt.datetime.combine(last, dt.time.max)).cast("timestamp_ntz")
    ))
    rows = near.withColumn("event_date", F.to_date("event_time")).join(days, "event_date", "left_semi").drop("event_date")
    limited = Warehouse(**{**vars(wh), "ad_events": rows})
    fresh = campaign_daily_performance(limited).select(*COLUMNS).checkpoint()
    stored = daily_table(spark, target).join(days, "event_date", "left_semi").select(*COLUMNS)
    changed = fresh.exceptAll(stored).unionByName(stored.exceptAll(fresh)).select("event_date").distinct()
    _write_days(fresh.join(changed, "event_date", "left_semi").checkpoint(), target)
    return daily_table(spark, target)
