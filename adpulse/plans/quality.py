"""Load-health reports over the raw inputs: profiles, nulls, repeats, lateness, unresolved names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from adpulse.functions.text import join_parts
from adpulse.functions.timefn import whole_seconds_between

_EPOCH_TEXT = "1970-01-01 00:00:00"


def repair_targeting_criteria(ad_events: DataFrame) -> DataFrame:
    """The single targeting text of each row, rebuilt from its three positional parts."""
    return ad_events.select(
        "event_id", "received_at",
        join_parts(F.col("targeting_criteria1"), F.col("targeting_criteria2"), F.col("targeting_criteria3")).alias(
            "targeting_criteria"
        ),
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and comma-joined column names of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("column_count"), F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts per column of every table, one aggregation pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_total")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            F.col("_total").cast("bigint").alias("total_rows"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_rows"))
                          for i, c in enumerate(df.columns)])
            ).alias("_c"),
        )
        parts.append(stacked.select("table_name", "_c.column_name", "total_rows", "_c.null_rows"))
    return reduce(DataFrame.unionByName, parts)


def arrival_preview(ad_events: DataFrame, n: int = 1000) -> DataFrame:
    """The first n rows in arrival order (received_at, then event_id)."""
    return ad_events.orderBy("received_at", "event_id").limit(n)


def unresolved_campaign_names(ad_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Impression campaign names (and null) matching no campaign line exactly."""
    names = campaigns.where(F.col("campaign_name").isNotNull()).select("campaign_name").distinct()
    missing = ad_events.join(names, "campaign_name", "left_anti")
    return missing.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_events")
    )


def duplicate_event_report(ad_events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct versions, first and last arrival.

    Rows of one id that arrived at the same moment are copies of each other, so
    only the ids and arrival times are read.  Copies collapse first (map-side), then versions per id.
    """
    versions = ad_events.groupBy("event_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("event_id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_id.where("copies >= 2")


def late_arrival_report(ad_events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per impression day: rows, rows arriving over an hour late, largest delay in seconds."""
    rows = ad_events.where(F.col("event_time").isNotNull())
    delay = whole_seconds_between(F.col("event_time"), F.col("received_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    return rows.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(micros > F.lit(late_after_seconds * 1_000_000)).cast("bigint").alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )


def late_event_audit(ad_events: DataFrame, watermark_seconds: int = 7200) -> DataFrame:
    """Per impression day: rows, and rows behind an event-time watermark of the arrivals before them.

    A row is late when its event_time is more than the delay below the largest
    event_time of rows that arrived strictly earlier.  Rows are bucketed by
    arrival minute: the largest event_time of all earlier buckets comes from a
    window over the bucket summary (one row per minute of arrival time, bounded
    by the time span, not the volume), and the strictly-earlier part inside the
    row's own bucket from a range window within the bucket.
    """
    rows = ad_events.where(F.col("event_time").isNotNull())
    arr = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), F.col("received_at"))
    rows = rows.withColumn("_arr", arr).withColumn("_bkt", F.floor(F.col("_arr") / F.lit(60_000_000)))
    buckets = rows.groupBy("_bkt").agg(F.max("event_time").alias("_bmax"))
    wb = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prior", F.max("_bmax").over(wb)).select("_bkt", "_prior")
    w_in = Window.partitionBy("_bkt").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inb", F.max("event_time").over(w_in)).join(buckets, "_bkt")
    front = F.greatest(F.col("_prior"), F.col("_inb"))
    late = front.isNotNull() & (
        F.timestamp_diff("MICROSECOND", F.col("event_time"), front) > F.lit(watermark_seconds * 1_000_000)
    )
    return rows.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(late).cast("bigint").alias("late_rows")
    )


# Reference SQL (DuckDB dialect) over the raw inputs ad_events, campaigns,
# users and event_feed, stating what the load-health reports return.
TABLE_PROFILE_SQL = """
SELECT c.table_name, n.row_count, count(*)::INT AS column_count,
       string_agg(c.column_name, ',' ORDER BY c.ordinal_position) AS column_names
FROM information_schema.columns c
JOIN (SELECT 'ad_events' AS t, count(*) AS row_count FROM ad_events
      UNION ALL SELECT 'campaigns', count(*) FROM campaigns
      UNION ALL SELECT 'users', count(*) FROM users
      UNION ALL SELECT 'event_feed', count(*) FROM event_feed) n ON n.t = c.table_name
GROUP BY c.table_name, n.row_count
"""

DATA_QUALITY_SUMMARY_SQL = """
SELECT 'ad_events' AS table_name, column_name, total_rows, total_rows - filled AS null_rows
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ad_events)
      ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'campaigns', column_name, total_rows, total_rows - filled
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM campaigns)
      ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'users', column_name, total_rows, total_rows - filled
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM users)
      ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'event_feed', column_name, total_rows, total_rows - filled
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM event_feed)
      ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
"""

UNRESOLVED_CAMPAIGN_NAMES_SQL = """
SELECT campaign_name, count(*) AS rows, count(DISTINCT event_id) AS distinct_events
FROM ad_events
WHERE campaign_name IS NULL
   OR campaign_name NOT IN (SELECT campaign_name FROM campaigns WHERE campaign_name IS NOT NULL)
GROUP BY campaign_name
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT e) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ad_events e GROUP BY event_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_rows,
       max(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM ad_events WHERE event_time IS NOT NULL GROUP BY 1
"""

REPAIR_TARGETING_CRITERIA_SQL = """
SELECT event_id, received_at,
       regexp_replace(coalesce(targeting_criteria1, 'nan') || ', ' || coalesce(targeting_criteria2, 'nan') || ', '
                      || coalesce(targeting_criteria3, 'nan'),
                      '^[\\s\\pZ\\x0B\\x85]+|[\\s\\pZ\\x0B\\x85]+$', '', 'g') AS targeting_criteria
FROM ad_events
"""

ARRIVAL_PREVIEW_SQL = """
SELECT * FROM ad_events ORDER BY received_at, event_id LIMIT 1000
"""

LATE_EVENT_AUDIT_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE front IS NOT NULL AND epoch_us(front) - epoch_us(event_time) > 7200000000) AS late_rows
FROM (
  SELECT event_time,
         max(event_time) OVER (ORDER BY received_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS front
  FROM ad_events WHERE event_time IS NOT NULL
)
GROUP BY 1
"""
