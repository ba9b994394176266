"""User sessions from the live impression stream, each written once it is closed.

A session ends when its user is idle on the device for longer than the gap.
Rows may arrive late, so a session stays open in the stream's state until the
watermark, the newest impression time less the allowed delay, has passed its
end.  Until then a late row extends it or joins two into one.  Spark keeps
that state in the checkpoint, and its file sink takes each closed session once.

The stored impressions come in published batches.  A relay copies the three
columns that sessions need from each finished batch to a folder of its own,
which appears in one step, so that the session stream never sees half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.runtime import path_exists, publish_folder
from adpulse.streaming.derived import follow_facts

SESSION_GAP_SECONDS, ALLOWED_DELAY_HOURS = 1800, 72
_EVENTS = "user_id bigint, device string, event_time timestamp_ntz"
_SESSIONS = "user_id bigint, device string, session_start timestamp_ntz, session_end timestamp_ntz, impressions bigint"


def relay_events(spark: SparkSession, facts_root: str, out_root: str, **how) -> StreamingQuery:
    """Pass on the stored impressions of newly published batches; a replayed batch is passed on once."""

    def work(rows: DataFrame, batch_id: int) -> None:
        if not path_exists(spark, f"{out_root}/events/{batch_id:010d}"):
            rows.select("user_id", "device", "event_time").write.mode("overwrite").parquet(f"{out_root}/unfinished/{batch_id:010d}")
            publish_folder(spark, f"{out_root}/unfinished/{batch_id:010d}", f"{out_root}/events/{batch_id:010d}")

    return follow_facts(spark, facts_root, f"{out_root}/relay", work, **how)


def start_sessions(
    spark: SparkSession, out_root: str, gap_seconds: int = SESSION_GAP_SECONDS, delay_hours: int = ALLOWED_DELAY_HOURS,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each session per user and device that is closed; a gap strictly over ``gap_seconds`` opens a new one."""
    # Watermarks need an instant; the wall-clock time is taken as one of UTC, whatever the session's zone.
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_time"))
    events = spark.readStream.schema(_EVENTS).parquet(f"{out_root}/events/*").withColumn("at", F.timestamp_micros(since))
    # Stored times are whole seconds, so half a second more keeps a gap of exactly ``gap_seconds`` inside the session.
    window = F.session_window("at", f"{gap_seconds * 1000 + 500} milliseconds")
    sessions = events.withWatermark("at", f"{delay_hours} hours").groupBy("user_id", "device", window).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("user_id").alias("impressions")
    # The mark that ends the log has no user.  A condition on the user itself would hide it from the watermark.
    ).where("impressions > 0").drop("session_window")
    writer = sessions.writeStream.format("parquet").outputMode("append").option("path", f"{out_root}/closed").option(
        "checkpointLocation", f"{out_root}/_checkpoint"
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def end_log(spark: SparkSession, out_root: str, delay_hours: int = ALLOWED_DELAY_HOURS) -> None:
    """Say that no more impressions follow, so that the next run of the stream closes every session.

    This adds one event of nobody, late enough for the watermark to pass all others.
    """
    if path_exists(spark, f"{out_root}/events/end"):
        return
    last = spark.read.schema(_EVENTS).parquet(f"{out_root}/events/*").agg(F.max("event_time").alias("last"))
    after = F.col("last") + F.make_dt_interval(hours=F.lit(2 * delay_hours + 24))
    mark = last.select(F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("device"), after.alias("event_time"))
    mark.write.mode("overwrite").parquet(f"{out_root}/unfinished/end")
    publish_folder(spark, f"{out_root}/unfinished/end", f"{out_root}/events/end")


def closed_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """The sessions closed so far."""
    return spark.read.schema(_SESSIONS).parquet(f"{out_root}/closed")


# The final closed sessions of the stored impressions under the thirty-minute gap rule.
SESSIONS_SQL = """
WITH gaps AS (
  SELECT user_id, device, event_id, event_time,
         CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM stored_ad_events
  WINDOW w AS (PARTITION BY user_id, device ORDER BY event_time, event_id)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id, device ORDER BY event_time, event_id
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps
)
SELECT user_id, device, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS impressions
FROM numbered GROUP BY user_id, device, session_no
"""
