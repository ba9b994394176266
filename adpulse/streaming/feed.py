"""Continuous parsing of delivered impression CSV files.

Each delivered file lands as a published batch of a line table (file_name,
line_no, line), so that many tasks can parse a large file.  The stream takes one
delivery per micro-batch in landing order, parses it once with the batch parser,
and writes typed rows and rejected lines to batch-keyed tables; the checkpoint
records which files are done, so a restarted stream never reads a finished file again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adpulse.sources.feed import bad_lines, good_rows, parse_lines, typed_line
from adpulse.streaming.store import follow_batches, read_batches, write_batch

FEED_LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _feed_batch(batch: DataFrame, batch_id: int, out_root: str, row: Column) -> None:
    lines = parse_lines(batch, row).persist()
    try:
        write_batch(good_rows(lines), f"{out_root}/rows", batch_id)
        write_batch(bad_lines(lines), f"{out_root}/rejects", batch_id)
    finally:
        lines.unpersist()


def start_feed_ingest(spark: SparkSession, landing: str, out_root: str, available_now: bool = True) -> StreamingQuery:
    row = typed_line()
    return follow_batches(
        spark, landing, FEED_LINE_SCHEMA, f"{out_root}/_checkpoint", lambda df, bid: _feed_batch(df, bid, out_root, row), available_now
    )


def parsed_rows(spark: SparkSession, out_root: str) -> DataFrame | None:
    out = read_batches(spark, f"{out_root}/rows")
    return None if out is None else out.drop("batch")


def rejected_lines(spark: SparkSession, out_root: str) -> DataFrame | None:
    out = read_batches(spark, f"{out_root}/rejects")
    return None if out is None else out.drop("batch")
