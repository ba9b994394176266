"""Dense 1-based numbering of rows in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from adpulse.runtime import checkpoint_dir


def dense_number(df: DataFrame, order: Sequence[str], name: str, start: int = 1) -> DataFrame:
    """Number rows start, start+1, ... in ascending ``order`` (which must be unique).

    The rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so that the partition layout is fixed; per-partition row
    counts (one small row per partition) give each partition's offset.  No
    step holds more than one partition's rows, unlike an unpartitioned window.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    counts = sorted(
        (r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = {}, start
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return ordered.drop("_pid", "_mono").withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.withColumn(name, (F.element_at(offset_map, F.col("_pid")) + local).cast("bigint")).drop(
        "_pid", "_mono"
    )
