"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adpulse.runtime import checkpoint_dir


def _hang_on_minimum(pairs: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of each ``a``, and ``a`` itself, to the smallest of them all."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = pairs.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, root)`` for every node named in ``links``; root is the smallest node reachable.

    Each pass hangs larger neighbours, then smaller ones, on the smallest
    neighbour, so chains shorten geometrically.  A pass is joins and grouped
    minima over the link table, checkpointed to the shared folder; only a row
    count and a checksum reach the driver.  Null ends and self links are
    ignored; an empty table gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct().checkpoint()
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        pairs = _hang_on_minimum(large).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
