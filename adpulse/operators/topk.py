"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, rank_col: str | None = None
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_topk_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)
