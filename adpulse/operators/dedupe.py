"""Keep one row per key: the first in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Return the first row of each key group under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a WindowGroupLimit:
    each map task keeps only its local first row per key before the shuffle,
    which bounds the shuffled volume even for keys repeated many times.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop("_first_rank")
