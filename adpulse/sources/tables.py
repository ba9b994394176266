"""Parquet-backed raw inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class RawInputs:
    """The four raw inputs of the advertising load, as delivered."""

    ad_events: DataFrame
    campaigns: DataFrame
    users: DataFrame
    event_feed: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str, with_feed: bool = True) -> "RawInputs":
        return cls(
            ad_events=load_table(spark, root, "ad_events"),
            campaigns=load_table(spark, root, "campaigns"),
            users=load_table(spark, root, "users"),
            event_feed=load_table(spark, root, "event_feed") if with_feed else None,
        )
