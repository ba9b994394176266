"""Campaign spend restated with the corrected costs of impressions that were sent again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adpulse import schemas as S
from adpulse.plans.warehouse import Warehouse, validate_impressions


def corrected_costs(ad_events: DataFrame, campaigns: DataFrame, wh: Warehouse) -> DataFrame:
    """Spend per campaign as stored and as corrected, with the number of corrected impressions.

    The load stores the first accepted delivery of an impression; its latest
    accepted delivery is the corrected one.  Both come from one grouped pass over the
    validated log, which combines the deliveries of an impression before the
    shuffle.  A correction may also move an impression to another campaign.  The
    stored impressions stay as they are.
    """
    rows = validate_impressions(ad_events, campaigns, wh.campaigns, wh.users).where(F.col("reason").isNull())
    version = F.struct("campaign_id", F.col("ad_cost").cast(S.EVENT_MONEY).alias("cost"))
    events = rows.groupBy("event_id").agg(
        F.min_by(version, "received_at").alias("stored"), F.max_by(version, "received_at").alias("corrected")
    )
    nothing = F.lit(0).cast(S.EVENT_MONEY)

    def side(campaign: str, stored: Column, corrected: Column, changed: Column) -> Column:
        return F.struct(
            F.col(campaign).alias("campaign_id"), stored.alias("stored"), corrected.alias("corrected"), changed.alias("changed")
        )

    sides = F.array(
        side("stored.campaign_id", F.col("stored.cost"), nothing, F.lit(False)),
        side("corrected.campaign_id", nothing, F.col("corrected.cost"), F.col("stored") != F.col("corrected")),
    )
    return events.select(F.inline(sides)).groupBy("campaign_id").agg(
        F.sum("stored").cast(S.TOTAL_MONEY).alias("stored_spend"),
        F.sum("corrected").cast(S.TOTAL_MONEY).alias("corrected_spend"),
        F.sum(F.col("corrected") - F.col("stored")).cast("decimal(19,2)").alias("difference"),
        F.count_if("changed").alias("corrected_events"),
    )


# Reference SQL (DuckDB dialect) over ``warehouse.STORED_TABLES_SQL``.
CORRECTED_COSTS_SQL = """
SELECT campaign_id, sum(stored)::DECIMAL(18,2) AS stored_spend, sum(corrected)::DECIMAL(18,2) AS corrected_spend,
       (sum(corrected) - sum(stored))::DECIMAL(19,2) AS difference, sum(changed)::BIGINT AS corrected_events
FROM (
  SELECT campaign_id, ad_cost AS stored, 0::DECIMAL(8,2) AS corrected, 0 AS changed FROM first_arrivals
  UNION ALL
  SELECT l.campaign_id, 0, l.ad_cost, (l.ad_cost <> f.ad_cost OR l.campaign_id <> f.campaign_id)::INT
  FROM (SELECT * FROM accepted_arrivals
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) = 1) l
  JOIN first_arrivals f ON f.event_id = l.event_id
)
GROUP BY campaign_id
"""
