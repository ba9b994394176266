"""Every delivered version of each campaign, where the campaign table keeps the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adpulse.plans.warehouse import accepted_campaigns
from adpulse.runtime import checkpoint_dir


def campaign_history(campaigns: DataFrame, advertisers: DataFrame, span: int = 1 << 20) -> DataFrame:
    """One row per version: a run of a campaign's valid lines that say the same, from its first line to the next version's.

    The newest version has no ``to_line``.  Lines are compared within spans of
    ``span`` line numbers, and spans are then joined at their ends, so a
    campaign that is delivered again and again is spread over many tasks.
    """
    checkpoint_dir(campaigns.sparkSession)
    lines = accepted_campaigns(campaigns, advertisers)
    content = [c for c in lines.columns if c not in ("campaign_id", "line_no")]
    lines = lines.select(
        "campaign_id", "line_no", F.floor(F.col("line_no") / span).alias("part"), F.struct(*content).alias("content")
    )
    key, inside = ["campaign_id", "part"], Window.partitionBy("campaign_id", "part").orderBy("line_no")
    parts = Window.partitionBy("campaign_id").orderBy("part")

    ends = lines.groupBy(*key).agg(F.max_by("content", "line_no").alias("end"))
    carried = ends.select(*key, F.lag("end").over(parts).alias("carried"))
    before = F.coalesce(F.lag("content").over(inside), "carried")
    opened = lines.join(carried, key).withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("content")))
    opened = opened.drop("before", "carried").checkpoint()

    sums = opened.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    placed = sums.select(
        *key, F.coalesce(F.sum("n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(parts).alias("next"),
    )
    return opened.join(placed, key).select(
        "campaign_id", (F.col("earlier") + F.row_number().over(inside)).cast("int").alias("version"), "content.*",
        F.col("line_no").cast("bigint").alias("from_line"),
        F.coalesce(F.lead("line_no").over(inside), "next").cast("bigint").alias("to_line"),
    )


# Reference SQL (DuckDB dialect) over the raw campaigns and stored_advertisers.
CAMPAIGN_HISTORY_SQL = """
SELECT campaign_id, (row_number() OVER w)::INT AS version, advertiser_id, campaign_name, start_date, end_date,
       targeting_criteria, ad_slot_size, budget, remaining_budget, line_no AS from_line, lead(line_no) OVER w AS to_line
FROM (
  SELECT *, lag(content) OVER (PARTITION BY campaign_id ORDER BY line_no) AS before
  FROM (
    SELECT *, row(advertiser_id, campaign_name, start_date, end_date, targeting_criteria, ad_slot_size, budget,
                  remaining_budget) AS content
    FROM (
      SELECT c.campaign_id::INT AS campaign_id, a.advertiser_id, c.campaign_name, c.start_date, c.end_date,
             c.targeting_criteria, c.ad_slot_size, c.budget::DECIMAL(12,2) AS budget,
             c.remaining_budget::DECIMAL(12,2) AS remaining_budget, c.line_no
      FROM campaigns c
      JOIN stored_advertisers a
        ON lower(strip_accents(a.advertiser_name)) = lower(strip_accents(c.advertiser_name))
      WHERE c.campaign_id BETWEEN -2147483648 AND 2147483647
        AND length(c.campaign_name) <= 200 AND length(c.ad_slot_size) <= 20
        AND c.start_date IS NOT NULL AND c.end_date IS NOT NULL AND c.targeting_criteria IS NOT NULL
        AND abs(c.budget) < 10000000000 AND abs(c.remaining_budget) < 10000000000
    )
  )
)
WHERE before IS DISTINCT FROM content
WINDOW w AS (PARTITION BY campaign_id ORDER BY line_no)
"""
