"""When promotions of one product run at the same time, and the campaigns that they form together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.intervals import coverage
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.reports import curated
from marketlake.session import new_run_dir
from marketlake.sources.store import TableStore


def promotion_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stretch of time with the number of a product's promotions that run, and the campaign around it.

    Rows with more than one running promotion are the overlaps.
    """
    ranges = curated(spark, source_dir).promotions.select(
        "product_id", F.col("duration_range.lower").alias("lower"), F.col("duration_range.upper").alias("upper"))
    return coverage(ranges, "product_id", "lower", "upper", TableStore(spark, new_run_dir(spark, "promotions")))


PROMOTION_OVERLAPS_SQL = CURATED_TABLES_SQL + """
, ranges AS (
  SELECT product_id, starts_at AS lower, coalesce(ends_at, 'infinity'::TIMESTAMPTZ) AS upper
  FROM promotions_curated WHERE product_id IS NOT NULL AND (ends_at IS NULL OR ends_at > starts_at))
, changes AS (
  SELECT product_id, moment, sum(change) AS change
  FROM (SELECT product_id, lower AS moment, 1 AS change FROM ranges UNION ALL SELECT product_id, upper, -1 FROM ranges)
  GROUP BY 1, 2 HAVING sum(change) <> 0)
, counted AS (
  SELECT *, sum(change) OVER w AS running, lead(moment) OVER w AS until
  FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY moment))
, numbered AS (
  SELECT *, count(*) FILTER (WHERE running = change) OVER (PARTITION BY product_id ORDER BY moment) AS campaign FROM counted)
, bounded AS (
  SELECT *, min(moment) OVER c AS campaign_from, max(moment) OVER c AS campaign_to
  FROM numbered WINDOW c AS (PARTITION BY product_id, campaign))
SELECT product_id, moment AS starts_at, CASE WHEN isfinite(until) THEN until END AS ends_at, running::BIGINT AS running,
       campaign_from AS campaign_starts_at, CASE WHEN isfinite(campaign_to) THEN campaign_to END AS campaign_ends_at
FROM bounded WHERE running > 0
"""
