"""Cheap, bounded-error summaries of the whole log.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), so each partition builds a small
sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.functions import calendar_day

# Relative standard deviation of the distinct-count sketch. At 1% the promised
# bound of 5% + 1 sits about five standard deviations out.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_visitors(txns: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct tags per plaza and calendar day."""
    return txns.groupBy("plaza", calendar_day("ts").alias("day")).agg(
        F.approx_count_distinct("tag", rsd).cast("long").alias("tags_est")
    )


def visit_gaps(txns: DataFrame) -> DataFrame:
    """(plaza, tag, gap): days between consecutive visit days of a tag at a plaza.

    Days are deduplicated first, so a window partition holds at most one row
    per day of the log for a (plaza, tag) pair.
    """
    days = txns.select("plaza", "tag", calendar_day("ts").alias("day")).distinct()
    w = Window.partitionBy("plaza", "tag").orderBy("day")
    return days.select(
        "plaza", "tag", F.datediff("day", F.lag("day").over(w)).alias("gap")
    ).where(F.col("gap").isNotNull())


def approx_visit_gap_quantiles(txns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per plaza: number of gaps and approximate 50th, 90th and 99th percentiles."""
    g = visit_gaps(txns)
    q = g.groupBy("plaza").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "plaza",
        "gaps",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_tags(txns: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tags with at least ``share`` of their plaza's rows, with their row count.

    Counts per (plaza, tag) are combined map-side, so the shuffle carries one
    partial count per pair and partition; the plaza totals are a second small
    aggregation over those counts. The counts are exact, which is within any
    approximation bound.
    """
    per = txns.groupBy("plaza", "tag").agg(F.count(F.lit(1)).alias("rows_est"))
    totals = per.groupBy("plaza").agg(F.sum("rows_est").alias("_total"))
    j = per.join(totals, "plaza")
    return j.where(F.col("rows_est") >= F.lit(share) * F.col("_total")).select(
        "plaza", "tag", F.col("rows_est").cast("long").alias("rows_est")
    )
