"""A kept summary of visits: one row per tag, plaza and day, stored by day and brought up to date with each feed.

Features built from it don't read the log. Taking in a feed makes anew the days of
the feed's rows and leaves all others alone; as they are counted from the log, not
added to, a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollsight.functions import calendar_day
from tollsight.operators.features import assemble, daily_summary
from tollsight.operators.visits import on_days, request_keys
from tollsight.plans.feed import append_feed, read_segment


def write_summary(txns: DataFrame, path: str) -> None:
    """Store the summary of ``txns``, in place of the days that it has."""
    (
        daily_summary(txns)
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("day", F.col("day").cast("date"))


def refresh_summary(log: DataFrame, added: DataFrame, path: str) -> None:
    """Bring the stored summary up to date with ``log`` after the rows ``added`` came in; only their days are read."""
    days = sorted(r["day"] for r in added.select(calendar_day("ts").alias("day")).distinct().dropna().collect())
    if days:
        write_summary(log.where(on_days("ts", days)), path)


def keep_summary(spark: SparkSession, base: DataFrame, log_dir: str, feed_lines: DataFrame, segment: str, path: str) -> DataFrame:
    """Take a feed into the log and into the summary stored at ``path``; returns the summary.

    Malformed lines are put aside. A run that stopped after the log had the feed is
    made good by the next one: the feed's days are summed up again.
    """
    log = append_feed(spark, base, log_dir, feed_lines, segment)
    refresh_summary(log, read_segment(spark, log_dir, segment), path)
    return read_summary(spark, path)


def features_from_summary(summary: DataFrame, requests: DataFrame, distances: DataFrame, with_last_seen: bool = False) -> DataFrame:
    """The table of ``build_features``, from the stored summary instead of the log."""
    keys = request_keys(requests)
    last = keys.agg(F.max("perf_date")).first()[0]
    daily = summary.where(F.col("day") <= F.lit(last).cast("date")).repartition("tag")
    return assemble(daily, keys, distances, with_last_seen)
