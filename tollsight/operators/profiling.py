"""Profiles of the log, the exit records and the distance table.

Each profile first reduces rows to a small grain with a map-side combined
aggregation (per plaza, day and tag, or per distinct row) and only then counts,
so a hot plaza, day or tag is combined before any shuffle.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.functions import calendar_day, flag, latest
from tollsight.operators.features import PASS_CODES, daily_summary, tag_day_latest
from tollsight.runtime import sized_broadcast
from tollsight.schemas import TXN_COLUMNS


def _plaza_day_tag(txns: DataFrame) -> DataFrame:
    """(plaza, day, tag) with rows and pass rows: the log at visit grain."""
    return txns.groupBy("plaza", calendar_day("ts").alias("day"), "tag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(flag(F.col("discount").isin(list(PASS_CODES)))).alias("pass_rows"),
    )


def daily_plaza_traffic(txns: DataFrame) -> DataFrame:
    """Rows, distinct tags, pass rows and newly seen tags per plaza and day.

    A tag is new on the first calendar day it appears anywhere in the log, and
    counts as new at every plaza it passes that day.
    """
    v = _plaza_day_tag(txns)
    first = v.groupBy("tag").agg(F.min("day").alias("first_day"))
    j = v.join(first, "tag")
    return j.groupBy("plaza", "day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("tags"),
        F.sum("pass_rows").cast("long").alias("pass_rows"),
        F.sum(flag(F.col("day") == F.col("first_day"))).cast("long").alias("new_tags"),
    )


def hourly_plaza_load(txns: DataFrame) -> DataFrame:
    """Per plaza and hour of day: rows, active days, busiest single hour, mean."""
    per = txns.groupBy("plaza", calendar_day("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per.groupBy("plaza", "hour").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        F.max("n").cast("long").alias("peak_rows"),
    )
    return out.withColumn("mean_rows", F.col("rows") / F.col("days")).select(
        "plaza", F.col("hour").cast("int").alias("hour"), "rows", "days", "peak_rows", "mean_rows"
    )


def duplicate_transactions(txns: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.

    Grouping keys compare null with null, so rows with equal nulls are copies.
    """
    return (
        txns.groupBy(*TXN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def log_quality_report(txns: DataFrame) -> DataFrame:
    """Per calendar day: rows, repeated rows, blank and unknown codes, distinct
    tags and plazas. Text is compared exactly, so ' 1' is an unknown code."""
    distinct_rows = txns.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "day", calendar_day("ts")
    )
    n = F.col("n")
    known = ["0"] + list(PASS_CODES)
    per_day = distinct_rows.groupBy("day").agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col("same_state").isNull(), n).otherwise(0)).cast("long").alias("null_same_state"),
        F.sum(F.when(F.col("discount") == "", n).otherwise(0)).cast("long").alias("blank_discount"),
        F.sum(
            F.when(~F.col("discount").isin(known) & (F.col("discount") != ""), n).otherwise(0)
        ).cast("long").alias("unknown_discount"),
        F.sum(F.when(F.col("txn") == "", n).otherwise(0)).cast("long").alias("blank_txn"),
    )
    tags = distinct_rows.select("day", "tag").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("distinct_tags"))
    plazas = distinct_rows.select("day", "plaza").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("distinct_plazas")
    )
    return per_day.join(tags, "day").join(plazas, "day")


def tag_activity_summary(txns: DataFrame) -> DataFrame:
    """Per tag: rows, active days, plazas, first and last passage, home plaza.

    The home plaza has the most rows of the tag; ties go to the greater plaza.
    Works from the (tag, plaza, day) summary, whose size per tag is bounded by
    days x plazas however many rows the tag has.
    """
    d = txns.groupBy("tag", "plaza", calendar_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_plaza = d.groupBy("tag", "plaza").agg(
        F.sum("trips").alias("rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    per_tag = per_plaza.groupBy("tag").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("plazas"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max(latest("rows", "plaza")).alias("_home"),
    )
    days = d.select("tag", "day").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("days"))
    return per_tag.join(days, "tag").select(
        "tag", "rows", "days", "plazas", "first_ts", "last_ts", F.col("_home.plaza").alias("home_plaza")
    )


def previous_day_flows(txns: DataFrame) -> DataFrame:
    """Tags moving from their last plaza of one day to each plaza of the next.

    The last plaza of a day is that of the day's latest row (ties to the
    greater plaza). Both sides are at (tag, day) grain, so the join is an
    equi-join whose per-key size is bounded by the number of plazas.
    """
    daily = daily_summary(txns)
    last = tag_day_latest(daily).select(
        "tag", F.date_add("day", 1).alias("day"), F.col("seen.plaza").alias("from_plaza")
    )
    to = daily.select("tag", "day", F.col("plaza").alias("to_plaza"))
    j = to.join(last, ["tag", "day"])
    return j.groupBy("from_plaza", "to_plaza", "day").agg(F.count(F.lit(1)).alias("tags"))


def exits_log_reconciliation(exits: DataFrame, txns: DataFrame) -> DataFrame:
    """Per plaza and day of the exit records: tags seen by exits, by the log,
    by both and by only one, plus exit rows without a tag."""
    e = exits.withColumn("day", calendar_day("ts"))
    days = e.groupBy("plaza", "day").agg(
        F.sum(flag(F.col("tag").isNull())).cast("long").alias("null_tag_rows")
    )
    et = e.where(F.col("tag").isNotNull()).select("plaza", "day", "tag").distinct().withColumn("_e", F.lit(1))
    lt = (
        txns.select("plaza", calendar_day("ts").alias("day"), "tag")
        .join(days.select("plaza", "day"), ["plaza", "day"], "left_semi")
        .distinct()
        .withColumn("_l", F.lit(1))
    )
    both = et.join(lt, ["plaza", "day", "tag"], "full")
    counts = both.groupBy("plaza", "day").agg(
        F.count("_e").alias("exit_tags"),
        F.count("_l").alias("log_tags"),
        F.count(F.when(F.col("_e").isNotNull() & F.col("_l").isNotNull(), 1)).alias("both"),
    )
    out = days.join(counts, ["plaza", "day"], "left").fillna(0, ["exit_tags", "log_tags", "both"])
    return out.select(
        "plaza",
        "day",
        F.col("exit_tags").cast("long").alias("exit_tags"),
        F.col("log_tags").cast("long").alias("log_tags"),
        F.col("both").cast("long").alias("both"),
        (F.col("exit_tags") - F.col("both")).cast("long").alias("only_exits"),
        (F.col("log_tags") - F.col("both")).cast("long").alias("only_log"),
        "null_tag_rows",
    )


PROBLEMS = ("missing", "null_distance", "repeated", "conflicting")


def distance_audit(distances: DataFrame, txns: DataFrame) -> DataFrame:
    """Problem pairs of the directed distance table.

    'missing': no row for an ordered pair of known plazas (a plaza with itself
    included); 'null_distance': only null distances; 'repeated': several rows
    with one non-null value; 'conflicting': two or more values, null counting
    as a value. Missing pairs are found per origin plaza as the known plazas
    absent from its destinations: an equi-join of each origin with the plaza
    list, which has as many rows as the distance table itself nearly has.
    """
    pairs = distances.groupBy("from_plaza", "to_plaza").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("distance").alias("non_null"),
        F.countDistinct("distance").alias("values"),
    )
    status = (
        F.when(F.col("non_null") == 0, F.lit("null_distance"))
        .when((F.col("values") + F.when(F.col("non_null") < F.col("rows"), 1).otherwise(0)) > 1, F.lit("conflicting"))
        .when(F.col("rows") > 1, F.lit("repeated"))
    )
    present = pairs.select("from_plaza", "to_plaza", status.alias("problem"), F.col("rows").cast("long")).where(
        F.col("problem").isNotNull()
    )
    plazas = (
        distances.select(F.col("from_plaza").alias("plaza"))
        .union(distances.select(F.col("to_plaza").alias("plaza")))
        .union(txns.select("plaza"))
        .distinct()
    )
    # Dense plaza numbers let every origin enumerate all destinations through
    # an equi-join instead of a product of two tables.
    numbered = plazas.withColumn("_i", F.row_number().over(Window.orderBy("plaza")) - 1)
    n = numbered.count()
    numbered = sized_broadcast(numbered)
    origins = numbered.select(F.col("plaza").alias("from_plaza"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_j"))
    all_pairs = origins.join(numbered.select(F.col("plaza").alias("to_plaza"), F.col("_i").alias("_j")), "_j")
    missing = all_pairs.join(pairs.select("from_plaza", "to_plaza"), ["from_plaza", "to_plaza"], "left_anti").select(
        "from_plaza", "to_plaza", F.lit("missing").alias("problem"), F.lit(0).cast("long").alias("rows")
    )
    return present.unionByName(missing)


def tag_plaza_affinity(txns: DataFrame, as_of=None, window_days: int = 90) -> DataFrame:
    """Per tag and plaza: the share of the tag's trips at the plaza in the last
    ``window_days`` days up to ``as_of`` and in the window before, and the change.

    A commuter whose share moves from one plaza to another has switched routes.
    ``as_of`` defaults to the last day of the log, found by one extra pass over
    the ``ts`` column; scheduled runs pass it and skip that pass. Both windows are pushed into
    the scan as literal bounds, the log is reduced to (tag, plaza) counts with a
    map-side combined aggregation, and the tag totals come from a per-tag window
    over that summary, whose size per tag is bounded by the number of plazas
    however many rows a hot tag holds. A share is null when the tag has no trip
    in that window, and 0 when it has trips but none at the plaza.
    """
    if as_of is None:
        last = txns.agg(F.max("ts")).first()[0]
        as_of = last.date() if last is not None else None
    if as_of is None:
        scoped = txns.where(F.lit(False))
        start = datetime.date(1970, 1, 1)
    else:
        start = as_of - datetime.timedelta(days=window_days - 1)
        prior_start = start - datetime.timedelta(days=window_days)
        ts = F.col("ts")
        scoped = txns.where((ts >= F.lit(prior_start)) & (ts < F.lit(as_of + datetime.timedelta(days=1))))
    day = calendar_day("ts")
    in_current = day >= F.lit(start)
    per = scoped.groupBy("tag", "plaza").agg(
        F.sum(flag(in_current)).cast("long").alias("trips"),
        F.sum(flag(~in_current)).cast("long").alias("prior_trips"),
    )
    by_tag = Window.partitionBy("tag")
    tot = F.sum("trips").over(by_tag)
    prior_tot = F.sum("prior_trips").over(by_tag)
    share = F.when(tot > 0, F.col("trips") / tot)
    prior_share = F.when(prior_tot > 0, F.col("prior_trips") / prior_tot)
    return per.select(
        "tag", "plaza", "trips", share.alias("share"), "prior_trips", prior_share.alias("prior_share")
    ).withColumn("share_change", F.col("share") - F.col("prior_share"))
