"""Point-in-time slices of the log for a set of (plaza, date) requests.

A request (P, D) asks about plaza P on date D. Its *visits* are the log rows at
P dated on or before D; ``age`` is D minus the row's calendar date, 0 on D. Its
*history* is the visits with age of at least 1. Requests are rows of a small
DataFrame, so one plan serves any number of them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollsight.functions import calendar_day
from tollsight.runtime import join_small


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct (plaza, perf_date) pairs; repeated requests collapse."""
    return (
        requests.select("plaza", "perf_date")
        .where(F.col("plaza").isNotNull() & F.col("perf_date").isNotNull())
        .distinct()
    )


def on_days(ts: str, days: list[datetime.date]) -> Column:
    """Whether ``ts`` falls on one of the sorted ``days``, as time ranges that a scan can push down."""
    day = datetime.timedelta(days=1)
    starts = [d for i, d in enumerate(days) if not i or days[i - 1] + day != d]
    ends = [d + day for i, d in enumerate(days) if i + 1 == len(days) or days[i + 1] != d + day]
    # Dates, as a time literal would be a moment in the session's time zone.
    ranges = [(F.col(ts) >= F.lit(a)) & (F.col(ts) < F.lit(b)) for a, b in zip(starts, ends)]
    while len(ranges) > 1:  # a balanced tree of ORs, as a chain of thousands is too deep
        ranges = [ranges[i] | ranges[i + 1] if i + 1 < len(ranges) else ranges[i] for i in range(0, len(ranges), 2)]
    return ranges[0]


def scan_bounds(txns: DataFrame, keys: DataFrame, elsewhere: str = "never") -> DataFrame:
    """Restrict the log to what any request can see, as filters the scan can push.

    Rows after the latest requested date never matter. ``elsewhere`` tells which
    rows at plazas that aren't requested do: "never", those of the "day before" a
    requested date, or those of "ever" before. All bounds are literals computed
    from the small request table, so they reach the Parquet reader.
    """
    asked = keys.agg(F.collect_set("plaza").alias("plazas"), F.collect_set("perf_date").alias("days")).first()
    if not asked["days"]:
        return txns.where(F.lit(False))
    day = datetime.timedelta(days=1)
    out = txns.where(F.col("ts") < F.lit(max(asked["days"]) + day))
    if elsewhere == "ever":
        return out
    seen = F.col("plaza").isin(asked["plazas"])
    return out.where(seen | on_days("ts", sorted(d - day for d in asked["days"])) if elsewhere == "day before" else seen)


def visits_as_of(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Log rows at each request's plaza dated on or before its date, with ``age``.

    A log row appears once per matching request; repeats stay repeated. The
    request table is broadcast after a size check, so the log is never
    shuffled and a hot plaza causes no skew.
    """
    keys = request_keys(requests)
    rq = keys.select(F.col("plaza").alias("_rq_plaza"), "perf_date")
    t = scan_bounds(txns, keys).withColumn("_day", calendar_day("ts"))
    v = join_small(t, rq, {"plaza": "_rq_plaza"}, "tag").where(F.col("_day") <= F.col("perf_date"))
    return v.select(
        "plaza",
        "perf_date",
        "tag",
        "ts",
        "same_state",
        "discount",
        "vehicle_class",
        "txn",
        F.datediff("perf_date", "_day").alias("age"),
    )


def history(visits: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Drop the requested day from point-in-time visits; with ``lookback_days``,
    keep only ages 1..lookback_days (both bounds inclusive).

    A plain filter on ``age``, so it stays inside the scan's codegen stage.
    """
    cond = F.col("age") >= 1
    if lookback_days is not None:
        if lookback_days < 1:
            raise ValueError("lookback_days must be a positive integer")
        cond = cond & (F.col("age") <= lookback_days)
    return visits.where(cond)


def visit_history(
    txns: DataFrame, requests: DataFrame, lookback_days: int | None = None
) -> DataFrame:
    """Visits before the requested date; optionally only ages 1..lookback_days."""
    return history(visits_as_of(txns, requests), lookback_days)
