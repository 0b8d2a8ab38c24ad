"""Lasting rises and falls in a plaza's daily visitors beyond its weekly rhythm."""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.functions import calendar_day

WEEKS = 4
SLACK, LIMIT = 0.5, 8.0
SHIFTS = "plaza string, day date, direction string, since date, visitors long, expected double, score double"


def daily_visitors(txns: DataFrame) -> DataFrame:
    """(plaza, day, visitors) for every plaza and every day of the log, 0 where nobody came."""
    counted = txns.select("plaza", calendar_day("ts").alias("day"), "tag").distinct().groupBy("plaza", "day").agg(F.count("tag").alias("visitors"))
    first, last = txns.agg(F.min(calendar_day("ts")), F.max(calendar_day("ts"))).first()
    if first is None:
        return counted
    days = txns.select("plaza").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return days.join(counted, ["plaza", "day"], "left").fillna(0, ["visitors"])


def _shifts(days: pd.DataFrame, limit: float) -> Iterator[tuple]:
    """Sum up how far visitors are from what was expected, in either direction, until one sum is over the limit."""
    sums = {"rise": 0.0, "fall": 0.0}
    since = dict.fromkeys(sums)
    for plaza, day, visitors, expected in days.sort_values("day").itertuples(index=False):
        away = (visitors - expected) / sqrt((visitors + expected) / 2) if visitors or expected else 0.0
        for direction, sign in (("rise", 1), ("fall", -1)):
            since[direction] = since[direction] if sums[direction] else day
            sums[direction] = max(0.0, sums[direction] + sign * away - SLACK)
        direction = max(sums, key=sums.get)
        if sums[direction] > limit:
            yield plaza, day, direction, since[direction], visitors, expected, sums[direction]
            sums = dict.fromkeys(sums, 0.0)


def plaza_traffic_shifts(txns: DataFrame, limit: float = LIMIT) -> DataFrame:
    """One row for each day on which a plaza's visitors have left their rhythm for good: SHIFTS.

    Visitors are expected to be the mean of the same weekday in the four weeks before.
    Differences, in standard deviations of a count, are summed up; half a deviation a
    day is let pass. since is the day on which the sum began to grow. A task holds one
    plaza's days, one number each.
    """
    weekday = Window.partitionBy("plaza").orderBy("day")
    before = [F.lag("visitors", 7 * week).over(weekday) for week in range(1, WEEKS + 1)]
    days = daily_visitors(txns).withColumn("expected", sum(before[1:], before[0]) / WEEKS).where("expected is not null")

    def found(days: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_shifts(days, limit), columns=["plaza", "day", "direction", "since", "visitors", "expected", "score"])

    return days.select("plaza", "day", "visitors", "expected").groupBy("plaza").applyInPandas(found, SHIFTS)
