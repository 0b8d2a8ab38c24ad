"""Per-request summaries of candidates and features, to spot drift and mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.functions import flag
from tollsight.operators.features import (
    candidate_profile,
    daily_summary,
    pass_columns,
)
from tollsight.operators.visits import request_keys, scan_bounds
from tollsight.schemas import MODEL_INPUTS, REQUEST_KEY


def candidate_mix(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: candidates split into first-seen, dormant and active tags,
    plus visitors and pass holders. first_seen + dormant + active = candidates.
    """
    keys = request_keys(requests)
    prof = candidate_profile(daily_summary(scan_bounds(txns, keys)), keys)
    p = prof.select("*", *pass_columns())
    has_hist = F.col("history_trips") > 0
    active = F.col("window_days") > 0
    return p.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum(flag(~has_hist)).cast("long").alias("first_seen"),
        F.sum(flag(has_hist & ~active)).cast("long").alias("dormant"),
        F.sum(flag(active)).cast("long").alias("active"),
        F.sum("txn_on_input_date").cast("long").alias("visitors"),
        F.sum("daily_pass").cast("long").alias("daily"),
        F.sum("monthly_pass").cast("long").alias("monthly"),
        F.sum("local").cast("long").alias("local"),
    )


def feature_profile(features: DataFrame) -> DataFrame:
    """Per request: row and candidate counts and the mean of key inputs.

    ``features`` are built with ``mark_first``: counting the marked rows needs no
    table of all candidates, as counting distinct tags would.
    """
    any_pass = (F.col("daily_pass") + F.col("monthly_pass") + F.col("local")) > 0
    return features.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_first"), F.col("tag"))).alias("candidates"),
        F.avg("txn_on_input_date").alias("label_rate"),
        F.avg("dp").alias("mean_dp"),
        F.avg("nearer").alias("near_share"),
        F.avg("distant").alias("far_share"),
        F.avg("prev1").alias("prev1_share"),
        F.avg(flag(F.col("same_state").isNull())).alias("null_state_share"),
        F.avg(flag(any_pass)).alias("pass_share"),
    )





def request_feature_drift(features: DataFrame) -> DataFrame:
    """Per plaza and requested date: candidates and the mean of every model
    input, with the change of each since the plaza's previous requested date.

    A sudden jump in a mean (say the share of tags seen the day before) flags a
    shift in traffic or a broken feed before it shows up in the scores. Means
    are taken per request with one aggregation; the per-plaza window then runs
    over one row per request, a table as small as the request list. The first
    requested date of a plaza has no previous date and null changes.
    """
    means = features.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("candidates"),
        *[F.avg(c).alias(f"{c}_mean") for c in MODEL_INPUTS],
    )
    w = Window.partitionBy("plaza").orderBy("perf_date")
    changes = [(F.col(f"{c}_mean") - F.lag(f"{c}_mean").over(w)).alias(f"{c}_change") for c in MODEL_INPUTS]
    return means.select(
        *REQUEST_KEY,
        F.lag("perf_date").over(w).alias("prev_perf_date"),
        "candidates",
        (F.col("candidates") - F.lag("candidates").over(w)).alias("candidates_change"),
        *[f"{c}_mean" for c in MODEL_INPUTS],
        *changes,
    )
