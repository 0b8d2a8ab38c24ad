"""Validation of scoring requests: one model per (plaza, date) or a rejection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.schemas import N_COEFFICIENTS

OK = "ok"


def validate_score_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (plaza, perf_date) with a status.

    'conflict' when the pair's rows differ in betas or cutoff; else
    'short_model' when betas has fewer than 16 values or a null among the first
    16; else 'no_cutoff' when cutoff is null; else 'ok'. Identical repeats
    collapse. Only 'ok' rows carry betas (the first 16) and a cutoff.
    """
    g = requests.groupBy("plaza", "perf_date").agg(
        F.collect_set(F.struct("betas", "cutoff")).alias("_models")
    )
    model = F.col("_models")[0]
    betas = model["betas"]
    first = F.slice(betas, 1, N_COEFFICIENTS)
    short = (
        betas.isNull()
        | (F.size(betas) < N_COEFFICIENTS)
        | F.exists(first, lambda b: b.isNull())
    )
    status = (
        F.when(F.size("_models") > 1, F.lit("conflict"))
        .when(short, F.lit("short_model"))
        .when(model["cutoff"].isNull(), F.lit("no_cutoff"))
        .otherwise(F.lit(OK))
    )
    out = g.withColumn("status", status)
    is_ok = F.col("status") == OK
    return out.select(
        "plaza",
        "perf_date",
        "status",
        F.when(is_ok, first).alias("betas"),
        F.when(is_ok, model["cutoff"]).alias("cutoff"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """The requests that may be scored: (plaza, perf_date, betas, cutoff)."""
    v = validate_score_requests(requests)
    return v.where(F.col("status") == OK).select("plaza", "perf_date", "betas", "cutoff")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """The requests that will not be scored, with the reason."""
    v = validate_score_requests(requests)
    return v.where(F.col("status") != OK).select("plaza", "perf_date", "status")
