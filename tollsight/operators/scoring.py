"""Logistic scoring of the feature table with each request's own model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.functions import flag
from tollsight.operators.features import assemble
from tollsight.operators.requests import valid_requests
from tollsight.operators.visits import request_keys, scan_bounds
from tollsight.operators.features import daily_summary
from tollsight.runtime import sized_broadcast
from tollsight.schemas import FEATURE_COLUMNS, MODEL_INPUTS, REQUEST_KEY


def linear_term(betas: str = "betas"):
    """z = b0 + b1*nearer + ... + b15*local, summed left to right, unrounded.

    A null input (same_state of a tag first seen on the date) gives null.
    """
    b = F.col(betas)
    z = b[0]
    for i, name in enumerate(MODEL_INPUTS, start=1):
        z = z + b[i] * F.col(name)
    return z


def probability(z: str = "z"):
    """1 / (1 + e^-z), rounded half to even to 4 places; null stays null."""
    return F.bround(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(z))), 4)


def event_column(prob: str = "prob", cutoff: str = "cutoff"):
    """1 when the rounded probability is strictly above the cutoff, else 0
    (also for a null probability)."""
    return flag(F.col(prob) > F.col(cutoff))


def linear_score(features: DataFrame, models: DataFrame) -> DataFrame:
    """Apply each request's coefficients to its own feature rows (adds z)."""
    m = sized_broadcast(models.select(*REQUEST_KEY, "betas", "cutoff"))
    return features.join(m, REQUEST_KEY).withColumn("z", linear_term())


def visit_probability(scored: DataFrame) -> DataFrame:
    """Adds ``prob`` to rows carrying ``z``."""
    return scored.withColumn("prob", probability())


def classify(scored: DataFrame) -> DataFrame:
    """Adds ``event`` to rows carrying ``prob`` and their request's ``cutoff``."""
    return scored.withColumn("event", event_column())


def score(features: DataFrame, models: DataFrame) -> DataFrame:
    """Feature rows with z, prob and event under each request's model."""
    s = linear_score(features, models)
    s = classify(visit_probability(s))
    return s.select(*FEATURE_COLUMNS, "z", "prob", "event")


def score_requests(txns: DataFrame, requests: DataFrame, distances: DataFrame) -> DataFrame:
    """Build features for every valid scoring request and score them in one plan."""
    models = valid_requests(requests)
    keys = request_keys(models)
    daily = daily_summary(scan_bounds(txns, keys, "day before"))
    return score(assemble(daily, keys, distances), models)
