"""Jobs that fit per-plaza models from features and use them.

backtest: fit on each plaza's earlier request dates, choose the f1-best cutoff
on those same training rows, then report quality on its later dates.
score_with_fitted_model: score each plaza's latest requested date with the
coefficients fitted on all its feature requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.operators.evaluation import best_f1_cutoff, confusion_counts, ratio_columns, roc_auc
from tollsight.operators.model import fit_per_plaza
from tollsight.operators.scoring import score
from tollsight.operators.visits import request_keys
from tollsight.plans.jobs import features_for
from tollsight.runtime import sized_broadcast, stored
from tollsight.schemas import REQUEST_KEY

HOLDOUT_DATES = 7
DEFAULT_CUTOFF = 0.5


def split_by_date(keys: DataFrame, holdout_dates: int = HOLDOUT_DATES) -> tuple[DataFrame, DataFrame]:
    """(train, test) request keys: each plaza's last ``holdout_dates`` requested
    dates are held out; the earlier ones train."""
    w = Window.partitionBy("plaza").orderBy(F.col("perf_date").desc())
    ranked = keys.withColumn("_r", F.dense_rank().over(w))
    test = ranked.where(F.col("_r") <= holdout_dates).select(*REQUEST_KEY)
    train = ranked.where(F.col("_r") > holdout_dates).select(*REQUEST_KEY)
    return train, test


def backtest(
    txns: DataFrame, feature_requests: DataFrame, distances: DataFrame, holdout_dates: int = HOLDOUT_DATES
) -> DataFrame:
    """Per held-out request: the training cutoff, confusion counts, ratios and AUC."""
    keys = request_keys(feature_requests)
    train_keys, test_keys = split_by_date(keys, holdout_dates)
    feats = stored(features_for(txns, keys, distances, with_last_seen=False))
    train = feats.join(sized_broadcast(train_keys), REQUEST_KEY, "left_semi")
    test = feats.join(sized_broadcast(test_keys), REQUEST_KEY, "left_semi")
    fitted = fit_per_plaza(train)
    # The f1-best cutoff over all of a plaza's training rows.
    train_models = train_keys.join(fitted.select("plaza", "betas"), "plaza").withColumn("cutoff", F.lit(DEFAULT_CUTOFF))
    train_scored = score(train, train_models).withColumn("perf_date", F.lit(None).cast("date"))
    cut = best_f1_cutoff(train_scored).select("plaza", F.coalesce("cutoff", F.lit(DEFAULT_CUTOFF)).alias("cutoff"))
    test_models = test_keys.join(fitted.select("plaza", "betas"), "plaza").join(cut, "plaza")
    scored = score(test, test_models)
    counts = confusion_counts(scored)
    auc = roc_auc(scored).select(*REQUEST_KEY, "positives", "negatives", "auc")
    out = counts.join(test_models.select(*REQUEST_KEY, "cutoff"), REQUEST_KEY).join(auc, REQUEST_KEY, "left")
    return out.select(
        *REQUEST_KEY, "cutoff", "positives", "negatives", "tn", "tp", "fp", "fn", *ratio_columns(), "auc"
    )


def score_latest_with_fitted(
    txns: DataFrame, feature_requests: DataFrame, distances: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Scores of each plaza's latest requested date under its fitted model."""
    keys = request_keys(feature_requests)
    feats = stored(features_for(txns, keys, distances, with_last_seen=False))
    fitted = fit_per_plaza(feats)
    latest = keys.groupBy("plaza").agg(F.max("perf_date").alias("perf_date"))
    models = latest.join(fitted.select("plaza", "betas"), "plaza").withColumn("cutoff", F.lit(cutoff))
    return score(feats.join(sized_broadcast(latest), REQUEST_KEY, "left_semi"), models)
