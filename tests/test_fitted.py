"""Fitted models never see held-out dates, and their cutoff comes from training rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from tollsight.operators.features import build_features
from tollsight.operators.model import fit_per_plaza
from tollsight.operators.scoring import score
from tollsight.plans.fitted import DEFAULT_CUTOFF, backtest, score_latest_with_fitted
from tollsight.sources.tables import Tables


def _dates(requests):
    dates = defaultdict(set)
    for r in requests.collect():
        dates[r["plaza"]].add(r["perf_date"])
    return {p: sorted(d) for p, d in dates.items()}


def _best_cutoff(rows):
    def f1(cut):
        tp = sum(r["txn_on_input_date"] == 1 and r["prob"] is not None and r["prob"] > cut for r in rows)
        fp = sum(r["txn_on_input_date"] == 0 and r["prob"] is not None and r["prob"] > cut for r in rows)
        return 2 * tp / (tp + fp + sum(r["txn_on_input_date"] == 1 for r in rows))

    return max({0.0} | {r["prob"] for r in rows if r["prob"] is not None}, key=lambda c: (f1(c), -c))


def test_backtest_and_latest_scores(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    dates = _dates(t.feature_requests)
    held = 1
    got = backtest(t.toll_txns, t.feature_requests, t.plaza_distances, held).collect()
    train = [(p, d) for p, ds in dates.items() for d in ds[:-held]]
    train = spark.createDataFrame(train, "plaza string, perf_date date")
    feats = build_features(t.toll_txns, train, t.plaza_distances)
    models = train.join(fit_per_plaza(feats).select("plaza", "betas"), "plaza").withColumn("cutoff", F.lit(DEFAULT_CUTOFF))
    scored = defaultdict(list)
    for r in score(feats, models).select("plaza", "txn_on_input_date", "prob").collect():
        scored[r["plaza"]].append(r)
    assert got and {(r["plaza"], r["perf_date"]) for r in got} == {(p, dates[p][-1]) for p in scored}
    for r in got:
        assert r["cutoff"] == _best_cutoff(scored[r["plaza"]])

    latest = score_latest_with_fitted(t.toll_txns, t.feature_requests, t.plaza_distances).select("plaza", "perf_date").distinct().collect()
    assert latest and all(r["perf_date"] == dates[r["plaza"]][-1] for r in latest)
