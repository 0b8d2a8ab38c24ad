"""Every query of the library as a function of (spark, folder of tables).

A folder holds the tables as ``<name>.parquet``: toll_txns, txn_lines,
plaza_exits, plaza_distances, score_requests and feature_requests. Jobs that
save files write them into a fresh folder under the session's shared
checkpoint folder and return what they saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollsight.operators import approx, evaluation, features, model, profiling, requests, scoring, shifts, summaries
from tollsight.operators import distances as roads
from tollsight.operators import visits as visits_ops
from tollsight.plans import fitted, forecast, summary
from tollsight.runtime import new_run_dir
from tollsight.schemas import FEATURE_COLUMNS, FEATURE_KEY, REQUEST_KEY, SCORE_COLUMNS
from tollsight.streaming import jobs as streams
from tollsight.streaming.sources import stream_table
from tollsight.streaming.upsert import AppendTable, UpsertTable
from tollsight.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- visits and features


def visits_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits_ops.visits_as_of(t.toll_txns, t.feature_requests)


def visit_history(spark: SparkSession, folder: str, lookback_days: int | None = None) -> DataFrame:
    t = _t(spark, folder)
    return visits_ops.visit_history(t.toll_txns, t.feature_requests, lookback_days)


def visit_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.visit_days(t.toll_txns, t.feature_requests)


def candidate_tags(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.candidate_tags(t.toll_txns, t.feature_requests)


def visit_label(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.visit_label(t.toll_txns, t.feature_requests)


def visit_density(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.visit_density(t.toll_txns, t.feature_requests)


def recent_visit_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.recent_visit_flags(t.toll_txns, t.feature_requests)


def latest_txn_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    return features.latest_txn_per_tag(_t(spark, folder).toll_txns)


def previous_day_plaza(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.previous_day_plaza(t.toll_txns, t.feature_requests)


def distance_bands(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.distance_bands(t.toll_txns, t.feature_requests, t.plaza_distances)


def same_state_values(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.same_state_values(t.toll_txns, t.feature_requests)


def repeat_trip_flag(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.repeat_trip_flag(t.toll_txns, t.feature_requests)


def repeat_trip_flag_compat(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.repeat_trip_flag(t.toll_txns, t.feature_requests, compat=True)


def pass_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.pass_flags(t.toll_txns, t.feature_requests)


def last_seen(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.last_seen(t.toll_txns, t.feature_requests)


def last_seen_compat(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.last_seen(t.toll_txns, t.feature_requests, compat=True)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.build_features(t.toll_txns, t.feature_requests, t.plaza_distances)


def features_with_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return features.features_with_last_seen(t.toll_txns, t.feature_requests, t.plaza_distances)


# ---------------------------------------------------------------- scoring


def validate_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.validate_score_requests(_t(spark, folder).score_requests)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return scoring.score_requests(t.toll_txns, t.score_requests, t.plaza_distances)


def linear_score(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(*FEATURE_COLUMNS, "z")


def visit_probability(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(*FEATURE_COLUMNS, "z", "prob")


def classify_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return requests.valid_requests(_t(spark, folder).score_requests)


def actual_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.actual_visitors(_t(spark, folder).plaza_exits, _valid(spark, folder))


def actuals_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.exits_for_requests(_t(spark, folder).plaza_exits, _valid(spark, folder))


def predicted_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.predicted_visitors(_scored(spark, folder), _valid(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(_scored(spark, folder), _valid(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_metrics(_scored(spark, folder), _valid(spark, folder))


def performance_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return evaluation.performance_report(_scored(spark, folder), t.plaza_exits, _valid(spark, folder))


def cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.cutoff_sweep(_scored(spark, folder), _valid(spark, folder))


def best_f1_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.best_f1_cutoff(_scored(spark, folder))


def roc_auc_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc(_scored(spark, folder))


def top_likely_visitors(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return evaluation.top_likely_visitors(_scored(spark, folder), k)


def calibration_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.calibration_by_band(_scored(spark, folder))


# ---------------------------------------------------------------- jobs


# ---------------------------------------------------------------- feed


def keep_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary of visits after it took in the feed."""
    t = _t(spark, folder)
    path, log_dir = new_run_dir(spark, "summary"), new_run_dir(spark, "log")
    summary.write_summary(t.toll_txns, path)
    kept = summary.keep_summary(spark, t.toll_txns, log_dir, t.txn_lines, "txn_lines", path)
    states = F.transform(F.sort_array("states"), lambda s: s["same_state"])
    return kept.select("plaza", "tag", "day", "trips", "last_ts", states.alias("same_states"), F.col("pass_txn.discount").alias("last_discount"))


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Who will probably pass each modelled plaza on the day after the feed."""
    t = _t(spark, folder)
    log_dir, out = new_run_dir(spark, "log"), new_run_dir(spark, "forecast")
    return forecast.forecast_next_day(spark, t.toll_txns, log_dir, t.txn_lines, "txn_lines", t.score_requests, t.plaza_distances, out)


# ---------------------------------------------------------------- profiles


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_visitors(_t(spark, folder).toll_txns)


def approx_visit_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_visit_gap_quantiles(_t(spark, folder).toll_txns)


def approx_heavy_tags(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_tags(_t(spark, folder).toll_txns)


def distance_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return profiling.distance_audit(t.plaza_distances, t.toll_txns)


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.log_quality_report(_t(spark, folder).toll_txns)


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_transactions(_t(spark, folder).toll_txns)


def daily_plaza_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.daily_plaza_traffic(_t(spark, folder).toll_txns)


def hourly_plaza_load(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.hourly_plaza_load(_t(spark, folder).toll_txns)


def previous_day_flows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.previous_day_flows(_t(spark, folder).toll_txns)


def exits_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return profiling.exits_log_reconciliation(t.plaza_exits, t.toll_txns)


def tag_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.tag_activity_summary(_t(spark, folder).toll_txns)


def candidate_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summaries.candidate_mix(t.toll_txns, t.feature_requests)


def feature_profile_per_request(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    rows = features.build_features(t.toll_txns, t.feature_requests, t.plaza_distances, mark_first=True)
    return summaries.feature_profile(rows)


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.request_feature_drift(build_features(spark, folder))


def tag_plaza_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.tag_plaza_affinity(_t(spark, folder).toll_txns)


def complete_distances(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return roads.complete_distances(t.plaza_distances, t.toll_txns)


def plaza_traffic_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.plaza_traffic_shifts(_t(spark, folder).toll_txns)


# ---------------------------------------------------------------- streaming


def _run_stream(spark: SparkSession, purpose: str, start) -> str:
    """Run a streaming job over everything available, then stop; return its folder."""
    out = new_run_dir(spark, purpose)
    q = start(out, f"{out}/_checkpoint")
    q.awaitTermination()
    return out


def stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = stream_table(spark, folder, "txn_lines")
    out = _run_stream(spark, "stream-ingest", lambda o, c: streams.ingest_lines_stream(lines, o, c))
    return AppendTable(f"{out}/rows").read(spark)


def stream_daily_plaza_visitors(spark: SparkSession, folder: str) -> DataFrame:
    txns = stream_table(spark, folder, "toll_txns")
    out = _run_stream(spark, "stream-visitors", lambda o, c: streams.daily_plaza_visitors_stream(txns, o, c))
    return UpsertTable(out, ["plaza", "day"]).current(spark).select("plaza", "day", "tags")


def stream_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    txns = stream_table(spark, folder, "toll_txns")
    out = _run_stream(spark, "stream-last-seen", lambda o, c: streams.last_seen_stream(txns, o, c))
    return UpsertTable(out, ["tag"]).current(spark).select("tag", "last_plaza", "last_ts", "rows")


def stream_actual_visitors(spark: SparkSession, folder: str) -> DataFrame:
    exits = stream_table(spark, folder, "plaza_exits")
    out = _run_stream(spark, "stream-exits", lambda o, c: streams.actual_visitors_stream(exits, o, c))
    return UpsertTable(out, ["plaza", "day"]).current(spark).select("plaza", "day", "actual_visitors")


def stream_pass_state(spark: SparkSession, folder: str) -> DataFrame:
    txns = stream_table(spark, folder, "toll_txns")
    out = _run_stream(spark, "stream-pass", lambda o, c: streams.pass_state_stream(txns, o, c))
    return UpsertTable(out, ["plaza", "tag"]).current(spark).select("plaza", "tag", "pass_ts", "discount", "pass")


def stream_request_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    txns = stream_table(spark, folder, "toll_txns")
    out = _run_stream(
        spark, "stream-labels", lambda o, c: streams.request_labels_stream(txns, t.feature_requests, o, c)
    )
    return UpsertTable(out, FEATURE_KEY).current(spark).select(*FEATURE_KEY, "txn_on_input_date")


# ---------------------------------------------------------------- model


def fit_visit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-plaza coefficients fitted on the features of every feature request."""
    return model.fit_per_plaza(build_features(spark, folder))


def backtest_fitted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of per-plaza models on each plaza's last requested dates, fitted
    on its earlier ones."""
    t = _t(spark, folder)
    return fitted.backtest(t.toll_txns, t.feature_requests, t.plaza_distances)


def score_with_fitted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each plaza's latest requested date under its fitted model."""
    t = _t(spark, folder)
    return fitted.score_latest_with_fitted(t.toll_txns, t.feature_requests, t.plaza_distances)
