"""Laws of the feature build and checks of its physical plan."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from tollsight import schemas
from tollsight.operators import features as feat
from tollsight.operators import scoring as sc
from tollsight.sources.tables import read_table


def _tables(spark, data_dir, scale="sf0.001"):
    folder = f"{data_dir}/{scale}"
    return (
        read_table(spark, folder, "toll_txns"),
        read_table(spark, folder, "feature_requests"),
        read_table(spark, folder, "plaza_distances"),
    )


def test_batch_equals_union_of_single_requests(spark, data_dir):
    txns, reqs, dist = _tables(spark, data_dir)
    keys = reqs.select("plaza", "perf_date").distinct().orderBy("plaza", "perf_date").collect()[:6]
    batch = feat.build_features(txns, spark.createDataFrame(keys, schemas.FEATURE_REQUESTS), dist)
    singles = None
    for k in keys:
        one = feat.build_features(txns, spark.createDataFrame([k], schemas.FEATURE_REQUESTS), dist)
        singles = one if singles is None else singles.unionByName(one)
    assert batch.exceptAll(singles).count() == 0 and singles.exceptAll(batch).count() == 0


def test_rows_after_the_date_change_nothing(spark, data_dir):
    txns, reqs, dist = _tables(spark, data_dir)
    first = reqs.agg(F.min("perf_date")).first()[0]
    early = reqs.where(F.col("perf_date") == first)
    base = feat.features_with_last_seen(txns, early, dist)
    # Invented later passages of every tag, all dated after the requested date.
    later = txns.withColumn("ts", F.col("ts") + F.expr("INTERVAL 400 DAYS")).withColumn("discount", F.lit("9"))
    more = feat.features_with_last_seen(txns.unionByName(later), early, dist)
    assert base.exceptAll(more).count() == 0 and more.exceptAll(base).count() == 0


def test_row_order_and_partitioning_change_nothing(spark, data_dir):
    txns, reqs, dist = _tables(spark, data_dir)
    a = feat.build_features(txns, reqs, dist)
    shuffled = txns.repartition(7).orderBy(F.rand(3))
    b = feat.build_features(shuffled, reqs, dist)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plan_has_no_python_and_fixed_scan_count(spark, data_dir):
    txns, reqs, dist = _tables(spark, data_dir)
    req_rows = reqs.distinct().collect()

    def scans(n):
        r = spark.createDataFrame(req_rows[:n], schemas.FEATURE_REQUESTS)
        plan = feat.features_with_last_seen(txns, r, dist)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
        return plan.count("toll_txns.parquet")

    assert scans(1) == scans(len(req_rows))


def test_candidate_rows_are_neither_shuffled_nor_sorted(spark, data_dir):
    txns, reqs, dist = _tables(spark, data_dir)
    for build in (feat.build_features, feat.features_with_last_seen):
        plan = build(txns, reqs, dist)._jdf.queryExecution().sparkPlan().toString()
        # Above the step that makes a row for each requested date, from the plan's last step down.
        after, made, _ = plan.partition("Generate explode(filter(_dates")
        assert made and "Join" in after
        assert not any(step in after for step in ("Aggregate", "Window", "Sort", "Exchange hash"))


def test_confusion_laws(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    txns = read_table(spark, folder, "toll_txns")
    sreq = read_table(spark, folder, "score_requests")
    dist = read_table(spark, folder, "plaza_distances")
    from tollsight.operators import evaluation as ev
    from tollsight.operators.requests import valid_requests

    scored = sc.score_requests(txns, sreq, dist)
    rep = ev.performance_report(scored, read_table(spark, folder, "plaza_exits"), valid_requests(sreq))
    rows = scored.groupBy("plaza", "perf_date").count()
    j = rep.join(rows, ["plaza", "perf_date"], "left").fillna(0, ["count"])
    assert j.where(F.col("tn") + F.col("tp") + F.col("fp") + F.col("fn") != F.col("count")).count() == 0
    assert j.where(F.col("predicted_visitors") != F.col("tp") + F.col("fp")).count() == 0
    flags = scored.where(
        (F.col("daily_pass") + F.col("monthly_pass") + F.col("local") > 1) | (F.col("nearer") + F.col("distant") > 1)
    )
    assert flags.count() == 0


def test_last_seen_join_equals_fused_window(spark, data_dir):
    txns, reqs, dist = _tables(spark, data_dir)
    joined = feat.with_last_seen(feat.build_features(txns, reqs, dist), feat.last_seen(txns, reqs))
    fused = feat.features_with_last_seen(txns, reqs, dist)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, fused.collect()))
