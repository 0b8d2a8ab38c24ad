"""Sketch-based queries stay within their promised bounds of the exact answer."""

from pyspark.sql import functions as F

from tollsight.operators import approx
from tollsight.sources.tables import read_table


def test_distinct_visitors_within_bound(spark, data_dir):
    txns = read_table(spark, f"{data_dir}/odd", "toll_txns")
    est = approx.approx_distinct_visitors(txns)
    exact = txns.groupBy("plaza", F.to_date("ts").alias("day")).agg(F.countDistinct("tag").alias("n"))
    j = est.join(exact, ["plaza", "day"], "full")
    assert j.where(F.col("n").isNull() | F.col("tags_est").isNull()).count() == 0
    assert j.where(F.abs(F.col("tags_est") - F.col("n")) > 0.05 * F.col("n") + 1).count() == 0


def test_gap_quantiles_rank_bound(spark, data_dir):
    txns = read_table(spark, f"{data_dir}/sf0.01", "toll_txns")
    q = {r["plaza"]: r for r in approx.approx_visit_gap_quantiles(txns).collect()}
    gaps = {}
    for r in approx.visit_gaps(txns).collect():
        gaps.setdefault(r["plaza"], []).append(r["gap"])
    assert set(q) == set(gaps)
    for plaza, values in gaps.items():
        values.sort()
        n = len(values)
        assert q[plaza]["gaps"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[plaza][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (plaza, col)


def test_heavy_tags_bounds(spark, data_dir):
    txns = read_table(spark, f"{data_dir}/odd", "toll_txns")
    got = {(r["plaza"], r["tag"]): r["rows_est"] for r in approx.approx_heavy_tags(txns).collect()}
    per = txns.groupBy("plaza", "tag").count()
    tot = per.groupBy("plaza").agg(F.sum("count").alias("t"))
    rows = per.join(tot, "plaza").collect()
    for r in rows:
        share = r["count"] / r["t"]
        key = (r["plaza"], r["tag"])
        if share >= 0.01:
            assert key in got and abs(got[key] - r["count"]) <= 0.001 * r["t"]
        if share < 0.009:
            assert key not in got
