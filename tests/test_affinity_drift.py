"""Plaza affinity per tag and feature drift per plaza on small hand-worked tables."""

import datetime

import pytest

from tollsight import schemas
from tollsight.operators.profiling import tag_plaza_affinity
from tollsight.operators.summaries import request_feature_drift
from tollsight.schemas import MODEL_INPUTS

D = datetime.date
T = datetime.datetime

# An invented log; with a two-day window up to 2025-05-10 the current window is
# 05-09..05-10 and the prior one 05-07..05-08.
AFFINITY_LOG = [
    ("A", "P1", T(2025, 5, 7, 8, 0, 0)),
    ("A", "P1", T(2025, 5, 7, 8, 0, 0)),  # repeated row counts twice
    ("A", "P1", T(2025, 5, 8, 8, 0, 0)),
    ("A", "P2", T(2025, 5, 9, 0, 0, 0)),
    ("A", "P2", T(2025, 5, 10, 23, 59, 59)),
    ("A", "P1", T(2025, 5, 10, 12, 0, 0)),
    ("B", "P1", T(2025, 5, 8, 9, 0, 0)),
    ("C", "P3", T(2025, 5, 9, 9, 0, 0)),
    ("D", "P1", T(2025, 5, 6, 23, 59, 59)),  # before both windows
    ("D", "P1", T(2025, 5, 11, 0, 0, 0)),  # after as_of
    (None, "P1", T(2025, 5, 9, 7, 0, 0)),
]


def _log(spark):
    rows = [(tag, plaza, ts, 1, "0", "4", "") for tag, plaza, ts in AFFINITY_LOG]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def test_affinity_hand_worked(spark):
    out = tag_plaza_affinity(_log(spark), as_of=D(2025, 5, 10), window_days=2)
    got = {(r["tag"], r["plaza"]): r for r in out.collect()}
    assert set(got) == {("A", "P1"), ("A", "P2"), ("B", "P1"), ("C", "P3"), (None, "P1")}
    a1, a2 = got[("A", "P1")], got[("A", "P2")]
    assert (a1["trips"], a1["prior_trips"]) == (1, 3)
    assert a1["share"] == pytest.approx(1 / 3) and a1["prior_share"] == 1.0
    assert a1["share_change"] == pytest.approx(-2 / 3)
    assert (a2["trips"], a2["prior_trips"], a2["prior_share"]) == (2, 0, 0.0)
    assert a2["share_change"] == pytest.approx(2 / 3)
    b = got[("B", "P1")]
    assert (b["trips"], b["share"], b["prior_share"], b["share_change"]) == (0, None, 1.0, None)
    c = got[("C", "P3")]
    assert (c["trips"], c["share"], c["prior_trips"], c["prior_share"]) == (1, 1.0, 0, None)
    assert got[(None, "P1")]["share"] == 1.0


def test_affinity_defaults_to_last_log_day(spark):
    log = _log(spark)
    default = tag_plaza_affinity(log, window_days=2).collect()
    explicit = tag_plaza_affinity(log, as_of=D(2025, 5, 11), window_days=2).collect()
    assert sorted(map(tuple, default), key=repr) == sorted(map(tuple, explicit), key=repr)


def test_affinity_empty_log(spark):
    assert tag_plaza_affinity(_log(spark).limit(0)).count() == 0


def _features(spark, rows):
    ddl = "plaza string, perf_date date, tag string, " + ", ".join(f"{c} double" for c in MODEL_INPUTS)
    full = []
    for plaza, day, tag, values in rows:
        full.append((plaza, day, tag, *[values.get(c, 0.0) for c in MODEL_INPUTS]))
    return spark.createDataFrame(full, ddl)


def test_drift_hand_worked(spark):
    feats = _features(
        spark,
        [
            ("P1", D(2025, 5, 1), "A", {"nearer": 1.0, "same_state": 1.0}),
            ("P1", D(2025, 5, 1), "B", {"nearer": 0.0, "same_state": None}),
            ("P1", D(2025, 5, 3), "A", {"nearer": 1.0, "same_state": 0.0}),
            ("P1", D(2025, 5, 3), "B", {"nearer": 1.0, "same_state": 0.0}),
            ("P1", D(2025, 5, 3), "C", {"nearer": 0.0, "same_state": 1.0}),
            ("P2", D(2025, 5, 2), "A", {"dp": 4.0}),
        ],
    )
    got = {(r["plaza"], r["perf_date"]): r for r in request_feature_drift(feats).collect()}
    first, second, other = got[("P1", D(2025, 5, 1))], got[("P1", D(2025, 5, 3))], got[("P2", D(2025, 5, 2))]
    assert first["prev_perf_date"] is None and first["candidates_change"] is None
    assert first["nearer_mean"] == 0.5 and first["same_state_mean"] == 1.0
    assert first["nearer_change"] is None
    assert second["prev_perf_date"] == D(2025, 5, 1)
    assert (second["candidates"], second["candidates_change"]) == (3, 1)
    assert second["nearer_change"] == pytest.approx(2 / 3 - 0.5)
    assert second["same_state_change"] == pytest.approx(1 / 3 - 1.0)
    assert other["prev_perf_date"] is None and other["dp_mean"] == 4.0


def test_affinity_ignores_row_order_and_partitioning(spark, data_dir):
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{data_dir}/odd/toll_txns.parquet")
    shuffled = log.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    a = tag_plaza_affinity(log).collect()
    b = tag_plaza_affinity(shuffled).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
