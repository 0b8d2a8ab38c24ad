"""Edge cases of ties, cleared passes, null states, repeated distances and empty plazas.

All rows are invented for the test.
"""

import datetime

from tollsight import schemas
from tollsight.operators import evaluation as ev
from tollsight.operators import features as feat
from tollsight.operators import scoring as sc

D = datetime.date(2018, 10, 1)
BETAS = [0.1] * 16


def _ts(s):
    return datetime.datetime.fromisoformat(s)


def test_edge_cases(spark):
    rows = [
        # Tie on time at two plazas on the day before: the greater plaza wins.
        ("T1", "8001", _ts("2018-09-20 08:00:00"), 1, "0", "4", "1"),
        ("T1", "8002", _ts("2018-09-30 10:00:00"), 1, "0", "4", "2"),
        ("T1", "8004", _ts("2018-09-30 10:00:00"), 1, "0", "4", "3"),
        # A monthly pass, then a later blank code: no pass flag.
        ("T2", "8001", _ts("2018-09-10 08:00:00"), 1, "2", "4", "4"),
        ("T2", "8001", _ts("2018-09-12 08:00:00"), 1, "", "4", "5"),
        # History with same_state 1 and null: two rows, one with a null score.
        ("T3", "8001", _ts("2018-09-25 08:00:00"), 1, "0", "4", "6"),
        ("T3", "8001", _ts("2018-09-26 08:00:00"), None, "0", "4", "7"),
    ]
    txns = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    dist = spark.createDataFrame(
        [("8001", "8004", 100.0), ("8001", "8004", 100.0), ("8001", "8002", 2000.0)], schemas.DISTANCES
    )
    reqs = spark.createDataFrame(
        [("8001", D, BETAS, 0.5), ("9999", D, BETAS, 0.5)], schemas.SCORE_REQUESTS
    )
    scored = sc.score_requests(txns, reqs, dist).collect()
    by_tag = {}
    for r in scored:
        by_tag.setdefault(r["tag"], []).append(r)
    # T1: previous plaza 8004 (tie broken by plaza text), distance row repeated twice.
    assert len(by_tag["T1"]) == 2 and all(r["nearer"] == 1 for r in by_tag["T1"])
    assert [r["prev1"] for r in by_tag["T1"]] == [0, 0]
    # T2: the blank code after the monthly pass clears it.
    (t2,) = by_tag["T2"]
    assert (t2["daily_pass"], t2["monthly_pass"], t2["local"]) == (0, 0, 0)
    # T3: two rows, the null one unscored and never predicted.
    t3 = sorted(by_tag["T3"], key=lambda r: (r["same_state"] is None, r["same_state"]))
    assert [r["same_state"] for r in t3] == [1, None]
    assert t3[1]["z"] is None and t3[1]["prob"] is None and t3[1]["event"] == 0
    last = {r["tag"]: r for r in feat.last_seen(txns, reqs).collect()}
    assert last["T1"]["last_plaza"] == "8004"
    # The plaza without transactions: no scores, a report row with zero counts and null ratios.
    exits = txns.select("tag", "plaza", "ts")
    rep = {r["plaza"]: r for r in ev.performance_report(sc.score_requests(txns, reqs, dist), exits, reqs).collect()}
    empty = rep["9999"]
    assert (empty["tn"], empty["tp"], empty["fp"], empty["fn"], empty["actual_visitors"]) == (0, 0, 0, 0, 0)
    assert empty["accuracy"] is None and empty["f1"] is None
