"""Golden values for the invented log of conftest.py, worked out by hand."""

import datetime

import pytest

from tollsight.operators import features as feat
from tollsight.operators import evaluation as ev
from tollsight.operators import scoring as sc
from tests.conftest import GOLDEN_BETAS, GOLDEN_DATE
from tollsight import schemas

# tag: label, nearer, distant, dp, dplog, prev1..7, same_state, passes, z, prob, event
EXPECTED = [
    ("77", 0, 0, 0, 0.0333333, -1.4771217, "0000000", 0, "000", -1.87646991, 0.1328, 0),
    ("TA", 1, 1, 0, 0.4285714, -0.3679768, "1100001", 1, "010", 2.54674976, 0.9274, 1),
    ("TB", 1, 0, 0, 0.0, 0.0, "0000000", None, "000", None, None, 0),
    ("TC", 0, 0, 1, 0.0111111, -1.9542429, "0000000", 0, "001", -2.01405067, 0.1177, 0),
    ("TD", 0, 0, 0, 0.0, 0.0, "0000000", 0, "100", -0.95, 0.2789, 0),
    ("TE", 0, 0, 0, 0.25, -0.60206, "1000000", 0, "000", -0.480618, 0.3821, 0),
    ("TE", 0, 0, 0, 0.25, -0.60206, "1000000", 1, "000", -0.030618, 0.4923, 0),
    ("TG", 0, 0, 0, 1.0, 0.0, "1000000", 0, "000", 1.2, 0.7685, 1),
    ("TH", 1, 0, 0, 0.6666667, -0.1760912, "0011110", 1, "000", 0.93050604, 0.7172, 1),
]

REPEAT = {"77": (0, 1), "TA": (1, 0), "TB": (0, 0), "TC": (1, 0), "TD": (0, 0), "TE": (1, 0), "TG": (0, 0), "TH": (1, 0)}
LAST_SEEN = {
    "77": ("8001", "2018-09-01 12:00:00"),
    "TA": ("8001", "2018-09-30 18:00:00"),
    "TB": (None, None),
    "TC": ("8004", "2018-09-30 23:59:59"),
    "TD": ("8001", "2018-06-01 12:00:00"),
    "TE": ("8002", "2018-09-30 20:00:00"),
    "TG": ("8005", "2018-09-30 21:00:00"),
    "TH": ("8003", "2018-09-30 09:00:00"),
}


def _key(r):
    return (r["tag"], -1 if r["same_state"] is None else r["same_state"])


def test_scores_match_golden(golden):
    scored = sc.score_requests(golden["txns"], golden["score_requests"], golden["distances"])
    rows = sorted(scored.collect(), key=_key)
    assert len(rows) == len(EXPECTED)
    for r, e in zip(rows, EXPECTED):
        tag, label, nearer, distant, dp, dplog, prev, ss, passes, z, prob, event = e
        assert r["tag"] == tag
        assert r["plaza"] == "8001" and r["perf_date"] == GOLDEN_DATE
        assert r["txn_on_input_date"] == label
        assert (r["nearer"], r["distant"]) == (nearer, distant), tag
        assert r["dp"] == dp and r["dplog"] == dplog, tag
        assert "".join(str(r[f"prev{n}"]) for n in range(1, 8)) == prev, tag
        assert r["same_state"] == ss
        assert f'{r["daily_pass"]}{r["monthly_pass"]}{r["local"]}' == passes, tag
        if z is None:
            assert r["z"] is None and r["prob"] is None
        else:
            assert r["z"] == pytest.approx(z, abs=1e-8), tag
            assert r["prob"] == prob, tag
        assert r["event"] == event, tag


def test_repeat_flag_both_modes(golden):
    plain = {r["tag"]: r["repeat_trip"] for r in feat.repeat_trip_flag(golden["txns"], golden["feature_requests"]).collect()}
    compat = {r["tag"]: r["repeat_trip"] for r in feat.repeat_trip_flag(golden["txns"], golden["feature_requests"], compat=True).collect()}
    assert plain == {t: v[0] for t, v in REPEAT.items()}
    assert compat == {t: v[1] for t, v in REPEAT.items()}


def test_last_seen_both_modes(golden):
    rows = {r["tag"]: r for r in feat.last_seen(golden["txns"], golden["feature_requests"]).collect()}
    assert set(rows) == set(LAST_SEEN)
    for tag, (plaza, ts) in LAST_SEEN.items():
        assert rows[tag]["last_plaza"] == plaza
        assert (rows[tag]["last_ts"] and str(rows[tag]["last_ts"])) == ts
    compat = {r["tag"]: r for r in feat.last_seen(golden["txns"], golden["feature_requests"], compat=True).collect()}
    changed = {t for t in LAST_SEEN if (compat[t]["last_plaza"], compat[t]["last_ts"] and str(compat[t]["last_ts"])) != LAST_SEEN[t]}
    assert changed == {"TD"}
    assert compat["TD"]["last_plaza"] == "8002"
    assert str(compat["TD"]["last_ts"]) == "2018-10-05 12:00:00"


@pytest.mark.parametrize(
    "cutoff,expected",
    [
        (0.5, (3, 3, 5, 2, 1, 1, 0.77777, 1.16666, 0.66666, 0.16666, 0.66666, 0.66666)),
        (0.3821, (3, 4, 4, 2, 2, 1, 0.66666, 0.85714, 0.66666, 0.33333, 0.5, 0.57142)),
        (0.99, (3, 0, 6, 0, 0, 3, 0.66666, 2.0, 0.0, 0.0, None, 0.0)),
    ],
)
def test_report_golden(spark, golden, cutoff, expected):
    req = spark.createDataFrame([("8001", GOLDEN_DATE, GOLDEN_BETAS, cutoff)], schemas.SCORE_REQUESTS)
    scored = sc.score_requests(golden["txns"], req, golden["distances"])
    exits = golden["txns"].select("tag", "plaza", "ts")
    rep = ev.performance_report(scored, exits, req).collect()
    assert len(rep) == 1
    got = tuple(rep[0])[2:]
    assert got == expected
