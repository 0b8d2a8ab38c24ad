"""Routes, companions, misread tags, distances and shifts against plain loops. All logs are made up for the tests."""

import datetime
import math
import random
from tollsight.operators.distances import complete_distances
from tollsight.operators.shifts import plaza_traffic_shifts

START = datetime.datetime(2025, 1, 1)
LOG = "tag string, plaza string, ts timestamp_ntz, same_state int"


def log(spark, passages):
    rows = [(*p, 1) for p in passages]
    return spark.createDataFrame([*rows, *rows[:50]], LOG)


def some_passages(seed, n, days, tags, plazas, step=30):
    draw = random.Random(seed)
    at = lambda: START + datetime.timedelta(seconds=step * draw.randrange(days * 86400 // step))
    return {(draw.choice(tags), draw.choice(plazas), at()) for _ in range(n)}


def test_distances_equal_floyd_warshall(spark):
    draw = random.Random(5)
    names = [f"{i:02}" for i in range(14)]
    roads = [(a, b, draw.choice([1.5, 7.25, 40.0, 500.0])) for a in names[:12] for b in names[:11] if draw.random() < 0.2]
    roads += [*roads[:9], (*roads[0][:2], 900.0), ("00", "12", None), ("12", "00", -1.0), ("12", "01", float("nan"))]
    names = sorted({"00", "13"} | {p for a, b, _ in roads for p in (a, b)})
    known = {}
    for a, b, d in roads:
        if d is not None and d >= 0:
            known[a, b] = min(d, known.get((a, b), d))
    best = dict(known)
    for k in names:
        for a in names:
            for b in names:
                best[a, b] = min(best.get((a, b), math.inf), best.get((a, k), math.inf) + best.get((k, b), math.inf))
    want = []
    for a in names:
        for b in names:
            source = "table" if (a, b) in known else "self" if a == b else "route" if best[a, b] < math.inf else "none"
            want.append((a, b, {"table": known.get((a, b)), "self": 0.0, "route": best[a, b], "none": None}[source], source))
    table = spark.createDataFrame(roads, "from_plaza string, to_plaza string, distance float")
    found = complete_distances(table, log(spark, [("T", "13", START), ("T", "00", START)])).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {s for *_, s in want} == {"table", "self", "route", "none"}


def test_shifts_are_found_where_they_are(spark):
    """Plaza A gains visitors for good on day 60, B loses them, C keeps its weekly rhythm, D is new."""
    passages = []
    for day in range(100):
        weekday = 30 + 20 * (day % 7 == 5)
        visitors = {"A": weekday + 25 * (day >= 60), "B": weekday - 20 * (day >= 60), "C": weekday, "D": 9 * (day >= 90)}
        passages += [(f"T{i}", p, START + datetime.timedelta(days=day, minutes=i)) for p, n in visitors.items() for i in range(n)]
    found = plaza_traffic_shifts(log(spark, passages)).collect()
    first = {r.plaza: r for r in sorted(found, key=lambda r: r.day, reverse=True)}
    changed = (START + datetime.timedelta(days=60)).date()
    assert {p: r.direction for p, r in first.items()} == {"A": "rise", "B": "fall", "D": "rise"}
    assert first["A"].since == first["B"].since == changed and (first["A"].day - changed).days < 7
    up, at = 0.0, 60
    while up <= 8:
        now = 55 + 20 * (at % 7 == 5)
        up += (now - (now - 25)) / math.sqrt((2 * now - 25) / 2) - 0.5
        at += 1
    assert (first["A"].day - START.date()).days == at - 1 and math.isclose(first["A"].score, up)
