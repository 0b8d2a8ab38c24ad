"""The history filter over point-in-time visits: bounds are inclusive."""

import pytest

from tollsight.operators.visits import history


def test_history_bounds(spark):
    visits = spark.createDataFrame(
        [("T1", 0), ("T2", 1), ("T3", 90), ("T4", 91), ("T5", None)], "tag string, age int"
    )
    assert sorted(r["tag"] for r in history(visits).collect()) == ["T2", "T3", "T4"]
    assert sorted(r["tag"] for r in history(visits, 90).collect()) == ["T2", "T3"]
    with pytest.raises(ValueError):
        history(visits, 0)
