"""Feature plans give the same rows when the requests are too many to broadcast."""

from collections import Counter

from tollsight import runtime
from tollsight.operators import features


def test_features_without_broadcast(spark, golden, monkeypatch):
    inputs = golden["txns"], golden["feature_requests"], golden["distances"]
    want = Counter(map(tuple, features.features_with_last_seen(*inputs).collect()))
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = features.features_with_last_seen(*inputs)
        assert Counter(map(tuple, got.collect())) == want
        plan = got._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "hashpartitioning(_rq_plaza" in line]
        assert exchanges and all("_part" in line for line in exchanges)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
