"""More streams fed in arriving batches with restarts; each ends at its batch result."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tollsight import schemas
from tollsight.operators import features as feat
from tollsight.operators.scoring import score_requests
from tollsight.sources.tables import read_table
from tollsight.streaming import jobs as streams
from tollsight.streaming.sources import stream_files
from tollsight.streaming.upsert import UpsertTable


def _arrivals(df, staged):
    """Split ``df`` into three staged Parquet folders."""
    parts = []
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    for k in range(3):
        path = os.path.join(staged, f"part{k}")
        ordered.where((F.col("_i") % 3) == k).drop("_i").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _run(spark, df, schema, tmp_path, name, start):
    """Feed the parts one at a time, restarting the stream from its checkpoint."""
    src = str(tmp_path / f"in_{name}")
    os.makedirs(src)
    out, ck = str(tmp_path / f"out_{name}"), str(tmp_path / f"ck_{name}")
    for i, part in enumerate(_arrivals(df, str(tmp_path / f"staged_{name}"))):
        os.rename(part, os.path.join(src, f"batch{i}"))
        start(stream_files(spark, src + "/*", schema), out, ck).awaitTermination()
    return out


def _same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_pass_state_and_labels_streams(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    txns = read_table(spark, folder, "toll_txns")
    reqs = read_table(spark, folder, "feature_requests")
    out = _run(spark, txns, schemas.TRANSACTIONS, tmp_path, "pass", streams.pass_state_stream)
    got = UpsertTable(out, ["plaza", "tag"]).current(spark).select("plaza", "tag", "pass_ts", "discount", "pass")
    latest = feat.latest_per_key(txns.where(F.col("discount") != "0"), ["plaza", "tag"], ["ts", "discount"], [])
    names = F.when(F.col("discount") == "1", "daily").when(F.col("discount") == "2", "monthly").when(
        F.col("discount") == "3", "local"
    ).otherwise("none")
    want = latest.select("plaza", "tag", F.col("ts").alias("pass_ts"), "discount", names.alias("pass"))
    assert _same(got, want)
    out = _run(
        spark, txns, schemas.TRANSACTIONS, tmp_path, "labels",
        lambda s, o, c: streams.request_labels_stream(s, reqs, o, c),
    )
    got = UpsertTable(out, schemas.FEATURE_KEY).current(spark).select(*schemas.FEATURE_KEY, "txn_on_input_date")
    assert _same(got, feat.visit_label(txns, reqs))


def test_labels_keep_no_row_per_request_in_state(spark, golden, tmp_path):
    golden["txns"].write.parquet(str(tmp_path / "in" / "batch"))
    stream = stream_files(spark, str(tmp_path / "in" / "*"), schemas.TRANSACTIONS)
    query = streams.request_labels_stream(stream, golden["feature_requests"], str(tmp_path / "out"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    table = UpsertTable(str(tmp_path / "out"), schemas.FEATURE_KEY).current(spark)
    assert _same(table, feat.visit_label(golden["txns"], golden["feature_requests"]))
    # A single batch is read back as it is.
    assert "Window" not in table._jdf.queryExecution().sparkPlan().toString()
