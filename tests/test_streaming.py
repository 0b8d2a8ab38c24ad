"""Streams read in several batches, with a restart, end where the batch jobs do."""

import os

from pyspark.sql import functions as F

from tollsight.operators import features
from tollsight.schemas import TRANSACTIONS
from tollsight.sources.tables import read_table
from tollsight.streaming import jobs as streams
from tollsight.streaming.sources import stream_files
from tollsight.streaming.upsert import UpsertTable


def _split_log(spark, data_dir, src):
    """Write the log as three files in arrival order, returned as folder paths."""
    txns = read_table(spark, f"{data_dir}/sf0.001", "toll_txns")
    n = txns.count()
    ordered = txns.withColumn("_i", F.monotonically_increasing_id())
    parts = []
    for k in range(3):
        part = ordered.where((F.col("_i") % 3) == k).drop("_i")
        path = os.path.join(src, f"part{k}")
        part.coalesce(1).write.parquet(path)
        parts.append(path)
    return txns, n, parts


def test_daily_visitors_and_last_seen_survive_restart(spark, data_dir, tmp_path):
    src = str(tmp_path / "incoming")
    os.makedirs(src)
    txns, _, parts = _split_log(spark, data_dir, str(tmp_path / "staged"))
    out_v, out_l = str(tmp_path / "visitors"), str(tmp_path / "last")
    ck_v, ck_l = str(tmp_path / "ck_v"), str(tmp_path / "ck_l")
    for i, part in enumerate(parts):
        # Files arrive one at a time; each run stops and restarts from the checkpoint.
        os.rename(part, os.path.join(src, f"batch{i}"))
        stream = stream_files(spark, src + "/*", TRANSACTIONS)
        streams.daily_plaza_visitors_stream(stream, out_v, ck_v).awaitTermination()
        streams.last_seen_stream(stream, out_l, ck_l).awaitTermination()
    got = UpsertTable(out_v, ["plaza", "day"]).current(spark)
    exact = txns.groupBy("plaza", F.to_date("ts").alias("day")).agg(F.countDistinct("tag").alias("tags"))
    diff = got.select("plaza", "day", "tags").exceptAll(exact.select("plaza", "day", F.col("tags").cast("long")))
    assert diff.count() == 0 and got.count() == exact.count()
    last = UpsertTable(out_l, ["tag"]).current(spark)
    want = features.latest_per_key(txns, ["tag"], ["ts", "plaza"], [])
    j = last.join(want.select("tag", F.col("plaza").alias("p"), F.col("ts").alias("t")), "tag")
    assert j.count() == want.count()
    assert j.where((F.col("last_plaza") != F.col("p")) | (F.col("last_ts") != F.col("t"))).count() == 0
    counts = txns.groupBy("tag").count()
    assert last.join(counts, "tag").where(F.col("rows") != F.col("count")).count() == 0
