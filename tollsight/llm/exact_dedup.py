"""Exact duplicates by sorting contents: equal texts end up side by side and are compared in full."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollsight.llm.tables import saved, text_hash, without


def squeezed(text: Column) -> Column:
    """``text`` without the six ASCII white-space characters; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in " \n\t\r\v\f":
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one before it; the first of equal ones opens a run."""
    part = TaskContext.get().partitionId()
    last, digest = None, b""
    for batch in batches:
        texts = batch["content"]
        if not len(texts):
            continue
        opens = [last is None or texts[0].as_py() != last, *pc.not_equal(texts[1:], texts[:-1]).to_pylist()]
        digests = []
        for i, new in enumerate(opens):
            if new:
                digest = hashlib.sha256(texts[i].as_buffer() or b"").digest()
            digests.append(digest)
        last = texts[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_hash"], pa.array(digests, pa.binary()), pa.array([part] * len(texts), pa.int32()), pa.array(opens)],
            ["doc_id", "row_hash", "digest", "part", "opens"],
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, row_hash, keep_id, keep_hash, group_size, kept, text_sha256.

    Texts are equal when they agree without their ASCII white space; a null text
    is an empty one. Of equal texts the longest original stays, then the one with
    the smallest doc_id (null last), then the one with the smallest row_hash; of
    fully equal rows, one.

    The table is range-partitioned by sampled splitters and sorted within each
    partition. The sort key starts with the content's first characters and its
    hash, so splitters stay short; the document's rank within its group is the
    rest of the key, so that a group of any size spreads over partitions. The
    first row of a group in the whole order is the one that stays.
    """
    content = squeezed(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("row_hash"), content.alias("content"), F.length(F.coalesce("text", F.lit(""))).alias("size"))
    head = [F.substring("content", 1, 16), F.xxhash64("content")]
    rank = [F.col("size").desc(), F.col("doc_id").asc_nulls_last(), F.col("row_hash")]
    order = rows.repartitionByRange(*head, *rank).sortWithinPartitions(*head, "content", *rank)
    runs = saved(order.mapInArrow(_runs, "doc_id long, row_hash long, digest binary, part int, opens boolean"), "content-runs")

    opening = F.when(F.col("opens"), F.struct("part", "doc_id", "row_hash"))
    groups = runs.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(opening).alias("first"))
    groups = saved(groups.select("digest", "group_size", "first.*").toDF("digest", "group_size", "keep_part", "keep_id", "keep_hash"), "content-groups")
    kept = F.expr("opens and part = keep_part").alias("kept")
    return runs.join(groups, "digest").select("doc_id", "row_hash", "keep_id", "keep_hash", "group_size", kept, F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts left, all columns kept."""
    found = exact_duplicates(docs).where("not kept")
    return without(docs, found.where("not (doc_id <=> keep_id and row_hash = keep_hash)"))
