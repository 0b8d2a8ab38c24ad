"""Near-duplicate documents: links between similar word-shingle sets, found by one-permutation MinHash.

1. Every text becomes its set of distinct five-word shingles. Texts with equal
   sets share one node from here on, however many copies there are.
2. A node gets one key per band of its signature; nodes with a common key share
   a bucket. In each bucket every node is paired with the bucket's smallest
   node only: a star, as many pairs as nodes.
3. Pairs are confirmed on the full sets and joined into components.
4. Links that a star cannot see, between nodes that aren't yet in one component,
   are searched for in the buckets that hold several components: pair by pair in
   small buckets, block against block in large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.llm.components import connected_components
from tollsight.llm.shingles import band_keys, shingle_sets
from tollsight.llm.tables import saved, text_hash, without

WIDTH = 5
# A signature has BANDS bands of up to MOST_ROWS rows; at most MISSED of the pairs just similar enough share no bucket.
BANDS, MOST_ROWS, MISSED = 32, 8, 1e-4
# Buckets of up to PAIRWISE nodes are searched pair by pair, larger ones in blocks of about BLOCK nodes.
PAIRWISE, BLOCK = 32, 256


def band_rows(percent: int) -> int:
    """Rows per band with which sets of this similarity share a bucket; 8 for 85 percent, 6 for 80."""
    return next((rows for rows in range(MOST_ROWS, 1, -1) if (1 - (percent / 100) ** rows) ** BANDS <= MISSED), 1)


def _set_rows(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            sets = shingle_sets(part["text"].cast(pa.binary()).to_pylist(), WIDTH)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for i, row in zip(full, band_keys([sets[i] for i in full], BANDS, rows) if full else ()):
                keys[i] = row
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["row_hash"], pa.array(map(len, sets), pa.int64()), pa.array(map(_name, sets), pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "row_hash", "n_shingles", "set_name", "keys"],
            )


def _name(hashes: np.ndarray) -> bytes | None:
    """A 128-bit name of a set; null for the empty one."""
    if not len(hashes):
        return None
    odd = np.arange(1, 2 * len(hashes), 2, dtype=np.uint64)
    return np.array([(hashes * odd).sum(), ((hashes ^ (hashes >> np.uint64(29))) * (odd * odd + hashes)).sum()]).tobytes()


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            sets = shingle_sets(batch["text"].slice(at, 1000).cast(pa.binary()).to_pylist(), WIDTH)
            yield pa.RecordBatch.from_arrays([pa.array(map(_name, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_name", "hashes"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["left"], batch["right"])
            good = [_similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent) for pair in both]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(confirmed, "a long, b long")


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two short lists of sets."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, len(common), 8192):
        part = common[at : at + 8192]
        has = lambda sets: np.array([np.isin(part, s, assume_unique=True) for s in sets], dtype=np.float32)
        out += has(left) @ has(right).T
    return out


def _block_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links in ``buckets`` (key, n, node, root, hub) between nodes outside the hub's component and any other.

    Nodes are dealt into blocks by a hash; the sets of two blocks are compared
    inside one task, so only links become rows.
    """
    rows = buckets.join(sets, "node").withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)))
    members = F.collect_list(F.struct("node", "root", "hashes")).alias("members")
    parts = saved(rows.groupBy("key", "block", F.expr("root != hub").alias("outside")).agg(members), "bucket-blocks")
    outside = parts.where("outside").select("key", F.col("block").alias("from_block"), F.col("members").alias("left"))
    pairs = outside.join(parts.withColumnRenamed("members", "right"), "key").where("not outside or block <= from_block").select("left", "right")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch["left"], batch["right"]):
                (a, ra, sa), (b, rb, sb) = (_unpacked(v.values) for v in (x, y))
                shared, na, nb = _shared_counts(sa, sb), np.array([*map(len, sa)]), np.array([*map(len, sb)])
                i, j = np.nonzero((100 * shared >= percent * (na[:, None] + nb - shared)) & (ra[:, None] != rb))
                yield pa.RecordBatch.from_arrays([pa.array(a[i]), pa.array(b[j])], ["a", "b"])

    return pairs.mapInArrow(links, "a long, b long")


def _unpacked(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    node, root, hashes = members.flatten()
    return node.to_numpy(), root.to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in hashes]


def _bucket_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, hashes) of ``nodes``, made anew from the text of each node's first document."""
    key = [F.coalesce("doc_id", F.lit(0)).alias("key_id"), F.col("row_hash")]
    texts = docs.select("text", *key).join(nodes.select(*key), ["key_id", "row_hash"], "left_semi").dropDuplicates(["key_id", "row_hash"])
    sets = texts.select("text").mapInArrow(_full_sets, "set_name binary, hashes binary")
    return nodes.select("set_name", "node").join(sets, "set_name").select("node", "hashes")


def _links_across(buckets: DataFrame, roots: DataFrame, tested: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of ``roots`` inside the buckets, but for the pairs already ``tested``."""
    of = lambda name, root: roots.select(F.col("node").alias(name), F.col("root").alias(root))
    placed = buckets.where("n > 2").join(of("node", "root"), "node", "left").join(of("hub", "hub_root"), "hub", "left")
    placed = saved(placed.select("key", "n", "node", F.coalesce("root", "node").alias("root"), F.coalesce("hub_root", "hub").alias("hub")), "placed")
    split = saved(placed.join(placed.where("root != hub").select("key").distinct(), "key", "left_semi"), "split-buckets")

    small = split.where(F.col("n") <= PAIRWISE)
    others = small.select("key", F.col("node").alias("other"), F.col("root").alias("other_root"))
    pairs = small.where("root != hub").join(others, "key").where("root != other_root")
    pairs = pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
    pairs = pairs.join(tested, ["a", "b"], "left_anti")
    return _confirm(pairs, sets, percent).union(_block_links(split.where(F.col("n") > PAIRWISE), sets, percent))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, row_hash, n_shingles, component_id, kept.

    Two documents are linked when 100 * |A and B| >= ``percent`` * |A or B| for
    their shingle sets. component_id is the smallest doc_id reachable over
    links; a document without words is linked with nothing. kept: doc_id is
    component_id. A null doc_id never names a component unless nothing else
    does; then component_id is null and kept is true. Repeated rows stay
    repeated. row_hash tells apart rows that repeat a doc_id with another text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash().alias("row_hash"))
    n_rows = band_rows(percent)
    rows = saved(docs.mapInArrow(lambda batches: _set_rows(batches, n_rows), "doc_id long, row_hash long, n_shingles long, set_name binary, keys array<long>"), "word-sets")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("first")
    nodes = rows.where("set_name is not null").groupBy("set_name").agg(first, F.first("keys").alias("keys"))
    nodes = saved(nodes.select("set_name", "first.doc_id", "first.row_hash", "keys", F.monotonically_increasing_id().alias("node")), "set-nodes")

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    hubs = saved(keyed.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1"), "bucket-hubs")
    buckets = saved(keyed.join(hubs, "key"), "buckets")
    sets = saved(_bucket_sets(docs, nodes.join(buckets, "node", "left_semi")), "full-sets")

    star = saved(buckets.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), "star-pairs")
    roots = connected_components(_confirm(star, sets, percent))
    roots = connected_components(roots.union(_links_across(buckets, roots, star, sets, percent)))

    groups = nodes.join(roots, "node", "left").select("set_name", "doc_id", F.coalesce("root", "node").alias("root"))
    least = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = saved(groups.join(least, "root").select("set_name", "component_id"), "set-components")
    component = F.when(F.col("set_name").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    out = rows.join(found, "set_name", "left").select("doc_id", "row_hash", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near duplicates left, all columns kept."""
    return without(docs, near_duplicates(docs, percent).where("not kept"))
