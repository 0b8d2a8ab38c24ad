"""Approximate nearest neighbours: shards of vectors, each with a pruned directed graph that queries walk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollsight.llm.tables import saved

# Vectors in a shard, about; neighbours of a vector; vectors kept in view while walking.
SHARD, DEGREE, VIEW = 4096, 32, 64
# Places where a walk begins. Many, as a crowd of alike vectors around a single one would fill the view at once.
ENTRIES = 32
# How much longer than the direct way a detour may be before an edge counts as needed.
SLACK = 1.2
QUERY_BLOCK = 512
_BATCH, _STEPS = 256, 4


def _gaps(points: np.ndarray, places: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distances of points[places] (rows by columns) to one target per row; infinite where a place is -1."""
    away = points[places] - targets[:, None]
    return np.where(places < 0, np.inf, np.einsum("ijk,ijk->ij", away, away))


def walk(points: np.ndarray, graph: np.ndarray, entries: np.ndarray, targets: np.ndarray, view: int) -> np.ndarray:
    """Beam search for all targets at once: the ``view`` nearest places found for each, nearest first, -1 for none.

    Always goes on from the nearest places in view not yet left, and stops when
    there are none.
    """
    rows = np.arange(len(targets))[:, None]
    seen = np.zeros((len(targets), len(points) + 1), dtype=bool)  # the last column takes what is -1
    places = np.full((len(targets), view), -1)
    places[:, : len(entries)] = entries[:view]
    seen[:, [*entries, -1]] = True
    gaps = _gaps(points, places, targets)
    order = np.argsort(gaps, axis=1, kind="stable")
    places, gaps = np.take_along_axis(places, order, 1), np.take_along_axis(gaps, order, 1)
    left = places < 0
    while not left.all():
        order = np.argsort(left, axis=1, kind="stable")[:, :_STEPS]  # places in view are sorted: the nearest that weren't left
        begin = np.where(np.take_along_axis(left, order, 1), -1, np.take_along_axis(places, order, 1))
        np.put_along_axis(left, order, True, 1)
        new = np.sort(np.where(begin[:, :, None] < 0, -1, graph[begin]).reshape(len(targets), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        every, far = np.hstack([places, new]), np.hstack([gaps, _gaps(points, new, targets)])
        keep = np.argsort(far, axis=1, kind="stable")[:, :view]
        places, gaps = np.take_along_axis(every, keep, 1), np.take_along_axis(far, keep, 1)
        left = np.take_along_axis(np.hstack([left, new < 0]), keep, 1)
    return places


def prune(points: np.ndarray, owners: np.ndarray, choices: np.ndarray, slack: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each owner among its choices (-1: none).

    Takes the nearest choice, drops those that are ``slack`` times nearer to it
    than to the owner, and goes on with the rest.
    """
    choices = np.sort(np.where(choices == owners[:, None], -1, choices), axis=1)
    choices[:, 1:][choices[:, 1:] == choices[:, :-1]] = -1
    gaps = _gaps(points, choices, points[owners])
    order = np.argsort(gaps, axis=1, kind="stable")
    choices, gaps = np.take_along_axis(choices, order, 1), np.take_along_axis(gaps, order, 1)
    spots = points[choices]
    norms = np.einsum("ijk,ijk->ij", spots, spots)
    between = norms[:, :, None] + norms[:, None] - 2 * spots @ spots.transpose(0, 2, 1)
    out, open_, rows = np.full((len(owners), DEGREE), -1), choices >= 0, np.arange(len(owners))
    for n in range(DEGREE):
        first = open_.argmax(axis=1)
        some = open_[rows, first]
        if not some.any():
            break
        out[some, n] = choices[some, first[some]]
        open_ &= slack**2 * between[rows, first] > gaps
        open_[rows, first] = False
    return out


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every point, and the points from which to walk.

    Starts from random edges. Twice, every point looks for itself in the graph so
    far, takes its neighbours from what it met, and offers itself to them.
    """
    n, draw = len(points), np.random.default_rng(seed)
    entries = draw.permutation(n)[:ENTRIES]
    graph = draw.integers(0, n, (n, DEGREE))
    for slack in (1.0, SLACK):
        for batch in np.array_split(draw.permutation(n), -(-n // _BATCH)):
            met = walk(points, graph, entries, points[batch], VIEW)
            graph[batch] = prune(points, batch, np.hstack([met, graph[batch]]), slack)
            offers = np.column_stack([graph[batch].ravel(), np.repeat(batch, DEGREE)])
            offers = offers[offers[:, 0] >= 0]
            if not len(offers):  # a single point
                continue
            offers = offers[np.argsort(offers[:, 0], kind="stable")]
            takers, first, count = np.unique(offers[:, 0], return_index=True, return_counts=True)
            more = np.full((len(takers), count.max()), -1)
            more[np.repeat(np.arange(len(takers)), count), np.arange(len(offers)) - np.repeat(first, count)] = offers[:, 1]
            for part in np.array_split(np.argsort(count), -(-len(takers) // _BATCH)):  # rows of like width together
                wide = more[part][:, : count[part].max()]
                graph[takers[part]] = prune(points, takers[part], np.hstack([graph[takers[part]], wide]), slack)
    return graph, entries


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that can be compared, one per vec_id."""
    good = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).where(good)
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def index_vectors(vectors: DataFrame, ids_each: int) -> DataFrame:
    """One row per shard: shard, shards, ids, points, graph, entries.

    Equal vectors are one point with their ``ids_each`` smallest ids, enough for
    as many results; a crowd of copies can't cut the graph apart.
    """
    place = Window.partitionBy("embedding").orderBy("vec_id")
    firsts = vectors.withColumn("place", F.row_number().over(place)).where(F.col("place") <= ids_each)
    points = saved(firsts.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(1, round(points.count() / SHARD))

    def shard_index(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending")])
        spots = np.array(table["embedding"].to_pylist(), dtype=np.float32)
        graph, entries = build_graph(spots)
        row = {"shard": table["shard"][0].as_py(), "ids": table["ids"].to_pylist(), "points": spots.tobytes(), "graph": graph.astype(np.int32).tobytes(), "entries": entries}
        return pa.Table.from_pylist([row], pa.schema([("shard", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64()))), ("points", pa.binary()), ("graph", pa.binary()), ("entries", pa.list_(pa.int32()))]))

    # Vectors of different lengths can't be compared; each length has its own shards.
    first = F.col("ids")[0]
    dealt = points.select((F.size("embedding") * shards + F.pmod(F.xxhash64(first), F.lit(shards))).cast("int").alias("shard"), first.alias("first"), "ids", "embedding")
    return dealt.groupBy("shard").applyInArrow(shard_index, "shard int, ids array<array<bigint>>, points binary, graph binary, entries array<int>").withColumn("shards", F.lit(shards))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; queries are its rows with ``is_query``,
    and never find themselves. score is the Euclidean distance in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero or of
    another length than the query, or that hold a null or non-finite number, take
    no part. Of rows that repeat a vec_id, the one with the least vector counts.

    Every query walks every shard: queries are gathered into blocks, and a block
    meets a shard inside one task.
    """
    usable = saved(_usable(vectors), "usable-vectors")
    index = saved(index_vectors(usable, k + 1), "vector-index")

    queries = usable.where(is_query)
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, queries.count() // QUERY_BLOCK))).alias("block")
    asked = queries.groupBy(F.size("embedding").alias("length"), blocks).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
    shard_numbers = index.select("shard", F.expr("shard div shards").alias("length"))
    pairs = asked.join(shard_numbers, "length").join(index.drop("shards"), "shard").select("asked", "ids", "points", "graph", "entries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = batch["ids"][row].as_py()
                query_ids, wanted = batch["asked"][row].values.flatten()
                wanted = np.array(wanted.to_pylist(), dtype=np.float32)
                points = np.frombuffer(batch["points"][row].as_buffer(), np.float32).reshape(len(ids), -1)
                graph = np.frombuffer(batch["graph"][row].as_buffer(), np.int32).reshape(len(ids), -1)
                found = walk(points, graph, np.array(batch["entries"][row].as_py()), wanted, VIEW)
                out = []
                for query, target, places in zip(query_ids.to_pylist(), wanted.astype(np.float64), found):
                    places = places[places >= 0]
                    gaps = np.sqrt(((points[places].astype(np.float64) - target) ** 2).sum(axis=1))
                    near = sorted((gap, i) for gap, place in zip(gaps.tolist(), places.tolist()) for i in ids[place] if i != query)[:k]
                    out += [(query, i, gap) for gap, i in near]
                names = ["query_id", "vec_id", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))], names)

    near = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
