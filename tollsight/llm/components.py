"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("u", "m")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``edges`` (a, b: comparable ids), root being the least id each reaches.

    A root has no row of its own.

    Alternates two steps that keep the components and flatten them towards
    stars, until nothing changes. Each step pre-aggregates by node and joins
    the minimum back, so a node with very many edges is never gathered in one
    place; each round is written to the shared folder. Edges may repeat, and
    a == b is ignored. No edges give no rows.
    """
    state, edges = None, saved(edges.toDF("a", "b").where("a != b").distinct(), "edges")
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.toDF("node", "root")
        state = now
        edges = saved(_small_star(_large_star(edges)), "edges")
