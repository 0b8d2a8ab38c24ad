"""Road distances between all plazas, with gaps in the table filled by the shortest known route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.runtime import cut_lineage

PAIR = ["from_plaza", "to_plaza"]


def shortest_routes(roads: DataFrame) -> DataFrame:
    """(from_plaza, to_plaza, distance): the least total distance over all chains of ``roads``.

    ``roads`` has the same columns, one row per directed pair and no negative distance.
    Each round lengthens only the routes that the last one improved by one road, so
    the work falls quickly; it ends when no route gets shorter.
    """
    onward = roads.toDF("via", "to_plaza", "further")
    best = cut_lineage(roads.withColumn("better", F.lit(True)))
    while not best.where("better").isEmpty():
        longer = best.where("better").withColumnRenamed("to_plaza", "via").join(onward, "via")
        longer = longer.select(*PAIR, (F.col("distance") + F.col("further")).alias("distance"), F.lit(None).cast("double").alias("before"))
        every = best.select(*PAIR, "distance", F.col("distance").alias("before")).unionByName(longer)
        least = every.groupBy(*PAIR).agg(F.min("distance").alias("distance"), F.min("before").alias("before"))
        best = cut_lineage(least.select(*PAIR, "distance", F.expr("before is null or distance < before").alias("better")))
    return best.drop("better")


def complete_distances(distances: DataFrame, txns: DataFrame) -> DataFrame:
    """One row for each ordered pair of plazas named in ``distances`` or ``txns``: distance and its source.

    source is 'table' for the least distance given for the pair, 'self' for a plaza to
    itself (0), 'route' for the shortest chain of known pairs, or 'none' (null). Null,
    negative and NaN distances count as missing. The result has the square of the
    number of plazas as rows, so that is what this can't be smaller than.
    """
    known = distances.where("distance >= 0 and not isnan(distance)").groupBy(*PAIR).agg(F.min("distance").cast("double").alias("distance"))
    known = cut_lineage(known.dropna())
    names = distances.select(F.explode(F.array(*PAIR)).alias("plaza")).union(txns.select("plaza").distinct())
    plazas = cut_lineage(names.dropna().distinct())
    pairs = plazas.toDF("from_plaza").crossJoin(plazas.toDF("to_plaza"))
    routes = shortest_routes(known).withColumnRenamed("distance", "route")
    found = pairs.join(known, PAIR, "left").join(routes, PAIR, "left")
    source = F.when(F.col("distance").isNotNull(), "table").when(F.col("from_plaza") == F.col("to_plaza"), "self").when(F.col("route").isNotNull(), "route").otherwise("none")
    distance = F.when(source == "self", 0.0).otherwise(F.coalesce("distance", "route"))
    return found.select(*PAIR, distance.cast("float").alias("distance"), source.alias("source"))
