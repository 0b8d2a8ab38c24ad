"""Session-level helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side (requests, distances, dates) may
# have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000
# How many times as many they may be if they are a few short values; this takes about 200 MB.
SHORT_ROWS = 10
# Parts that the rows of one key are dealt to where the other side is too large to broadcast.
SPREAD = 64


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their own outputs under it. On a local
    master with no setting, a fresh temporary folder is created and registered
    as the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tollsight-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be at most ``limit``.

    The count runs a small job over a dimension-sized input. Larger inputs are
    returned unchanged so Spark plans a shuffle join instead.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def join_small(
    rows: DataFrame,
    small: DataFrame,
    keys: dict[str, str],
    spread: str,
    how: str = "inner",
    size_of: DataFrame | None = None,
    times: int = 1,
) -> DataFrame:
    """Join ``rows`` to a dimension-like table on ``keys`` (column of rows: column of small).

    ``small`` is broadcast if it, or ``size_of`` in its place, has at most
    BROADCAST_ROW_LIMIT rows, or ``times`` as many. Else each of its rows is repeated once per part and
    both sides are shuffled on the keys and the part, which for ``rows`` is a hash
    of the column ``spread``: a hot key, or null, is shared by SPREAD tasks. The
    key columns of ``small`` are dropped.
    """
    on = reduce(and_, [rows[a] == small[b] for a, b in keys.items()])
    measured = small if size_of is None else size_of
    limit = BROADCAST_ROW_LIMIT * times
    if measured.limit(limit + 1).count() <= limit:
        return rows.join(F.broadcast(small), on, how).drop(*keys.values())
    small = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.hash(rows[spread]), F.lit(SPREAD))
    return rows.join(small, on & (part == small["_part"]), how).drop("_part", *keys.values())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Save ``df`` as Parquet in the shared folder and read it back: for tables too long for ``cut_lineage``.

    Columns are compressed, and later steps read only those that they use.
    """
    path = new_run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
