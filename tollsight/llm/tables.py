"""Intermediate tables in the shared folder, and filtering documents by decisions made on light rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollsight.runtime import new_run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back, so later steps never recompute it."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash(text: str | Column = "text") -> Column:
    """64-bit hash of a text, null counting as empty; with doc_id it tells the rows of a table apart."""
    return F.xxhash64(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (whatever its case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text) isn't in ``dropped`` (doc_id, row_hash), each once.

    All columns of ``docs`` stay. Of rows that repeat both doc_id and text, one stays.
    """
    keys = [free_name(docs, k) for k in ("key_id", "key_null", "key_hash")]
    values = lambda h: [F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), h]
    left = docs.withColumns(dict(zip(keys, values(text_hash()))))
    right = dropped.select(*(v.alias(k) for k, v in zip(keys, values(F.col("row_hash")))))
    return left.join(right, keys, "left_anti").dropDuplicates(keys).select(*(left[c] for c in docs.columns))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], large: Column) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each combination of ``keys``.

    ``large`` tells which groups may have a great share of all rows; the caller knows
    that there are a few thousand at most. They are broadcast, so that their rows
    stay spread over all tasks. Groups of null keys are not joined.
    """
    some = F.broadcast(groups.where(large))
    others = rows.join(F.broadcast(groups.where(large).select(*keys)), keys, "left_anti")
    return rows.join(some, keys).unionByName(others.join(groups.where(~large), keys))
