"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollsight import schemas

TABLE_SCHEMAS = {
    "toll_txns": schemas.TRANSACTIONS,
    "txn_lines": schemas.FEED_LINES,
    "plaza_exits": schemas.EXITS,
    "plaza_distances": schemas.DISTANCES,
    "score_requests": schemas.SCORE_REQUESTS,
    "feature_requests": schemas.FEATURE_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so types never depend on inference."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
