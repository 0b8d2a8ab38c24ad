"""A keyed table updated from streaming micro-batches without a table format.

Each micro-batch writes its new values to its own ``_epoch=<id>`` folder with
overwrite, so a replayed batch after a restart rewrites exactly the same
folder. The current table is, per key, the row of the greatest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "_epoch"


class UpsertTable:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, df: DataFrame, epoch_id: int) -> None:
        """Store ``df``'s rows as the values of their keys as of ``epoch_id``."""
        df.write.mode("overwrite").parquet(f"{self.path}/{EPOCH}={epoch_id}")

    def _all(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        try:
            reader = spark.read.option("basePath", self.path)
            return reader.parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
                return None
            raise

    def current(self, spark: SparkSession, before_epoch: int | None = None) -> DataFrame | None:
        """Latest row per key, optionally only from epochs before ``before_epoch``."""
        df = self._all(spark)
        if df is None:
            return None
        epochs = {int(f.rpartition(f"{EPOCH}=")[2].partition("/")[0]) for f in df.inputFiles()}
        if before_epoch is not None:
            df = df.where(F.col(EPOCH) < before_epoch)
            epochs = {e for e in epochs if e < before_epoch}
        if len(epochs) < 2:  # no key comes twice in one epoch
            return df.drop(EPOCH)
        w = Window.partitionBy(*self.keys).orderBy(F.col(EPOCH).desc())
        latest = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        return latest.drop("_rn", EPOCH)


class AppendTable:
    """Rows appended per micro-batch; a replayed batch replaces its own folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{EPOCH}={epoch_id}")

    def read(self, spark: SparkSession, schema=None, before_epoch: int | None = None) -> DataFrame | None:
        try:
            reader = spark.read.option("basePath", self.path)
            df = reader.parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
                return None
            raise
        if before_epoch is not None:
            df = df.where(F.col(EPOCH) < before_epoch)
        return df.drop(EPOCH)

    def read_epoch(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """The rows one micro-batch wrote."""
        return spark.read.parquet(f"{self.path}/{EPOCH}={epoch_id}")
