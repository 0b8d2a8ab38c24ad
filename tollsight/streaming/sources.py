"""Streaming sources: Parquet files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollsight.sources.tables import TABLE_SCHEMAS


def stream_files(
    spark: SparkSession, folder: str, schema, pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally those matching
    ``pattern``) as they appear; ``max_files`` bounds files per micro-batch."""
    r = spark.readStream.schema(schema)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one named table of a table folder (``<folder>/<name>.parquet``).

    A table may be a single file or a folder of files named ``<name>.parquet``,
    on any file system that Spark reads.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isDirectory():
        return stream_files(spark, path, TABLE_SCHEMAS[name], max_files=max_files)
    return stream_files(spark, folder, TABLE_SCHEMAS[name], pattern=f"{name}.parquet", max_files=max_files)
