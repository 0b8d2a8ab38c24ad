"""The nightly run: take in the day's feed and forecast the visitors of the next day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tollsight.functions import calendar_day
from tollsight.operators.features import build_features
from tollsight.operators.requests import rejected_requests, valid_requests
from tollsight.operators.scoring import score
from tollsight.plans.feed import append_feed
from tollsight.sources.files import read_by_request, write_by_request

FORECAST = StructType([StructField("tag", StringType()), StructField("prob", DoubleType()), StructField("event", IntegerType())])


def latest_models(requests: DataFrame) -> DataFrame:
    """(plaza, betas, cutoff): each plaza's model, that of its valid request with the latest date."""
    newest = F.max_by(F.struct("betas", "cutoff"), "perf_date").alias("model")
    return valid_requests(requests).groupBy("plaza").agg(newest).select("plaza", "model.*")


def forecast(log: DataFrame, requests: DataFrame, distances: DataFrame, day: datetime.date) -> DataFrame:
    """(plaza, perf_date, tag, prob, event) of every candidate of each plaza with a model, on ``day``.

    Only the log before ``day`` counts. A tag with several scored rows has its
    greatest probability; one without any has null, and no event.
    """
    models = latest_models(requests).withColumn("perf_date", F.lit(day))
    scored = score(build_features(log.where(F.col("ts") < F.lit(day)), models, distances), models)
    found = scored.groupBy("plaza", "perf_date", "tag").agg(F.max("prob").alias("prob"), F.max("event").alias("event"))
    return found.withColumn("event", F.coalesce("event", F.lit(0)))


def forecast_next_day(
    spark: SparkSession,
    base: DataFrame,
    log_dir: str,
    feed_lines: DataFrame,
    segment: str,
    requests: DataFrame,
    distances: DataFrame,
    out_dir: str,
    day: datetime.date | None = None,
) -> DataFrame:
    """Take in the feed, forecast ``day`` (default: the one after the log's last) and save one folder per plaza.

    The log takes a feed once and folders are written anew, so a run can be repeated
    after a stop. Malformed lines and invalid requests are put aside, the latter in
    ``rejected``. Returns the saved forecasts of that day; an empty log has none.
    """
    log = append_feed(spark, base, log_dir, feed_lines, segment)
    root = out_dir.rstrip("/")
    rejected_requests(requests).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{root}/rejected")
    last = log.agg(F.max(calendar_day("ts"))).first()[0]
    if day is None and last is None:
        return spark.createDataFrame([], "plaza string, perf_date date, tag string, prob double, event int")
    day = day or last + datetime.timedelta(days=1)
    write_by_request(forecast(log, requests, distances, day), f"{root}/forecasts")
    saved = read_by_request(spark, f"{root}/forecasts", FORECAST)
    return saved.where(F.col("perf_date") == F.lit(day)).select("plaza", "perf_date", "tag", "prob", "event")
