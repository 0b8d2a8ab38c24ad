"""The kept summary and the nightly forecast against runs on the whole log, also after a stop."""

import datetime

import pytest

from tollsight import queries
from tollsight.operators.features import build_features
from tollsight.plans import forecast, summary


def rows(df):
    return sorted(str(sorted(r.asDict(recursive=True).items(), key=lambda c: c[0])) for r in df.collect())


def plain(summary):
    from pyspark.sql import functions as F

    return summary.withColumn("states", F.sort_array("states"))


def test_queries_give_their_keys_once(spark, data_dir):
    for name, key in (("keep_visit_summary", ["plaza", "tag", "day"]), ("forecast_next_day", ["plaza", "perf_date", "tag"])):
        found = getattr(queries, name)(spark, f"{data_dir}/odd")
        assert found.count() == found.select(*key).distinct().count() > 0
