"""Saved files hold exactly what was computed, and runs report only their own requests."""

import datetime

import pytest

from tollsight.operators.evaluation import exits_for_requests
from tollsight.operators.model import fit_per_plaza
from tollsight.streaming.sources import stream_table

DAY = datetime.date(2025, 5, 1)


def test_exits_are_read_by_day(spark, tmp_path):
    at = lambda day: datetime.datetime(2025, 5, day, 12)
    spark.createDataFrame([("T", "8001", at(d)) for d in (1, 2, 5, 9)], "tag string, plaza string, ts timestamp_ntz").write.parquet(str(tmp_path / "exits"))
    requests = spark.createDataFrame([("8001", datetime.date(2025, 5, d)) for d in (1, 2, 9)], "plaza string, perf_date date")
    found = exits_for_requests(spark.read.parquet(str(tmp_path / "exits")), requests)
    assert sorted(r.ts.day for r in found.collect()) == [1, 2, 9]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "2025-05-03" in plan.split("PushedFilters")[1] and "2025-05-09" in plan.split("PushedFilters")[1]


def test_fit_that_does_not_converge_is_an_error(spark, data_dir):
    from tollsight import queries

    with pytest.raises(RuntimeError, match="no convergence"):
        fit_per_plaza(queries.build_features(spark, f"{data_dir}/sf0.001"), max_iterations=1)


@pytest.mark.parametrize("prefix", ["", "file://"])
@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_files_and_folders_by_uri(spark, tmp_path, data_dir, prefix, as_folder):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/toll_txns.parquet").limit(50).coalesce(1)
    rows.write.parquet(str(tmp_path / "made"))
    table = tmp_path / "in" / "toll_txns.parquet"
    table.parent.mkdir()
    if as_folder:
        table.mkdir()
    next((tmp_path / "made").glob("part-*")).rename(table / "part.parquet" if as_folder else table)
    stream = stream_table(spark, f"{prefix}{tmp_path}/in", "toll_txns")
    name = f"read_{as_folder}_{bool(prefix)}"
    stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
    assert spark.table(name).count() == 50
