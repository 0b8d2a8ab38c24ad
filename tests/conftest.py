import datetime
import os

import pytest
from pyspark.sql import SparkSession

from tollsight import schemas


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("tollsight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


# A small invented toll log covering the date, distance and cutoff boundaries.
GOLDEN_LOG = """\
TA,8001,2018-09-24 08:00:00,1,1,4,1
TA,8001,2018-09-29 08:00:00,1,2,4,2
TA,8001,2018-09-30 08:00:00,1,0,4,3
TA,8001,2018-09-30 18:00:00,1,0,4,4
TA,8001,2018-10-01 00:00:00,1,3,4,5
TB,8001,2018-10-01 09:00:00,1,1,4,6
TC,8001,2018-07-02 10:00:00,0,0,5,7
TC,8001,2018-07-03 10:00:00,0,3,5,8
TC,8002,2018-09-30 07:00:00,0,0,5,9
TC,8004,2018-09-30 23:59:59,0,1,5,10
TD,8001,2018-06-01 12:00:00,0,1,7,11
TD,8002,2018-10-05 12:00:00,0,0,7,12
TE,8001,2018-09-23 06:00:00,0,2,4,13
TE,8001,2018-09-30 06:00:00,1,4,4,14
TE,8002,2018-09-30 20:00:00,1,0,4,15
TF,8002,2018-09-30 11:00:00,1,0,4,16
TG,8001,2018-09-30 05:00:00,0,0,6,17
TG,8005,2018-09-30 21:00:00,0,0,6,18
TH,8001,2018-09-25 09:00:00,1,0,4,19
TH,8001,2018-09-26 09:00:00,1,0,4,20
TH,8001,2018-09-27 09:00:00,1,0,4,21
TH,8001,2018-09-28 09:00:00,1,0,4,22
TH,8003,2018-09-30 09:00:00,1,0,4,23
TH,8001,2018-10-01 23:59:59,1,0,4,24
TI,8001,2018-10-02 00:00:00,1,0,4,25
77,8001,2018-09-01 12:00:00,0,0,4,26
"""

GOLDEN_DISTANCES = [
    ("8001", "8001", 0.0),
    ("8001", "8002", 500.0),
    ("8001", "8003", 1000.0),
    ("8001", "8004", 1000.5),
    ("8005", "8001", 10.0),
]

GOLDEN_BETAS = [-1.5, 0.4, -0.6, 2.0, 0.3, 0.7, 0.35, 0.25, 0.2, 0.15, 0.1, 0.5, 0.45, 0.55, 0.9, 0.65]
GOLDEN_DATE = datetime.date(2018, 10, 1)


def golden_rows():
    out = []
    for line in GOLDEN_LOG.strip().splitlines():
        f = line.split(",")
        out.append(
            (f[0], f[1], datetime.datetime.fromisoformat(f[2]), int(f[3]), f[4], f[5], f[6])
        )
    return out


@pytest.fixture(scope="session")
def golden(spark):
    txns = spark.createDataFrame(golden_rows(), schemas.TRANSACTIONS)
    distances = spark.createDataFrame(GOLDEN_DISTANCES, schemas.DISTANCES)
    feature_requests = spark.createDataFrame([("8001", GOLDEN_DATE)], schemas.FEATURE_REQUESTS)
    score_requests = spark.createDataFrame(
        [("8001", GOLDEN_DATE, GOLDEN_BETAS, 0.5)], schemas.SCORE_REQUESTS
    )
    return {
        "txns": txns,
        "distances": distances,
        "feature_requests": feature_requests,
        "score_requests": score_requests,
    }
