"""Schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column order of a transaction log row, as in the comma-separated feed.
TXN_COLUMNS = ["tag", "plaza", "ts", "same_state", "discount", "vehicle_class", "txn"]

TRANSACTIONS = StructType(
    [
        StructField("tag", StringType()),
        StructField("plaza", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("same_state", IntegerType()),
        StructField("discount", StringType()),
        StructField("vehicle_class", StringType()),
        StructField("txn", StringType()),
    ]
)

FEED_LINES = StructType(
    [StructField("received_at", TimestampNTZType()), StructField("line", StringType())]
)

DISTANCES = StructType(
    [
        StructField("from_plaza", StringType()),
        StructField("to_plaza", StringType()),
        StructField("distance", FloatType()),
    ]
)

SCORE_REQUESTS = StructType(
    [
        StructField("plaza", StringType()),
        StructField("perf_date", DateType()),
        StructField("betas", ArrayType(DoubleType())),
        StructField("cutoff", DoubleType()),
    ]
)

FEATURE_REQUESTS = StructType(
    [StructField("plaza", StringType()), StructField("perf_date", DateType())]
)

EXITS = StructType(
    [
        StructField("tag", StringType()),
        StructField("plaza", StringType()),
        StructField("ts", TimestampNTZType()),
    ]
)

# Request key and feature key.
REQUEST_KEY = ["plaza", "perf_date"]
FEATURE_KEY = ["plaza", "perf_date", "tag"]

# The fifteen model inputs, in coefficient order after the intercept.
MODEL_INPUTS = [
    "nearer",
    "distant",
    "dp",
    "dplog",
    "prev1",
    "prev2",
    "prev3",
    "prev4",
    "prev5",
    "prev6",
    "prev7",
    "same_state",
    "daily_pass",
    "monthly_pass",
    "local",
]
N_COEFFICIENTS = len(MODEL_INPUTS) + 1

# Column order of the labelled feature table.
FEATURE_COLUMNS = [
    "plaza",
    "perf_date",
    "tag",
    "txn_on_input_date",
    "nearer",
    "distant",
    "dp",
    "dplog",
    "prev1",
    "prev2",
    "prev3",
    "prev4",
    "prev5",
    "prev6",
    "prev7",
    "same_state",
    "repeat_trip",
    "daily_pass",
    "monthly_pass",
    "local",
]
LAST_SEEN_COLUMNS = ["last_plaza", "last_ts"]
SCORE_COLUMNS = FEATURE_COLUMNS + ["z", "prob", "event"]

REPORT_COLUMNS = [
    "plaza",
    "perf_date",
    "actual_visitors",
    "predicted_visitors",
    "tn",
    "tp",
    "fp",
    "fn",
    "accuracy",
    "accuracy_compat",
    "sensitivity",
    "fpr",
    "precision",
    "f1",
]
