"""Evaluation of scored rows: confusion counts, truncated ratios and reports.

All per-request aggregations are partial + final aggregations keyed by the
request, so a request with many rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.functions import calendar_day, flag, truncated_ratio
from tollsight.operators.visits import on_days, request_keys
from tollsight.runtime import join_small
from tollsight.schemas import REPORT_COLUMNS, REQUEST_KEY

COUNTS = ["tn", "tp", "fp", "fn"]
RATIOS = ["accuracy", "accuracy_compat", "sensitivity", "fpr", "precision", "f1"]
# The cutoff grid of the trade-off curve: 0.05, 0.10, ..., 0.95.
SWEEP_CUTOFFS = [k * 5 / 100 for k in range(1, 20)]


def exits_for_requests(exits: DataFrame, requests: DataFrame) -> DataFrame:
    """Exit rows at each request's plaza during its calendar day, with perf_date.

    The requested plazas and days are pushed into the scan
    as literal filters; the exact (plaza, day) match is a join with the small request table.
    Repeated rows and null tags are kept.
    """
    keys = request_keys(requests)
    days = sorted(r["perf_date"] for r in keys.select("perf_date").distinct().collect())
    if not days:
        return exits.where(F.lit(False)).withColumn("perf_date", F.lit(None).cast("date"))
    src = exits.where(on_days("ts", days))
    plazas = [r["plaza"] for r in keys.select("plaza").distinct().collect()]
    src = src.where(F.col("plaza").isin(plazas))
    rq = keys.select(F.col("plaza").alias("_p"), "perf_date")
    j = join_small(src, rq, {"plaza": "_p"}, "ts").where(calendar_day("ts") == F.col("perf_date"))
    return j.select("tag", "plaza", "ts", "perf_date")


def actual_visitors(exits: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct tags the exit system saw per requested plaza and date.

    All null tags together count as one value; a request without exits gets 0.
    """
    rows = exits_for_requests(exits, requests)
    counts = rows.select("plaza", "perf_date", "tag").distinct().groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("actual_visitors")
    )
    keys = request_keys(requests)
    return keys.join(counts, REQUEST_KEY, "left").select(
        *REQUEST_KEY, F.coalesce("actual_visitors", F.lit(0)).cast("long").alias("actual_visitors")
    )


def _count_if(cond):
    return F.sum(flag(cond)).cast("long")


def confusion_counts(scored: DataFrame, label: str = "txn_on_input_date", event: str = "event") -> DataFrame:
    """Per request: predicted_visitors and tn, tp, fp, fn, counted over rows."""
    y, e = F.col(label), F.col(event)
    return scored.groupBy(*REQUEST_KEY).agg(
        _count_if(e == 1).alias("predicted_visitors"),
        _count_if((y == 0) & (e == 0)).alias("tn"),
        _count_if((y == 1) & (e == 1)).alias("tp"),
        _count_if((y == 0) & (e == 1)).alias("fp"),
        _count_if((y == 1) & (e == 0)).alias("fn"),
    )


def ratio_columns() -> list:
    """The quality ratios, truncated toward zero to 5 places; 0/0 gives null.

    accuracy_compat keeps the original denominator 2tp + fp + fn, which can
    exceed 1.
    """
    tn, tp, fp, fn = (F.col(c) for c in COUNTS)
    return [
        truncated_ratio(tn + tp, tn + tp + fp + fn).alias("accuracy"),
        truncated_ratio(tn + tp, 2 * tp + fp + fn).alias("accuracy_compat"),
        truncated_ratio(tp, tp + fn).alias("sensitivity"),
        truncated_ratio(fp, fp + tn).alias("fpr"),
        truncated_ratio(tp, tp + fp).alias("precision"),
        truncated_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def _with_all_requests(keys: DataFrame, counts: DataFrame) -> DataFrame:
    j = keys.join(counts, REQUEST_KEY, "left")
    return j.select(
        *REQUEST_KEY,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["predicted_visitors"] + COUNTS],
    )


def predicted_visitors(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows predicted to visit per request; 0 for a request without rows."""
    c = _with_all_requests(request_keys(requests), confusion_counts(scored))
    return c.select(*REQUEST_KEY, "predicted_visitors")


def confusion_matrix(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """tn, tp, fp, fn per request, counted over rows; all 0 without rows."""
    c = _with_all_requests(request_keys(requests), confusion_counts(scored))
    return c.select(*REQUEST_KEY, *COUNTS)


def classification_metrics(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """The truncated quality ratios of each request."""
    c = confusion_matrix(scored, requests)
    return c.select(*REQUEST_KEY, *ratio_columns())


def performance_report(scored: DataFrame, exits: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: actual and predicted visitors, confusion counts, ratios."""
    keys = request_keys(requests)
    counts = _with_all_requests(keys, confusion_counts(scored))
    actual = actual_visitors(exits, requests)
    j = counts.join(actual, REQUEST_KEY, "left")
    return j.select(*REQUEST_KEY, "actual_visitors", "predicted_visitors", *COUNTS, *ratio_columns()).select(
        *REPORT_COLUMNS
    )


def cutoff_sweep(scored: DataFrame, requests: DataFrame, cutoffs: list[float] | None = None) -> DataFrame:
    """Confusion counts and ratios of each request at a fixed grid of cutoffs.

    Rows are first reduced to (request, label, number of grid cutoffs strictly
    below prob): at most 2 x (grid + 1) rows per request. Counts at cutoff k
    then sum the buckets above k, an equi-join on the request plus a range
    condition over that tiny table.
    """
    grid = [float(c) for c in (cutoffs or SWEEP_CUTOFFS)]
    arr = F.array(*[F.lit(c) for c in grid])
    below = F.coalesce(F.size(F.filter(arr, lambda c: c < F.col("prob"))), F.lit(0))
    hist = scored.groupBy(*REQUEST_KEY, F.col("txn_on_input_date").alias("y"), below.alias("b")).agg(
        F.count(F.lit(1)).alias("n")
    )
    keys = request_keys(requests)
    points = keys.select(
        *REQUEST_KEY,
        F.posexplode(arr).alias("k", "cutoff"),
    ).withColumn("k", F.col("k") + 1)
    h = hist.withColumnRenamed("plaza", "_hp").withColumnRenamed("perf_date", "_hd")
    j = points.join(
        h, (points["plaza"] == h["_hp"]) & (points["perf_date"] == h["_hd"]), "left"
    )
    pos = F.col("b") >= F.col("k")
    y = F.col("y")
    agg = j.groupBy(*REQUEST_KEY, "cutoff").agg(
        F.sum(F.when(pos, F.col("n")).otherwise(0)).alias("predicted_visitors"),
        F.sum(F.when((y == 0) & ~pos, F.col("n")).otherwise(0)).alias("tn"),
        F.sum(F.when((y == 1) & pos, F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & pos, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & ~pos, F.col("n")).otherwise(0)).alias("fn"),
    )
    agg = agg.select(*REQUEST_KEY, "cutoff", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["predicted_visitors"] + COUNTS])
    return agg.select(*REQUEST_KEY, "cutoff", "predicted_visitors", *COUNTS, *ratio_columns())


def _prob_histogram(scored: DataFrame) -> DataFrame:
    """(request, prob, pos, neg): rows per distinct rounded probability.

    prob is rounded to 4 places, so a request has at most 10,002 groups.
    """
    y = F.col("txn_on_input_date")
    return scored.groupBy(*REQUEST_KEY, "prob").agg(
        F.sum(flag(y == 1)).cast("long").alias("pos"),
        F.sum(flag(y == 0)).cast("long").alias("neg"),
    )


def best_f1_cutoff(scored: DataFrame) -> DataFrame:
    """The cutoff among 0.0 and the request's distinct probabilities that
    maximizes f1 (ties to the smallest cutoff), with its truncated f1 and
    counts. Without any label-1 row, cutoff and f1 are null and the counts are
    those at 0.0. Requests without rows are absent.

    Works on the per-request probability histogram (at most 10,002 groups per
    request), never on the rows themselves.
    """
    h = _prob_histogram(scored)
    h = h.withColumn("P", F.sum("pos").over(Window.partitionBy(*REQUEST_KEY)))
    # Every request gets 0.0 as a candidate, with no rows of its own unless some have that probability.
    with_zero = F.inline(F.expr("array(struct(prob, pos, neg), struct(0.0D as prob, 0L as pos, 0L as neg))"))
    cands = (
        h.select(*REQUEST_KEY, "P", with_zero)
        .where(F.col("prob").isNotNull())
        .groupBy(*REQUEST_KEY, "P", "prob")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    # Rows with prob strictly above each candidate: a descending running sum
    # minus the candidate's own rows.
    w = Window.partitionBy(*REQUEST_KEY).orderBy(F.col("prob").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    c = cands.select(
        *REQUEST_KEY,
        "P",
        F.col("prob").alias("c"),
        (F.sum("pos").over(w) - F.col("pos")).alias("tp"),
        (F.sum("neg").over(w) - F.col("neg")).alias("fp"),
    )
    c = c.withColumn("fn", F.col("P") - F.col("tp"))
    has_pos = F.col("P") > 0
    f1 = (2 * F.col("tp")) / (2 * F.col("tp") + F.col("fp") + F.col("fn"))
    order = Window.partitionBy(*REQUEST_KEY).orderBy(
        F.when(has_pos, f1).otherwise(F.when(F.col("c") == 0.0, F.lit(1.0))).desc_nulls_last(),
        F.col("c").asc(),
    )
    best = c.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    two_tp = 2 * F.col("tp")
    return best.select(
        *REQUEST_KEY,
        F.when(has_pos, F.col("c")).alias("cutoff"),
        F.when(has_pos, truncated_ratio(two_tp, two_tp + F.col("fp") + F.col("fn"))).alias("f1"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Share of (positive, negative) row pairs ranked correctly by prob, a tie
    counting one half; null prob ranks lowest. Null when a class is empty."""
    h = _prob_histogram(scored)
    w = Window.partitionBy(*REQUEST_KEY).orderBy(F.col("prob").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    r = h.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = r.groupBy(*REQUEST_KEY).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    den = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(*REQUEST_KEY, "positives", "negatives", F.when(den > 0, F.col("_wins") / den).alias("auc"))


def top_likely_visitors(scored: DataFrame, k: int = 100) -> DataFrame:
    """The k tags most likely to pass per request, by their greatest prob.

    Ties go to the smaller tag. The rank filter lets Spark keep only the top k
    per request on the map side before the shuffle.
    """
    tags = scored.where(F.col("prob").isNotNull()).groupBy(*REQUEST_KEY, "tag").agg(
        F.max("prob").alias("prob"), F.max("txn_on_input_date").alias("txn_on_input_date")
    )
    w = Window.partitionBy(*REQUEST_KEY).orderBy(F.col("prob").desc(), F.col("tag").asc())
    r = tags.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select(*REQUEST_KEY, "rank", "tag", "prob", "txn_on_input_date")


def calibration_by_band(scored: DataFrame) -> DataFrame:
    """Mean predicted probability against observed visit rate per tenth of prob."""
    band = F.least(F.floor(F.col("prob") * 10).cast("int"), F.lit(9))
    return (
        scored.where(F.col("prob").isNotNull())
        .groupBy(*REQUEST_KEY, band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("prob").alias("mean_prob"),
            F.avg(F.col("txn_on_input_date").cast("double")).alias("visit_rate"),
        )
    )
