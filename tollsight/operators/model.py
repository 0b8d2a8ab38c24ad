"""Fitting the per-plaza logistic visit model from labelled features.

Objective per plaza: mean log loss over its rows plus
``l2 * (b1^2 + ... + b15^2)`` (the intercept is not penalized). It is strictly
convex, so Newton's method converges to the unique minimum.

Each Newton iteration is one distributed pass: every task adds up, per plaza, the
gradient (16 sums), the Hessian (16 x 16 sums), the loss and the row count of its rows
as matrix products, and Spark adds the tasks' sums per plaza. Only those per-plaza
statistics (bounded by the number of plazas, not rows) come back to the Spark driver,
where each plaza's 16 x 16 system is solved. Inputs take few values, so most training
rows are alike: each distinct one is stored once, with its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tollsight.runtime import stored
from tollsight.schemas import MODEL_INPUTS, N_COEFFICIENTS

L2 = 0.0005
MAX_ITERATIONS = 100
TOLERANCE = 1e-12

FIT_SCHEMA = StructType(
    [
        StructField("plaza", StringType()),
        StructField("betas", ArrayType(DoubleType())),
        StructField("rows", LongType()),
        StructField("loss", DoubleType()),
    ]
)
_SUMS = pa.schema([("plaza", pa.string()), ("sums", pa.list_(pa.float64()))])


def training_rows(features: DataFrame) -> DataFrame:
    """(plaza, y, x0..x15) from feature rows with a known same_state; x0 = 1."""
    rows = features.where(F.col("same_state").isNotNull())
    xs = [F.lit(1.0).alias("x0")] + [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(MODEL_INPUTS, start=1)]
    return rows.select("plaza", F.col("txn_on_input_date").cast("double").alias("y"), *xs)


def distinct_rows(train: DataFrame) -> DataFrame:
    """Each distinct training row once, with ``times``, how often it comes."""
    return train.groupBy(*train.columns).agg(F.count(F.lit(1)).alias("times"))


def _statistics(train: DataFrame, betas: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """For each plaza of ``betas`` the sums over its ``distinct_rows``: n, loss, gradient and Hessian, in one array."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            plazas = batch["plaza"].dictionary_encode()
            of = plazas.indices.to_numpy()
            xs = np.column_stack([batch[f"x{i}"].to_numpy() for i in range(N_COEFFICIENTS)])
            y, times = batch["y"].to_numpy(), batch["times"].to_numpy()
            for k, plaza in enumerate(plazas.dictionary.to_pylist()):
                if plaza in betas:
                    some = of == k
                    found[plaza] = found.get(plaza, 0.0) + _sums(xs[some], y[some], times[some], betas[plaza])
        yield pa.RecordBatch.from_pydict({"plaza": [*found], "sums": [*found.values()]}, _SUMS)

    def total(parts: pa.Table) -> pa.Table:
        return pa.table({"plaza": parts["plaza"][:1], "sums": [np.sum(parts["sums"].to_pylist(), axis=0)]}, _SUMS)

    schema = "plaza string, sums array<double>"
    rows = train.mapInArrow(sums, schema).groupBy("plaza").applyInArrow(total, schema).collect()
    return {r["plaza"]: np.array(r["sums"]) for r in rows}


def _sums(xs: np.ndarray, y: np.ndarray, times: np.ndarray, beta: np.ndarray) -> np.ndarray:
    z = xs @ beta
    p = np.exp(-np.logaddexp(0.0, -z))
    loss = times @ (np.logaddexp(0.0, z) - y * z)
    hessian = xs.T @ (xs * (times * p * (1.0 - p))[:, None])
    return np.concatenate([[times.sum(), loss], (times * (p - y)) @ xs, hessian.ravel()])


def _objective(sums: np.ndarray, beta: np.ndarray, l2: float) -> float:
    return sums[1] / sums[0] + l2 * float(np.sum(beta[1:] ** 2))


def _newton_step(sums: np.ndarray, beta: np.ndarray, l2: float) -> np.ndarray:
    g, h = np.split(sums[2:] / sums[0], [N_COEFFICIENTS])
    pen = np.full(N_COEFFICIENTS, 2 * l2)
    pen[0] = 0.0
    return -np.linalg.solve(h.reshape(N_COEFFICIENTS, -1) + np.diag(pen), g + pen * beta)


def fit_per_plaza(features: DataFrame, l2: float = L2, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Fitted coefficients, rows used and final objective for every plaza whose
    training rows hold both labels."""
    spark = features.sparkSession
    train = stored(distinct_rows(training_rows(features)).sortWithinPartitions("plaza"))
    labels = train.groupBy("plaza").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    usable = labels.where((F.col("lo") == 0.0) & (F.col("hi") == 1.0)).select("plaza")
    plazas = [r["plaza"] for r in usable.collect()]
    beta = {p: np.zeros(N_COEFFICIENTS) for p in plazas}
    step = {p: None for p in plazas}
    best = {p: None for p in plazas}
    active = set(plazas)
    for _ in range(max_iterations):
        if not active:
            break
        trial = {p: (beta[p] + step[p] if step[p] is not None else beta[p]) for p in active}
        stats = _statistics(train, trial)
        for p in list(active):
            row = stats[p]
            obj = _objective(row, trial[p], l2)
            if best[p] is not None and step[p] is not None and obj > best[p][0] + 1e-15:
                # The full step went uphill: retry half of it from the same point.
                step[p] = step[p] / 2
                if np.max(np.abs(step[p])) < TOLERANCE:
                    active.discard(p)
                continue
            beta[p] = trial[p]
            best[p] = (obj, row[0])
            step[p] = _newton_step(row, beta[p], l2)
            if np.max(np.abs(step[p])) < TOLERANCE:
                active.discard(p)
    if active:
        raise RuntimeError(f"no convergence after {max_iterations} iterations: {', '.join(sorted(active))}")
    out = [(p, [float(v) for v in beta[p]], int(best[p][1]), float(best[p][0])) for p in plazas if best[p]]
    return spark.createDataFrame(out, FIT_SCHEMA)
