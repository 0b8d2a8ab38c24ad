"""The distributed per-plaza fit agrees with a plain in-memory Newton solve."""

import numpy as np
from pyspark.sql import functions as F

from tollsight.operators.model import L2, fit_per_plaza, training_rows
from tollsight.schemas import N_COEFFICIENTS


def _local_fit(x, y, l2, iters=200):
    b = np.zeros(x.shape[1])
    pen = np.full(x.shape[1], 2 * l2)
    pen[0] = 0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ b)))
        g = x.T @ (p - y) / len(y) + pen * b
        h = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(pen)
        step = np.linalg.solve(h, g)
        b = b - step
        if np.max(np.abs(step)) < 1e-13:
            break
    z = x @ b
    loss = np.mean(np.logaddexp(0, z) - y * z) + l2 * np.sum(b[1:] ** 2)
    return b, loss


def test_fit_matches_local_newton(spark):
    rng = np.random.default_rng(7)
    rows = []
    for plaza in ("A", "B"):
        for _ in range(400):
            x = rng.integers(0, 2, size=15).astype(float)
            x[2], x[3] = rng.random(), -rng.random()
            y = int(rng.random() < 1 / (1 + np.exp(-(x[0] - x[4] + 2 * x[2] - 1))))
            rows.append((plaza, y, *x.tolist()))
    names = ["nearer", "distant", "dp", "dplog", "prev1", "prev2", "prev3", "prev4", "prev5", "prev6", "prev7",
             "same_state", "daily_pass", "monthly_pass", "local"]
    schema = "plaza string, txn_on_input_date int, " + ", ".join(f"{n} double" for n in names)
    feats = spark.createDataFrame(rows, schema)
    fitted = {r["plaza"]: r for r in fit_per_plaza(feats).collect()}
    pdf = training_rows(feats).toPandas()
    for plaza in ("A", "B"):
        part = pdf[pdf.plaza == plaza]
        x = part[[f"x{i}" for i in range(N_COEFFICIENTS)]].to_numpy()
        b, loss = _local_fit(x, part.y.to_numpy(), L2)
        got = fitted[plaza]
        assert got["rows"] == len(part)
        assert np.max(np.abs(np.array(got["betas"]) - b)) < 1e-3
        assert abs(got["loss"] - loss) <= 1e-6 * abs(loss)


def test_equal_training_rows_are_kept_once(spark):
    from tollsight.operators.model import distinct_rows

    rows = [("P", 1.0, 0.5)] * 3 + [("P", 0.0, 0.5), ("Q", 1.0, None), ("Q", 1.0, None)]
    found = distinct_rows(spark.createDataFrame(rows, "plaza string, y double, x1 double")).collect()
    assert sorted(map(tuple, found)) == [("P", 0.0, 0.5, 1), ("P", 1.0, 0.5, 3), ("Q", 1.0, None, 2)]


def test_statistics_are_sums_over_all_copies_of_a_row(spark):
    from tollsight.operators.model import _statistics

    # Made-up rows: x1 is 1 in the first, all other inputs are 0.
    rows = [(p, y, times, 1.0, x1, *[0.0] * 14) for p, y, times, x1 in (("A", 1.0, 3, 1.0), ("A", 0.0, 2, 0.0), ("B", 1.0, 5, 0.0))]
    names = ", ".join(f"x{i} double" for i in range(N_COEFFICIENTS))
    train = spark.createDataFrame(rows, f"plaza string, y double, times long, {names}").repartition(3)
    found = _statistics(train, {"A": np.zeros(N_COEFFICIENTS)})
    assert list(found) == ["A"]
    n, loss, gradient, hessian = np.split(found["A"], [1, 2, 2 + N_COEFFICIENTS])
    assert n == 5 and abs(loss - 5 * np.log(2)) < 1e-12
    assert gradient[:2].tolist() == [-0.5, -1.5]
    assert hessian.reshape(16, 16)[:2, :2].tolist() == [[1.25, 0.75], [0.75, 0.75]]
