"""Document quality learned from preferences: a Bradley-Terry model over measures of each whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollsight.llm.shingles import hash_words, mix
from tollsight.llm.tables import free_name

# Labelled documents used for fitting, at most; drawn by a hash of their id.
FIT_ROWS = 20_000
# Preference pairs for each document of the rarer label.
PAIRS_EACH = 20
# The score given to the learned threshold.
CUT = 0.3
CHUNK_BYTES = 1 << 20

# Classes of bytes: other, digit, capital, mark, white space. Marks are signs that prose hardly uses.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[48:58], _CLASS[65:91] = 1, 2
_CLASS[list(b"#$%&*!|^~<>{}\\")] = 3
_CLASS[list(b" \t\n\v\f\r")] = 4


def text_measures(texts: list[bytes | None]) -> np.ndarray:
    """One row per UTF-8 text: shares of marks (plain, and capped at a twentieth), capitals, digits,
    words that repeat the word before, and word pairs seen before in the text (plain, and capped
    at a fifth); then the logarithm of the number of words and the mean word length. A text
    without words has only zeros.
    """
    out = np.zeros((len(texts), 9))
    places: list[int] = []
    chunk: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        words = text.split() if text else []
        if words:
            places.append(i)
            chunk.append(b" ".join(words))
            size += len(chunk[-1])
        if size >= CHUNK_BYTES or places and i == len(texts) - 1:
            out[places] = _chunk_measures(chunk)
            places, chunk, size = [], [], 0
    return out


def _chunk_measures(texts: list[bytes]) -> np.ndarray:
    n = len(texts)
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    kinds = np.bincount(np.repeat(np.arange(n), sizes) * 5 + _CLASS[data], minlength=5 * n).reshape(n, 5)
    letters, words = sizes - kinds[:, 4], kinds[:, 4]

    hashes = hash_words(b" ".join(texts).lower())
    owner = np.repeat(np.arange(n), words)
    inside = owner[1:] == owner[:-1]
    again = np.bincount(owner[1:][inside & (hashes[1:] == hashes[:-1])], minlength=n)
    pairs = mix(hashes[1:] + mix(hashes[:-1] + owner[1:].astype(np.uint64)))[inside]
    _, first = np.unique(pairs, return_index=True)
    seen = np.maximum(words - 1, 0) - np.bincount(owner[1:][inside][first], minlength=n)

    # The added constants keep a single odd sign or word from condemning a short text.
    marks, seen = kinds[:, 3] / (letters + 20), seen / (words + 5)
    return np.column_stack(
        [marks, np.minimum(20 * marks, 1), kinds[:, 2] / (letters + 20), kinds[:, 1] / (letters + 20), again / (words + 5), seen, np.minimum(5 * seen, 1), np.log1p(words), letters / words]
    )


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures, and the strength that scores CUT."""

    weights: np.ndarray
    threshold: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        strength = text_measures(texts) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(strength, -500, 500) - np.log(CUT / (1 - CUT))))


def fit_preferences(measures: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> QualityModel:
    """Fit document strengths so that good documents win against bad ones.

    A pair is won with the logistic probability of the difference of strengths,
    which are linear in the measures. The threshold is the quantile of strength
    that errs least on the given documents. Without both labels every document
    scores 0.5 or, with bad ones only, 0.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(measures.shape[1]), np.log(CUT / (1 - CUT)) if good.all() else np.inf)
    draw = np.random.default_rng(0)
    won, lost = measures[good], measures[~good]
    n = PAIRS_EACH * min(len(won), len(lost))
    scale = measures.std(axis=0) + 1e-9
    gaps = (won[draw.permutation(n) % len(won)] - lost[draw.permutation(n) % len(lost)]) / scale
    weights = np.zeros(gaps.shape[1])
    for _ in range(100):
        miss = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        slope = penalty * weights - gaps.T @ miss / n
        bend = (gaps * (miss * (1 - miss))[:, None]).T @ gaps / n + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    weights /= scale
    strength = measures @ weights
    order = np.argsort(strength, kind="stable")
    ranked = strength[order]
    errors = np.append(0, np.cumsum(np.where(good[order], 1, -1)))  # relative, by the number of documents below the cut
    errors[1:-1][ranked[1:] == ranked[:-1]] = len(good)
    at = int(np.argmin(errors))
    edges = np.concatenate(([ranked[0] - 1], ranked, [ranked[-1] + 1]))
    return QualityModel(weights, float((edges[at] + edges[at + 1]) / 2))


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1; ``usable`` rows only).

    Uses up to FIT_ROWS labelled documents. Rows with a null, and ids labelled
    both ways, are left out.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)")
    known = known if usable is None else known.where(usable)
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    known = known.select(F.col("doc_id").alias("labelled_id"), "quality").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(FIT_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id")).select("text", "quality")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_measures(batch["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch["quality"]], ["measures", "quality"])

    rows = texts.mapInArrow(measured, "measures array<double>, quality int").toArrow()
    if not len(rows):
        return fit_preferences(np.zeros((0, 9)), np.zeros(0, dtype=bool))
    measures = np.array(rows["measures"].to_pylist())
    order = np.lexsort(measures.T)  # rows arrive in any order
    return fit_preferences(measures[order], rows["quality"].to_numpy()[order] == 1)


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each text; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(texts.slice(at, 1000).cast(pa.binary()).to_pylist()) for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(column, score("text"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below the threshold learned from ``labels``."""
    score = free_name(docs, "score")
    return score_quality(docs, train_quality(docs, labels), score).where(F.col(score) >= CUT).drop(score)
