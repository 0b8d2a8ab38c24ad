"""Secrets in texts: candidates found by their form, false ones removed by a random forest."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.llm.tables import saved

# Most frequent words that count as the dictionary.
DICTIONARY_WORDS = 20_000
# Labelled findings used for training, at most.
FIT_ROWS = 50_000
# Slots for the words around a candidate and for the parts of its path.
SLOTS = 64

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
_DIGIT = re.compile(r"[0-9]")
_PART = re.compile(r"[^\W_]+")
_FIELDS = "doc_id long, path string, start long, value string, before string, after string"


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Strings in ``docs`` (doc_id, text, path) that have the form of a key: at least 16 signs, a digit among them.

    One row each: doc_id, path, start, value, and the 40 characters before and after.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _FIELDS.split(", ")]
        for batch in batches:
            rows = [
                (doc_id, place, m.start(), m[0], text[max(0, m.start() - 40) : m.start()], text[m.end() : m.end() + 40])
                for doc_id, place, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "path", "text")))
                for m in _CANDIDATE.finditer(text or "")
                if _DIGIT.search(m[0])
            ]
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(path).cast("string").alias("path"), "text").mapInArrow(found, _FIELDS)


def dictionary(docs: DataFrame) -> list[str]:
    """The most frequent words of three to twelve letters, counted over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\w])[^\W\d_]{3,12}(?![\w])"), F.lit(0))).alias("word"))
    return [row.word for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def _slot(word: str) -> int:
    return zlib.crc32(word.encode()) % SLOTS


class _Measures:
    """Turns a candidate with its surroundings into numbers."""

    def __init__(self, words: list[str]) -> None:
        self.words = frozenset(words)
        self.steps = Counter(pair for word in words for pair in zip(word, word[1:]))
        self.starts = Counter(letter for word in words for letter in word[:-1])

    def __call__(self, value: str, path: str, before: str, after: str) -> list[float]:
        small, n = value.lower(), len(value)
        # Mean logarithm of how often the dictionary goes from each character to the next one.
        flow = sum(log((self.steps[a, b] + 0.5) / (self.starts[a] + 20)) for a, b in zip(small, small[1:])) / max(n - 1, 1)
        kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
        turns = sum(a != b for a, b in zip(kind, kind[1:])) / max(n - 1, 1)
        covered = at = 0
        while at < n:
            size = next((s for s in range(min(12, n - at), 2, -1) if small[at : at + s] in self.words), 0)
            covered += size
            at += size or 1
        around = [0.0] * (2 * SLOTS)
        for word in _PART.findall(before.lower())[-3:] + _PART.findall(after.lower())[:2]:
            around[_slot(word)] = 1.0
        for part in _PART.findall(path.lower()):
            around[SLOTS + _slot(part)] = 1.0
        signs = [float(before.rstrip(" \"'").endswith(("=", ":"))), float(before.endswith(('"', "'"))), len(set(small)) / n]
        return [float(n), flow, turns, covered / n, kind.count("d") / n, *signs, *around]


def _measured(findings: DataFrame, words: list[str]) -> DataFrame:
    shared = findings.sparkSession.sparkContext.broadcast(words)  # bounded by DICTIONARY_WORDS

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _Measures(shared.value)
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("value", "path", "before", "after")))
            numbers = [measure(*(v or "" for v in row)) if row[0] else [0.0] * (8 + 2 * SLOTS) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.list_(pa.float64()))], [*batch.schema.names, "measures"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in findings.schema.fields)
    return findings.mapInArrow(measured, f"{fields}, measures array<double>").withColumn("features", array_to_vector("measures")).drop("measures")


def train_forest(findings: DataFrame, words: list[str]) -> RandomForestClassificationModel:
    """Fit on labelled findings: value, path, before, after and is_secret (0 or 1; other rows are left out).

    Uses up to FIT_ROWS of them, drawn by a hash. Both labels must occur.
    """
    columns = ["value", "path", "before", "after"]
    known = findings.where("value is not null and is_secret in (0, 1)").select(*columns, F.col("is_secret").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64(*columns), *columns, "label").limit(FIT_ROWS)
    return RandomForestClassifier(numTrees=40, maxDepth=12, seed=7, featureSubsetStrategy="onethird").fit(saved(_measured(known, words).select("features", "label"), "labelled-findings"))


def scan_secrets(docs: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate in ``docs`` with the forest's verdict: doc_id, start, value, probability, is_secret.

    ``findings`` are earlier candidates that someone labelled. If all of them have the
    same label, every candidate gets it; without any, nothing can be ruled out and all
    count as secrets. A null text or path counts as empty; repeated rows give repeated
    candidates; no documents give no rows.
    """
    candidates = find_candidates(docs, path)
    labels = {row.is_secret for row in findings.where("value is not null and is_secret in (0, 1)").select("is_secret").distinct().collect()}
    if len(labels) < 2:
        verdict = F.lit(0 if labels == {0} else 1)
        return candidates.select("doc_id", "start", "value", verdict.cast("double").alias("probability"), verdict.alias("is_secret"))
    words = dictionary(docs)
    scored = train_forest(findings, words).transform(_measured(candidates, words))
    chance = F.element_at(vector_to_array("probability"), -1)
    return scored.select("doc_id", "start", "value", chance.alias("probability"), F.col("prediction").cast("int").alias("is_secret"))
