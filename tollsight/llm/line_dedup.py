"""Lines that repeat, exactly or but for one word or character, across a corpus: found by their deletion neighbourhoods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.llm.shingles import hash_words, mix
from tollsight.llm.substrings import hash_filter, known
from tollsight.llm.tables import free_name, saved, text_hash

# Lines of at least so many words may differ in a word; shorter lines of at least so many characters, in a character.
LEAST_UNITS = 8
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_NONE = np.zeros(1, dtype=np.uint64)


def _units(words: list[bytes]) -> list[bytes]:
    """What a line is compared by: its words, or its characters if it has few words.

    A line feed marks characters, as no word has one; a blank is the mark alone.
    """
    if len(words) >= LEAST_UNITS:
        return words
    return [b"\n" + c.encode("utf-8", "surrogateescape").strip(b" ") for c in b" ".join(words).decode("utf-8", "surrogateescape")]


def _line_names(texts: list[bytes]) -> tuple:
    """For all lines that aren't blank: text, line number, units, name and four keys.

    The name is a hash of the units. Two lines that differ in one unit agree in a
    key: take the shorter line's number of units; if the difference isn't in the
    first half of so many units, the first half is equal, else the rest is.
    """
    lines = [(i, n, _units(words)) for i, text in enumerate(texts) for n, line in enumerate(text.split(b"\n")) if (words := line.split())]
    if not lines:
        return *np.zeros((2, 0), np.int64), [], np.zeros(0, np.int64), np.zeros((0, 4), np.int64)
    text, number, units = zip(*lines)
    size = np.array([*map(len, units)])
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    power, back = (np.cumprod(np.append(np.uint64(1), np.full(size.max(), base)), dtype=np.uint64) for base in (_BASE, _BACK))
    sums = np.append(_NONE, np.cumsum(hash_words(b" ".join(b" ".join(u) for u in units)) * power[place]))
    part = lambda begin, end: (sums[first + end] - sums[first + begin]) * back[begin]
    keys = []
    for short in (size, size - 1):
        half = short // 2
        keys += [part(np.zeros_like(half), half) + mix(short.astype(np.uint64) * _PLACE), part(size - short + half, size) + mix(short.astype(np.uint64) * _BASE)]
    name = mix(part(np.zeros_like(size), size) + size.astype(np.uint64))
    return np.array(text), np.array(number), units, name.view(np.int64), mix(np.column_stack(keys)).view(np.int64)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            text, number, units, name, keys = _line_names([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
            halves = pa.array([k if len(u) >= LEAST_UNITS else None for k, u in zip(keys, units)], pa.list_(pa.int64()))
            columns = [part["doc_id"].take(pa.array(text)), part["row_hash"].take(pa.array(text)), pa.array(number, pa.int32()), pa.array(name), halves]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_hash", "line_no", "name", "halves"])


def _half_shared(lines: DataFrame) -> DataFrame:
    """(name, place) of the first of equal ``lines``, where they share half their units with different ones; by chance, of some others."""
    halves = lines.where("halves is not null").select("name", F.explode("halves").alias("key"))
    shared = halves.groupBy("key").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low < high").select("key")
    bits = lines.sparkSession.sparkContext.broadcast(hash_filter(shared))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["halves"].flatten().to_numpy().view(np.uint64).reshape(-1, 4)
            yield batch.drop_columns(["halves"]).filter(pa.array(known(bits, keys).any(axis=1)))

    some = lines.where("halves is not null").select("doc_id", "row_hash", "line_no", "name", "halves")
    some = some.mapInArrow(near, "doc_id long, row_hash long, line_no int, name long")
    return saved(some.groupBy("name").agg(F.min(F.struct("doc_id", "row_hash", "line_no")).alias("place")), "near-firsts")


def _first_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(name, place, units) of the lines ``firsts`` (name, place), read anew from their texts instead of shuffling all texts."""
    bits, rows_bits = (docs.sparkSession.sparkContext.broadcast(hash_filter(firsts.select(c))) for c in ("name", F.col("place.row_hash").alias("row_hash")))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                part = part.filter(pa.array(known(rows_bits, part["row_hash"].to_numpy().view(np.uint64))))
                text, number, units, name, _ = _line_names([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
                long = np.array([len(u) >= LEAST_UNITS for u in units], dtype=bool)
                some = np.flatnonzero(long & known(bits, name.view(np.uint64)))
                of = part.select(["doc_id", "row_hash"]).take(pa.array(text[some]))
                spelled = pa.array([[u.decode() for u in units[i]] for i in some], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*of.columns, pa.array(number[some], pa.int32()), pa.array(name[some]), spelled], ["doc_id", "row_hash", "line_no", "name", "units"])

    rows = docs.mapInArrow(found, "doc_id long, row_hash long, line_no int, name long, units array<string>")
    first = F.min(F.struct(F.struct("doc_id", "row_hash", "line_no").alias("place"), "units")).alias("first")
    return rows.groupBy("name").agg(first).select("name", "first.*")


def _met(variants: DataFrame) -> DataFrame:
    """``variants`` without nearly all of those whose key no other has."""
    keys = variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    bits = variants.sparkSession.sparkContext.broadcast(hash_filter(keys))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known(bits, batch["key"].to_numpy().view(np.uint64))))

    return variants.mapInArrow(met, variants.schema)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all variants of each line with up to one unit left out.

    A variant has one key by itself and one with the place of the missing unit.
    Lines with a common second key differ in that unit; a line that is a whole
    variant of another lacks one of its units.
    """
    for batch in batches:
        lines, keys, whole = [], [], []
        for line, units in zip(batch["line"].to_pylist(), batch["units"]):
            hashes = hash_words(" ".join(units.as_py()).encode())
            n = len(hashes)
            place = mix(np.arange(1, n + 1, dtype=np.uint64) * _PLACE) | np.uint64(1)
            before = np.append(_NONE, np.cumsum(hashes * place))
            moved = np.append(_NONE, np.cumsum(hashes[1:] * place[:-1]))
            left_out = mix(before[:-1] + moved[-1] - moved)
            keys += [mix(before[-1:]), left_out, mix(left_out + place)]
            whole += [np.ones(1, bool), np.zeros(2 * n, bool)]
            lines.append(np.full(2 * n + 1, line))
        if lines:
            columns = [np.concatenate(lines), np.concatenate(keys).view(np.int64), np.concatenate(whole)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["line", "key", "whole"])


def _one_apart(a: list[str], b: list[str]) -> bool:
    """Whether two different lists differ by one unit changed, added or left out."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, row_hash, line_no) of lines in ``docs`` (doc_id, text) that repeat an earlier one.

    Lines are compared as lists of words; blank lines never repeat. Earlier is by
    doc_id (null first), a hash of the text and the line number. A line repeats
    another if the words are equal or if one unit is changed, added or left out: a
    word if both lines have at least LEAST_UNITS words, a character if both have
    fewer words but at least so many characters, single blanks between words
    included. The earlier line counts even if it repeats another itself.

    Only lines that share half their units with a different line can have a
    neighbour; only for these are variants made. In a group of equal variants
    every line is compared with the group's earliest only, as all are equally near.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("row_hash"), "text")
    lines = saved(docs.mapInArrow(_line_rows, "doc_id long, row_hash long, line_no int, name long, halves array<long>"), "lines")
    place = F.struct("doc_id", "row_hash", "line_no").alias("place")
    texts = _first_lines(docs, _half_shared(lines))
    texts = saved(texts.orderBy("place").withColumn("line", F.monotonically_increasing_id()), "near-lines")

    keys = saved(texts.select("line", "units").mapInArrow(_variants, "line long, key long, whole boolean"), "line-variants")
    keys = saved(_met(keys), "met-variants")
    groups = keys.groupBy("key").agg(F.min("line").alias("first"), F.min(F.when(F.col("whole"), F.col("line"))).alias("inner"), F.max("line").alias("last")).where("first < last")
    # A whole variant is near to every line of its group; without one, only keys that hold the place say that lines are near.
    pairs = keys.join(groups, "key").select("line", F.explode(F.array("first", "inner")).alias("other")).where("other < line").distinct()
    right = texts.select(F.col("line").alias("other"), F.col("units").alias("other_units"))
    is_near = F.udf(_one_apart, "boolean", useArrow=True)
    confirmed = pairs.join(texts, "line").join(right, "other").where(is_near("units", "other_units")).select("name").distinct()

    firsts = lines.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    firsts = firsts.join(confirmed.withColumn("near", F.lit(True)), "name", "left").where("copies > 1 or near").select("name", "first", "near")
    found = lines.select("doc_id", "row_hash", "line_no", "name").join(saved(firsts, "line-firsts"), "name")
    later = ~F.struct("doc_id", "row_hash", "line_no").eqNullSafe(F.col("first"))
    return found.where(F.col("near") | later).select("doc_id", "row_hash", "line_no")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; all columns and rows stay, and a null text stays null."""
    key, dropped = free_name(docs, "row_hash"), free_name(docs, "dropped_lines")
    found = repeated_lines(docs).groupBy("doc_id", "row_hash").agg(F.collect_set("line_no").alias(dropped)).withColumnsRenamed({"doc_id": "found_id", "row_hash": "found_hash"})
    keyed = docs.withColumn(key, text_hash())
    joined = keyed.join(found, keyed["doc_id"].cast("long").eqNullSafe(found["found_id"]) & (keyed[key] == found["found_hash"]), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(dropped, i)), "\n")
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(kept).alias("text")
    return joined.select(*(text if c.lower() == "text" else keyed[c] for c in docs.columns))
