"""Passages that stand more than once in a corpus, byte by byte, by ranking positions on ever longer strings.

Sorting every position of a large corpus takes many times its size, so only some
positions are ranked, chosen by content: of all ANCHOR-byte strings inside a window
of ``least`` bytes, the one with the smallest hash. Equal windows choose the same
string at the same distance from their start, so a window can only repeat where
its chosen position does.

A position stands for all windows that chose it. Each round gives positions new
ranks by a longer string around them, the pair of the old rank and of the text
added:

* ``core``, the text that all of the position's windows share. Positions whose core
  is unique have no repeated window and leave.
* ``whole``, the text that any of them covers. If it is repeated, so are all windows.

Where neither decides, the position's windows are split into smaller runs for the
next round, down to single windows, whose core has ``least`` bytes and is their whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.llm.shingles import mix
from tollsight.llm.substrings import Substrings, hash_filter, known
from tollsight.llm.tables import free_name, join_groups, saved, text_hash

LEAST = 400
# The chosen strings take this part of a window.
ANCHOR_SHARE = 4
# Each round cuts a run of windows into so many parts.
PARTS = 7
# Bytes of text that are hashed in one go.
CHUNK = 1 << 18
_RUNS = "doc_id long, row_hash long, core long, whole long, run long, first int, last int"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_UPPER, _LOWER = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def _chosen(text: Substrings, ends: np.ndarray, least: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Chosen positions in joined texts that end at ``ends``, with their text's number and the first and last window that chose each."""
    none = np.zeros(0, np.int64)
    size = len(text.sums) - 1
    if size < least:
        return none, none, none, none
    best = (text.rolling(anchor) & _UPPER) | np.arange(size - anchor + 1, dtype=np.uint64)
    width = 1
    while 2 * width <= least - anchor + 1:  # the smallest of twice as many strings each time
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    rest = least - anchor + 1 - width
    best = np.minimum(best[: len(best) - rest], best[rest:])
    at = (best & _LOWER).astype(np.int64)
    begins = np.append(0, ends[:-1])
    for begin, end in zip(begins, ends):  # windows that reach into the next text
        at[max(begin, end - least + 1) : end] = -1
    first = np.flatnonzero(np.diff(at, prepend=-2))
    last = np.append(first[1:], len(at)) - 1
    real = at[first] >= 0
    at = at[first][real]
    return at, np.searchsorted(ends, at, side="right"), first[real], last[real]


def _name(row: np.ndarray, at: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """A hash for each run of windows, by its row, chosen position and distances from it."""
    return mix(mix(row + at.astype(np.uint64) * _ODD) + (near * 65536 + far).astype(np.uint64) * _ODD)


def _split(runs: tuple[np.ndarray, ...], reach: tuple[np.ndarray, np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """Runs (chosen position's number, distances from near to far) cut to ``width``, but for those without a window in reach."""
    number, near, far = runs
    cut = near[:, None] + width * np.arange(PARTS)
    number, near, far = np.repeat(number, PARTS), cut.ravel(), np.minimum(cut + width, far[:, None]).ravel()
    some = (near < far) & (reach[0][number] < far) & (reach[1][number] >= near)
    return number[some], near[some], far[some]


def _run_rows(texts: list[bytes], rows: np.ndarray, widths: list[int], open_runs: Broadcast | None, least: int, anchor: int) -> tuple[np.ndarray, ...]:
    """For the runs of the last of ``widths`` inside open ones: number of the text, core, whole, name, first and last window."""
    ends = np.cumsum([*map(len, texts)])
    text = Substrings(np.frombuffer(b"".join(texts), dtype=np.uint8))
    at, owner, first, last = _chosen(text, ends, least, anchor)
    begins = (ends - [*map(len, texts)])[owner]
    row, place, reach = rows[owner], at - begins, (at - last, at - first)
    number = np.arange(len(at))
    runs = number, np.zeros_like(number), np.full_like(number, widths[0])
    for width in widths[1:]:
        number, near, far = runs
        more = known(open_runs, _name(row[number], place[number], near, far))
        runs = _split((number[more], near[more], far[more]), reach, width)

    number, near, far = runs
    at, owner, begins = at[number], owner[number], begins[number]
    name = _name(row[number], place[number], near, far)
    core = mix(text.hashes(at - near, at - far + 1 + least) + (near * 65536 + far).astype(np.uint64) * _ODD)
    begin, end = at - far + 1, at - near + least
    inside = (begin >= begins) & (end <= ends[owner])
    whole = np.where(inside, text.hashes(np.where(inside, begin, 0), np.where(inside, end, 0)), mix(name))
    return owner, core, whole, name, np.maximum(first[number], begin) - begins, np.minimum(last[number], at - near) - begins


def _scanned(docs: DataFrame, widths: list[int], open_runs: Broadcast | None, least: int, anchor: int) -> DataFrame:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch["text"].cast(pa.binary())]
            rows = mix(batch["row_hash"].to_numpy().view(np.uint64) + batch["doc_id"].fill_null(-1).to_numpy().view(np.uint64) * _ODD)
            begin = size = 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= CHUNK or i == len(texts):
                    owner, *hashes, first, last = _run_rows(texts[begin:i], rows[begin:i], widths, open_runs, least, anchor)
                    of = batch.select(["doc_id", "row_hash"]).slice(begin, i - begin).take(pa.array(owner))
                    columns = [*of.columns, *(pa.array(h.view(np.int64)) for h in hashes), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_hash", "core", "whole", "run", "first", "last"])
                    begin, size = i, 0

    return docs.mapInArrow(scanned, _RUNS)


def _with_shared_core(runs: DataFrame, cores: Broadcast) -> DataFrame:
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known(cores, batch["core"].to_numpy().view(np.uint64))))

    return runs.mapInArrow(shared, runs.schema)


def repeated_windows(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc_id, row_hash, first, last): runs of byte positions in ``docs`` (doc_id, text) at which repeated strings of ``least`` bytes start.

    A string is repeated if it also starts anywhere else in the table, be it in the
    same text or in a repeated row. Runs don't overlap, but can touch.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("row_hash"), "text").where(F.octet_length("text") >= least)
    context, anchor = docs.sparkSession.sparkContext, max(1, least // ANCHOR_SHARE)
    widths, open_runs, found = [least - anchor + 1], None, []
    while True:
        runs = saved(_scanned(docs, widths, open_runs, least, anchor), "window-runs")
        every = runs.count()
        # Nearly all runs whose core no other has leave before anything but the core is shuffled.
        cores = context.broadcast(hash_filter(runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")))
        runs = _with_shared_core(runs, cores)
        kinds = saved(runs.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("run").alias("run")), "window-kinds")
        repeated = kinds.where("n > 1").drop("run")
        windows = join_groups(runs, repeated, ["core", "whole"], F.col("n") * 1000 > every)
        found.append(saved(windows.select("doc_id", "row_hash", "first", "last"), "repeated-windows"))
        cores.destroy()
        if widths[-1] == 1:
            if open_runs:
                open_runs.destroy()
            return reduce(DataFrame.union, found).distinct()
        # Of equal runs one goes on: it stands for all when others look for a part of it.
        unlike = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
        undecided = hash_filter(join_groups(kinds, unlike, ["core"], F.col("kinds") * 1000 > every).select("run"))
        if open_runs:
            undecided |= open_runs.value
            open_runs.destroy()
        open_runs = context.broadcast(undecided)
        widths.append(-(-widths[-1] // PARTS))


def _without(text: bytes, windows: list[dict] | None, least: int) -> dict:
    """The maximal covered spans of a text and what is left without them."""
    spans, kept, at = [], [], 0
    for first, last in sorted((w["first"], w["last"]) for w in windows or ()):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + least)
        else:
            spans.append([first, last + least])
    for begin, end in spans:
        kept.append(text[at:begin])
        at = end
    return {"spans": [{"begin": b, "end": e} for b, e in spans], "kept": b"".join(kept) + text[at:]}


def _with_cut(docs: DataFrame, least: int) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column added to it: struct of the text's repeated spans and of the bytes kept."""
    key, windows, cut = (free_name(docs, name) for name in ("row_hash", "windows", "cut"))
    found = repeated_windows(docs, least).groupBy("doc_id", "row_hash").agg(F.collect_list(F.struct("first", "last")).alias(windows))
    found = found.withColumnsRenamed({"doc_id": "found_id", "row_hash": "found_hash"})
    keyed = docs.withColumn(key, text_hash())
    joined = keyed.join(found, keyed["doc_id"].cast("long").eqNullSafe(found["found_id"]) & (keyed[key] == found["found_hash"]), "left")
    without = F.udf(lambda text, some: _without(text, some, least), "spans array<struct<begin int, end int>>, kept binary", useArrow=True)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return joined.select(*(keyed[c] for c in docs.columns), without(text, windows).alias(cut)), cut


def repeated_spans(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, spans (begin, end), kept.

    Spans are the maximal runs of bytes, in UTF-8, covered by strings of ``least``
    bytes that also start elsewhere in the table; kept holds all other bytes. Every
    occurrence counts and is covered, the first one too. A null text is an empty
    one; shorter texts have no spans; repeated rows repeat each other.
    """
    rows, cut = _with_cut(docs.select("doc_id", "text"), least)
    return rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), f"{cut}.spans", f"{cut}.kept")


def drop_repeated_passages(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` without the passages that ``repeated_spans`` finds; all rows and columns stay.

    Of a character cut in two nothing stays. A null text stays null.
    """
    rows, cut = _with_cut(docs, least)
    whole = F.udf(lambda kept: kept.decode("utf-8", "ignore"), "string", useArrow=True)
    text = F.when(F.size(f"{cut}.spans") > 0, whole(f"{cut}.kept")).otherwise(F.col("text")).alias("text")
    return rows.select(*(text if c.lower() == "text" else F.col(c) for c in docs.columns))
