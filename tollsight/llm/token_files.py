"""Token ids of a corpus in files that give access to any id without decoding the rest.

A file is Parquet; each row is a shard of consecutive documents: their ids and
lengths, and the token ids as directly addressable codes. Spark's own writer
commits the files, so lost or repeated tasks leave no half-written ones, and any
store that Spark reads can hold them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollsight.llm.tables import text_hash

END_ID = 0
# Token ids in a shard; a longer document has a shard of its own.
SHARD_IDS = 1 << 20
# Bits of a bitmap between two entries of its rank directory.
RANK_STEP = 512
# Pieces of text whose ids are remembered between batches, about.
KEPT_PIECES = 600_000
BATCH = 500

_MORE_SPACE = re.compile(r" \s|\s ")
_FIELDS = "part int, shard int, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, codes binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of non-negative ids below 2**32.

    Level k holds byte k of every id that needs it, so each level is an array
    that can be indexed. A bitmap marks the ids of a level that go on in the
    next one; their place there is the number of marks before them, which a
    directory of running counts gives in constant time. Layout: number of
    levels, then the size of each, as 64-bit integers; then per level the bytes,
    the bitmap and the directory of 64-bit counts.
    """
    rest, sizes, parts = ids.astype(np.uint32), [], []
    while len(rest) or not sizes:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        sizes.append(len(rest))
        parts += [(rest & 255).astype(np.uint8).tobytes(), marks.tobytes(), (np.cumsum(counts) - counts).tobytes()]
        rest = rest[more] >> 8
    return np.array([len(sizes), *sizes], dtype=np.int64).tobytes() + b"".join(parts)


class PackedIds:
    """Reads what ``pack_ids`` wrote: single ids by place, or all of them."""

    def __init__(self, codes: bytes) -> None:
        levels = int(np.frombuffer(codes, np.int64, 1)[0])
        at, self.levels = 8 * (levels + 1), []
        for n in np.frombuffer(codes, np.int64, levels, 8).tolist():
            marks, steps = -(-n // 8), -(-n // RANK_STEP)
            self.levels.append((np.frombuffer(codes, np.uint8, n, at), np.frombuffer(codes, np.uint8, marks, at + n), np.frombuffer(codes, np.int64, steps, at + n + marks)))
            at += n + marks + 8 * steps

    def __getitem__(self, place: int) -> int:
        value = shift = 0
        for low, marks, counts in self.levels:
            value |= int(low[place]) << shift
            if not marks[place >> 3] >> (place & 7) & 1:
                return value
            shift += 8
            first = place // RANK_STEP * (RANK_STEP // 8)
            before = int.from_bytes(marks[first : (place >> 3) + 1].tobytes(), "little") & ((1 << (place - 8 * first)) - 1)
            place = int(counts[place // RANK_STEP]) + before.bit_count()
        raise ValueError("an id goes on behind the last level")

    def all(self) -> np.ndarray:
        value = np.zeros(0, np.uint32)
        for low, marks, _ in reversed(self.levels):
            upper, value = value, low.astype(np.uint32)
            value[np.unpackbits(marks, count=len(low), bitorder="little").astype(bool)] |= upper << np.uint32(8)
        return value


class PieceEncoder:
    """A byte-level tokenizer of the ``tokenizers`` library that works on each distinct piece of text once.

    Such a tokenizer never joins a word to the blank after it. So a text in which
    no blank has white space beside it can be cut before every blank.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {}

    def _new(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        whole = {i: b"" for i, t in enumerate(texts) if not t}
        odd = [i for i, t in enumerate(texts) if t and _MORE_SPACE.search(t)]
        whole.update(zip(odd, self._new([texts[i] for i in odd])))
        pieces = [[] if i in whole else t.replace(" ", "\0 ").split("\0") if "\0" not in t else [t] for i, t in enumerate(texts)]
        now = set().union(*pieces)
        if len(self.known) > KEPT_PIECES:
            self.known = {p: self.known[p] for p in now & self.known.keys()}
        new = list(now - self.known.keys())
        self.known.update(zip(new, self._new(new)))
        return [whole[i] if i in whole else b"".join(map(self.known.__getitem__, p)) for i, p in enumerate(pieces)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids to ``folder``.

    Documents come in ascending order of doc_id, null first, and each is followed
    by END_ID; a null text has only that. Rows that repeat a doc_id are ordered
    by a hash of their text. ``tokenizer_file`` is a path that every executor can
    open.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = piece_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], dtype=np.uint32).tobytes()
        doc_ids, texts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype=np.uint32)
            row = {"part": part, "shard": shard, "doc_ids": doc_ids, "sizes": [len(t) // 4 for t in texts], "n_ids": len(ids), "codes": pack_ids(ids)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("codes", pa.binary())]))

        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.slice(at, BATCH)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
                    if texts and size + len(ids) > 4 * SHARD_IDS:
                        yield packed()
                        doc_ids, texts, size, shard = [], [], 0, shard + 1
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(texts[-1])
        if texts:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash().alias("row_hash"))
    rows = rows.repartitionByRange("doc_id", "row_hash").sortWithinPartitions("doc_id", "row_hash")
    rows.select("doc_id", "text").mapInArrow(shards, _FIELDS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in ``folder``, each with ``start``, the number of ids in all shards before it."""
    shards = spark.read.schema(_FIELDS).parquet(folder)
    order = Window.orderBy("part", "shard")
    starts = shards.select("part", "shard", "n_ids").withColumn("start", F.sum("n_ids").over(order) - F.col("n_ids"))
    return shards.join(starts.drop("n_ids"), ["part", "shard"])


def document_tokens(shards: DataFrame) -> DataFrame:
    """One row per document of ``shards``: doc_id, start, n_tokens and ids_crc32, the checksum of its ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, sizes, codes, start = (batch[c][row] for c in ("doc_ids", "sizes", "codes", "start"))
                ids, sizes = PackedIds(codes.as_py()).all().tobytes(), sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return shards.select("doc_ids", "sizes", "codes", "start").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
