"""Phrases whose words stand together more often than apart, mined from a sample and counted exactly on everything.

1. The phrases that are frequent in a sample of the documents are the proposal.
2. A pass over all documents counts the proposed phrases and their border: every
   phrase whose two parts, without its last and without its first word, are
   proposed. Any other phrase can't be frequent unless one of its parts is.
3. Where a phrase of the border turns out frequent, the proposal was too small:
   it is extended, and the next pass counts what this adds to the border.
4. When nothing is added, all frequent phrases are known. So far they were
   counted by hashes; a last pass counts them by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.llm.shingles import mix
from tollsight.llm.substrings import Substrings, hash_filter, known
from tollsight.llm.tables import join_groups, saved

LEAST, LONGEST, BEST = 10, 3, 2000
# One document in so many is in the sample.
SAMPLE = 8
# Bytes of text that are hashed in one go, and phrases that are counted in one go.
CHUNK, WAITING = 1 << 19, 1 << 21
# Capital letters as small ones, blanks as spaces, and whatever ends a piece as line feeds.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_STEP = np.uint64(0xA0761D6478BD642F)
# The bits of a hash that give way to the number of words.
_WORDS = np.uint64(15)


class _Chunk(NamedTuple):
    """Texts joined by line feeds, all in plain form, with the end of each and its language."""

    text: bytes
    ends: np.ndarray
    languages: list[bytes]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    """The texts of ``batches`` (text, lang) in chunks of about CHUNK bytes; a longer text is a chunk by itself."""
    texts, languages, size = [], [], 0

    def chunk() -> _Chunk:
        return _Chunk(b"\n".join(texts), np.cumsum([len(t) + 1 for t in texts]), languages)

    for batch in batches:
        for text, language in zip(batch["text"].cast(pa.binary()), batch["lang"].cast(pa.binary())):
            texts.append(text.as_py().translate(_PLAIN))
            languages.append(language.as_py())
            size += len(texts[-1])
            if size >= CHUNK:
                yield chunk()
                texts, languages, size = [], [], 0
    if texts:
        yield chunk()


@lru_cache(maxsize=4096)
def _seed(language: bytes) -> int:
    return int.from_bytes(blake2b(language, digest_size=8).digest())


def _phrases(chunk: _Chunk, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: the hash of the phrase at each word, whether it ends in the same piece, and its text's number."""
    data = np.frombuffer(chunk.text, dtype=np.uint8)
    breaks = data == 10
    inside = np.concatenate(([False], ~breaks & (data != 32), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    piece = np.cumsum(breaks)[begin]
    owner = np.searchsorted(chunk.ends, begin, side="right")
    seeds = np.array([*map(_seed, chunk.languages)], dtype=np.uint64)
    words = hashes = mix(Substrings(data).hashes(begin, end) ^ seeds[owner])
    yield hashes, np.ones(len(hashes), dtype=bool), owner
    for n in range(2, longest + 1):
        hashes = mix(hashes[:-1] * _STEP + words[n - 1 :])
        yield hashes, piece[n - 1 :] == piece[: len(hashes)], owner


def _hash_counts(texts: DataFrame, longest: int, least: int, proposed: Broadcast | None = None, before: Broadcast | None = None) -> DataFrame:
    """(hash) of phrases counted at least ``least`` times; the lowest bits of a hash are its phrase's number of words.

    Counts those whose parts are all ``proposed``, but not those whose parts were
    already proposed ``before``; without a proposal, all.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def rows() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(waiting or [np.zeros(0, np.uint64)]), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["hash", "n"])

        for chunk in _chunks(batches):
            part_now = part_before = None
            for n, (hashes, there, _) in enumerate(_phrases(chunk, longest), 1):
                if proposed is not None and n > 1:
                    there &= part_now[:-1] & part_now[1:]
                if before is not None:
                    there = there & ~(part_before[:-1] & part_before[1:]) if n > 1 else np.zeros_like(there)
                waiting.append(hashes[there] & ~_WORDS | np.uint64(n))
                if n < longest:
                    part_now = None if proposed is None else known(proposed, hashes)
                    part_before = None if before is None else known(before, hashes)
            if sum(map(len, waiting)) >= WAITING:
                yield rows()
        yield rows()

    counts = texts.mapInArrow(counted, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).select("hash")


def _text_counts(texts: DataFrame, longest: int, frequent: Broadcast) -> DataFrame:
    """(lang, phrase, words, n) of the ``frequent`` phrases; the phrase of no words counts all words of its language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            spelled = chunk.text.split()
            for n, (hashes, there, owner) in enumerate(_phrases(chunk, longest), 1):
                if n == 1:
                    of, times = np.unique(owner, return_counts=True)
                    yield _counted([chunk.languages[i] for i in of], [b""] * len(of), 0, times)
                at = np.flatnonzero(there & known(frequent, hashes))
                _, first, times = np.unique(hashes[at], return_index=True, return_counts=True)
                at = at[first]
                yield _counted([chunk.languages[i] for i in owner[at]], [b" ".join(spelled[i : i + n]) for i in at], n, times)

    counts = texts.mapInArrow(counted, "lang string, phrase string, words int, n long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _counted(languages: list[bytes], phrases: list[bytes], words: int, times: np.ndarray) -> pa.RecordBatch:
    text = lambda values: pa.array(values, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([text(languages), text(phrases), pa.array(np.full(len(times), words, np.int32)), pa.array(times)], ["lang", "phrase", "words", "n"])


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, n): all phrases of 1 to ``longest`` words that stand at least ``least`` times in ``docs`` (text, lang).

    Also one row per language with an empty phrase and the number of all its words.
    ``longest`` is 15 at most.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    context = docs.sparkSession.sparkContext
    sample = _hash_counts(texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0), longest - 1, max(2, least // (2 * SAMPLE)))
    proposed, before = context.broadcast(hash_filter(sample)), None
    frequent = np.zeros_like(proposed.value)
    while True:
        found = saved(_hash_counts(texts, longest, least, proposed, before), "frequent-phrases")
        frequent |= hash_filter(found)
        more = proposed.value | hash_filter(found.where(F.expr(f"hash & {_WORDS}") < longest))
        if (more == proposed.value).all():
            break
        if before:
            before.destroy()
        proposed, before = context.broadcast(more), proposed
    counts = saved(_text_counts(texts, longest, context.broadcast(frequent)), "phrase-counts")
    return counts.where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language of ``docs`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    Texts are split into pieces at .,;:!? and line ends, and pieces into words at
    blanks; A-Z count as a-z. A null text is empty, a null language is 'und', and
    repeated rows count each time. No words give no rows.

    n: words of the language. a: occurrences of the phrase. A phrase is cut in two
    where its parts, which occur l and r times, make it least surprising:
    score = floor(1000000 * a * a / (l * r)). A phrase inside a longer frequent one
    that has at least half as many occurrences is left out. Equal scores are ranked
    by a, then by the phrase.
    """
    counts = frequent_phrases(docs, least, longest)
    total = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    word = F.split("phrase", " ")
    piece = lambda begin, size: F.array_join(F.slice(word, begin, size), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    sides = F.array(F.struct(F.lit(True).alias("left"), piece(F.lit(1), F.col("k")).alias("part")), F.struct(F.lit(False).alias("left"), piece(F.col("k") + 1, F.col("words") - F.col("k")).alias("part")))
    sides = cuts.select("lang", "phrase", "a", "k", F.inline(sides))
    # A part with over a thousandth of all words can be in very many phrases; there are at most a thousand of each length.
    every = total.agg(F.sum("total")).first()[0] or 0
    parts = counts.where(f"words between 1 and {longest - 1}").select("lang", F.col("phrase").alias("part"), "n")
    counted = join_groups(sides, parts, ["lang", "part"], F.col("n") * 1000 > every)
    count = lambda left: F.max(F.when(F.col("left") == left, F.col("n")))
    cuts = counted.groupBy("lang", "phrase", "a", "k").agg(count(True).alias("l"), count(False).alias("r"))
    cuts = cuts.withColumn("score", F.expr("cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: piece(at, size)))
    around = phrases.where("words > 2").select("lang", F.explode(F.flatten(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    first = kept.withColumn("rank", rank("lang", F.pmod(F.hash("phrase"), F.lit(64)))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", rank("lang")).where(F.col("rank") <= best).join(F.broadcast(total), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
