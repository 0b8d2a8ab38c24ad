"""Spelling variants: rare words one character away from a much more frequent one.

Words are joined through two tries, one of the words and one of the reversed words.
Each beginning of a word is a node of the first, each ending a node of the second;
a node's number is a hash of its path. A pair of numbers names a beginning and an
ending. Two words differ in one replaced character if they agree in the pair around
it, and one lacks a character of the other if the pair around that character is, in
the shorter word, a beginning and the ending right behind it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.llm.tables import saved

WORD = "[A-Za-zÀ-ÿ]+"
SHORTEST, LEAST, TIMES = 6, 5, 5
# Different words that a task counts before it hands the counts on.
KEPT = 500_000


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` characters stands in ``docs`` (text).

    Words are runs of WORD, with A-Z as a-z. A null text has none; repeated rows
    count each time.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = re.compile(WORD), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found = Counter(split.findall((text.as_py() or "").encode().lower().decode()))
                for word, n in found.items():
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) >= KEPT:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _near(words: DataFrame) -> DataFrame:
    """(word, n_near, best): for ``words`` (word, n) with near ones, how many they have and the most frequent (n, word).

    Words that meet at a pair of nodes all differ in the same character, so there are
    no more of them than the alphabet has letters, and one that lacks it.
    """
    size = F.length("word")
    begin = lambda i: F.xxhash64(F.substring("word", F.lit(1), i), F.lit("begin"))
    end = lambda i: F.xxhash64(F.substring("word", i + 1, size), F.lit("end"))
    character = lambda i: F.substring("word", i + 1, F.lit(1))
    # Leaving out either of two equal neighbours gives the same word: the last one counts.
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(begin(i).alias("begin"), end(i + 1).alias("end"), (character(i) != character(i + 1)).alias("longer"), F.lit(False).alias("shorter")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(begin(i).alias("begin"), end(i).alias("end"), F.lit(False).alias("longer"), F.lit(True).alias("shorter")))
    pairs = words.select("word", "n", F.inline(F.concat(skipped, whole)))
    entry = F.struct((-F.col("n")).alias("order"), "word", "longer", "shorter")
    met = pairs.groupBy("begin", "end").agg(F.sort_array(F.collect_list(entry)).alias("all")).where("size(all) > 1")
    met = met.select("all", F.explode("all").alias("one"))
    near = F.expr("filter(all, other -> other.word != one.word and (one.shorter and other.longer or other.shorter and one.longer or not one.shorter and not other.shorter))")
    found = met.select("one.word", near.alias("near")).where("size(near) > 0")
    best = F.struct(F.col("near")[0]["order"].alias("order"), F.col("near")[0]["word"].alias("word"))
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """One row for each of ``words`` (word, n; each word once): word, form, root, n, n_near, form_n.

    Words are near if one inserted, deleted or replaced character tells them apart;
    n_near counts them. form is the near word with the greatest n (then the first by
    code point), if it has at least ``times`` the word's own; form_n is its n. root is
    the last word on the way from form to form, the word itself without a form. Words
    of one character or none are near to others like any. No words give no rows.
    """
    near = words.join(_near(words), "word", "left")
    form_n = -F.col("best.order")
    chosen = form_n >= times * F.col("n")
    found = saved(near.select("word", F.when(chosen, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, form_n).alias("form_n")), "word-forms")

    # Forms are ever more frequent, so ways are short; each round doubles the steps taken.
    ways = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = saved(ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if not ways.where("moved").limit(1).count():
            break
        ways = ways.drop("moved")
    rooted = found.join(ways.select("word", "root"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
