"""Mixing sources to target weights: exact block quotas, split over output shards by a random tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollsight.llm.tables import saved, text_hash

# No source is repeated more often than this.
MOST_PASSES = 3
# Words in a block, about, and the least number of blocks of a source.
BLOCK_WORDS, LEAST_BLOCKS = 1 << 20, 4
# Words in an output shard, about.
SHARD_WORDS = 1 << 23


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in order of their names, null last, weigh 1, 2, 3, 1, 2, 3 and so on
    and share the total size. No target exceeds MOST_PASSES times its source;
    what is cut off goes to the others by weight. A source is capped if its
    ceiling per unit of weight lies below the common share per unit of weight
    that is left after capping all sources with lower ceilings.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", ((F.row_number().over(names) - 1) % 3 + 1).cast("double")).withColumn("ceiling", MOST_PASSES * F.col("source_size").cast("double"))
    low = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    up, all_rows = low.rowsBetween(Window.currentRow, Window.unboundedFollowing), low.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = F.sum("ceiling").over(low.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("ceiling")
    # Of sources with equal ceilings per weight, the first in order has the common share: before it, nothing is capped.
    share = (F.sum("source_size").over(all_rows) - below) / F.sum("weight").over(up)
    free = weighed.withColumn("below", below).withColumn("share", F.greatest(share, F.lit(0.0))).withColumn("free", F.col("ceiling") >= F.col("share") * F.col("weight"))
    common = F.min(F.when(F.col("free"), F.struct(F.col("ceiling") / F.col("weight"), "below", "share"))).over(all_rows)["share"]
    target = F.when(F.col("free"), common * F.col("weight")).otherwise(F.col("ceiling"))
    return free.select("source", "source_size", F.coalesce(F.least(target, "ceiling"), F.lit(0.0)).alias("target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal each source's draws out to ``shards`` shards: (source, shard, first, quota).

    ``quotas`` has one row per source (source, draws). A tree of shard ranges is
    split from the top: the left half of a range gets its share of the range's
    draws without replacement, so that the numbers by source follow the
    multivariate hypergeometric distribution; the right half gets the rest. Each
    draw in turn goes left with probability (places left) / (draws left). The
    quotas add up exactly; ``first`` is the number of the source's draws that
    earlier shards got.
    """
    ordered = F.expr("array_sort(collect_list(struct(source is null as unnamed, source, draws)))")
    nodes = quotas.agg(ordered.alias("s")).select(F.lit(0).alias("low"), F.lit(shards).alias("high"), F.expr("s.source").alias("names"), F.expr("s.draws").alias("draws"))
    left = f"""aggregate(draws,
        named_struct('rest', total, 'places', total * (middle - low) div (high - low), 'left', cast(array() as array<bigint>)),
        (node, n) -> aggregate(if(n > 0, sequence(1L, n), cast(array() as array<bigint>)),
            named_struct('rest', node.rest, 'places', node.places, 'got', 0L),
            (a, i) -> if(pmod(xxhash64({seed}, low, high, a.rest), 1L << 52) / (1L << 52) * a.rest < a.places,
                named_struct('rest', a.rest - 1, 'places', a.places - 1, 'got', a.got + 1),
                named_struct('rest', a.rest - 1, 'places', a.places, 'got', a.got)),
            a -> named_struct('rest', a.rest, 'places', a.places, 'left', node.left || array(a.got)))).left"""
    halves = """if(high - low = 1, array(named_struct('low', low, 'high', high, 'draws', draws)), array(
        named_struct('low', low, 'high', middle, 'draws', lefts),
        named_struct('low', middle, 'high', high, 'draws', zip_with(draws, lefts, (n, l) -> n - l))))"""
    for _ in range((shards - 1).bit_length()):
        nodes = nodes.withColumn("middle", F.expr("(low + high) div 2")).withColumn("total", F.expr("aggregate(draws, 0L, (a, n) -> a + n)"))
        nodes = nodes.withColumn("lefts", F.expr(left)).select("names", F.explode(F.expr(halves)).alias("node")).select("names", "node.*")
    each = nodes.select(F.col("low").alias("shard"), F.explode(F.arrays_zip(F.col("names").alias("source"), F.col("draws").alias("quota"))).alias("e")).select("e.source", "shard", "e.quota")
    earlier = F.sum("quota").over(Window.partitionBy("source").orderBy("shard")) - F.col("quota")
    return each.withColumn("first", earlier)


@dataclass(frozen=True)
class MixPlan:
    """Small tables that tell for any document how the mix takes it."""

    sources: DataFrame  # source, source_size, target, blocks
    draws: DataFrame  # source, block, edge, shards: the output shards that get the block, one per draw
    fitting: DataFrame  # source, doc_id, row_hash: documents that fill up the last, partly drawn block
    shards: int
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """(doc, source_size, target, shards): each row of ``docs`` as a struct, and the shards that get it."""
        rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("row_hash"))
        return self.place(rows).select("doc", "source_size", "target", "shards")

    def place(self, rows: DataFrame) -> DataFrame:
        """Add source_size, target and shards to rows with source, doc_id and row_hash."""
        named = rows.join(self.sources, rows["source"].eqNullSafe(self.sources["source"]), "left").select(rows["*"], "source_size", "target", "blocks")
        named = named.withColumn("block", block_of(self.seed))
        dealt = named.join(self.draws, named["source"].eqNullSafe(self.draws["source"]) & (named["block"] == self.draws["block"]), "left").select(named["*"], "edge", F.col("shards").alias("drawn"))
        fits = dealt["edge"] & dealt["source"].eqNullSafe(self.fitting["source"]) & dealt["doc_id"].eqNullSafe(self.fitting["doc_id"]) & (dealt["row_hash"] == self.fitting["row_hash"])
        found = dealt.join(self.fitting, fits, "left").select(dealt["*"], self.fitting["row_hash"].isNotNull().alias("fits"))
        return found.withColumn("shards", F.expr("if(edge and not fits, slice(drawn, 1, size(drawn) - 1), drawn)")).drop("blocks", "block", "edge", "drawn", "fits")


def block_of(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "row_hash", F.lit(seed)), F.col("blocks"))


def _later_documents(dealt: DataFrame, blocks: DataFrame, rooms: DataFrame) -> DataFrame:
    """(source, doc_id, row_hash, block) of documents behind the edge block that fill its source's ``rooms`` (source, left).

    Numbers of documents by size decide how many of each size are taken, longest
    first; the first blocks then give theirs. So no task holds a source's documents.
    """
    rooms = blocks.where("room <= 0").join(rooms, blocks["source"].eqNullSafe(rooms["source"])).select(blocks["source"], "block", "left")
    here = dealt["source"].eqNullSafe(rooms["source"]) & (dealt["block"] == rooms["block"]) & (dealt["size"] > 0) & (dealt["size"] <= rooms["left"])
    docs = dealt.join(rooms, here).select(dealt["source"], dealt["block"], "doc_id", "row_hash", "size", "left")
    docs = docs.groupBy("source", "block", "doc_id", "row_hash").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
    docs = saved(docs, "documents-behind-edge")

    counts = saved(docs.groupBy("source", "block", "size").agg(F.count("*").alias("n"), F.first("left").alias("left")), "later-sizes")
    sizes = counts.groupBy("source", "size").agg(F.sum("n").alias("n"), F.first("left").alias("left"))
    sizes = sizes.groupBy("source").agg(F.first("left").alias("left"), F.expr("array_sort(collect_list(struct(-size as size, n)))").alias("sizes"))
    take = """aggregate(sizes, struct(left as room, cast(array() as array<struct<size:bigint,wanted:bigint>>) as taken),
        (a, s) -> if(-s.size <= a.room, struct(a.room + s.size * least(s.n, floor(a.room / -s.size)) as room,
            a.taken || array(struct(-s.size as size, least(s.n, floor(a.room / -s.size)) as wanted)) as taken), a)).taken"""
    wanted = sizes.select("source", F.inline(F.expr(take)))

    shares = counts.join(wanted, counts["source"].eqNullSafe(wanted["source"]) & (counts["size"] == wanted["size"])).select(counts["*"], "wanted")
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("block")) - F.col("n")
    shares = shares.withColumn("share", F.col("wanted") - before).where("share > 0").select("source", "block", "size", "share")
    same = docs["source"].eqNullSafe(shares["source"]) & (docs["block"] == shares["block"]) & (docs["size"] == shares["size"])
    number = F.row_number().over(Window.partitionBy("source", "block", "size").orderBy("row_hash", "doc_id"))
    return docs.join(shares, same).select(docs["*"], "share").withColumn("number", number).where("number <= share").select("source", "doc_id", "row_hash", "block")


def plan_mix(words: DataFrame, shards: int | None = None, seed: int = 0) -> MixPlan:
    """Plan the mix from one row per document (doc_id, source, row_hash, size: its words).

    Documents are dealt into blocks by a hash, so a source's blocks in order are
    a random permutation of it. A source is drawn whole as often as its target
    allows; the rest is drawn block by block, and of the block that crosses the
    target the documents that still fit, longest first. What room is left then goes
    to documents of the later blocks, again longest first, until none fits. Draws
    are then divided among the shards by ``split_quotas``, each shard getting the
    next ones in order. Without a number of ``shards``, there is one for every
    SHARD_WORDS words. Documents without words are never used to fill a target.
    """
    shards = shards or max(1, round((words.agg(F.sum("size")).first()[0] or 0) / SHARD_WORDS))
    sources = source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = saved(sources.withColumn("blocks", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS))), "source-targets")
    dealt = words.join(sources, words["source"].eqNullSafe(sources["source"])).select(words["*"], "source_size", "target", "blocks").withColumn("block", block_of(seed))

    blocks = dealt.groupBy("source", "source_size", "target", "block").agg(F.sum("size").alias("block_size")).where("source_size > 0")
    blocks = blocks.withColumn("whole", F.floor(F.col("target") / F.col("source_size")))
    before = F.sum("block_size").over(Window.partitionBy("source").orderBy("block")) - F.col("block_size")
    blocks = blocks.withColumn("room", F.col("target") - F.col("whole") * F.col("source_size") - before)
    blocks = saved(blocks.select("source", "block", "whole", "room", F.expr("room > 0 and room < block_size").alias("edge")), "source-blocks")

    last = blocks.where("edge").select("source", "block", "room")
    last = dealt.join(last, dealt["source"].eqNullSafe(last["source"]) & (dealt["block"] == last["block"]) & (dealt["size"] > 0)).select(dealt["source"], "doc_id", "row_hash", "size", "room")
    same = last.groupBy("source", "doc_id", "row_hash").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
    longest = F.expr("array_sort(collect_list(struct(-size as size, doc_id, row_hash)))").alias("rows")
    fill = """aggregate(rows, struct(room as room, cast(array() as array<struct<doc_id:bigint,row_hash:bigint>>) as taken),
        (a, r) -> if(-r.size <= a.room, struct(a.room + r.size as room, a.taken || array(struct(r.doc_id, r.row_hash)) as taken), a))"""
    filled = saved(same.groupBy("source").agg(F.first("room").alias("room"), longest).select("source", F.expr(fill).alias("fill")), "edge-blocks")
    later = saved(_later_documents(dealt, blocks, filled.select("source", F.col("fill.room").alias("left"))), "later-documents")
    fitting = filled.select("source", F.inline("fill.taken")).union(later.select("source", "doc_id", "row_hash"))

    # A later block with fitting documents is drawn once more, like the edge block, for these documents alone.
    reached = later.select(F.col("source").alias("in_source"), F.col("block").alias("in_block")).distinct()
    blocks = blocks.join(reached, blocks["source"].eqNullSafe(reached["in_source"]) & (blocks["block"] == reached["in_block"]), "left")
    blocks = blocks.select("source", "block", "whole", "room", (F.col("edge") | F.col("in_block").isNotNull()).alias("edge"))
    each = blocks.withColumn("times", F.col("whole") + (F.col("edge") | (F.col("room") > 0)).cast("long")).where("times > 0")
    each = each.select("source", "block", "edge", F.explode(F.expr("sequence(1L, times)")).alias("pass"))
    each = saved(each.withColumn("number", F.row_number().over(Window.partitionBy("source").orderBy("pass", "block"))), "draws")
    slices = split_quotas(each.groupBy("source").agg(F.count("*").alias("draws")), shards, seed)
    slices = slices.where("quota > 0").select("source", "shard", F.explode(F.expr("sequence(first + 1, first + quota)")).alias("number"))
    given = each.join(slices, each["source"].eqNullSafe(slices["source"]) & (each["number"] == slices["number"])).select(each["source"], "block", "edge", "pass", "shard")
    draws = given.groupBy("source", "block", "edge").agg(F.expr("transform(array_sort(collect_list(struct(pass, shard))), x -> x.shard)").alias("shards"))
    return MixPlan(sources, saved(draws, "block-shards"), saved(fitting, "fitting-documents"), shards, seed)


def count_words(docs: DataFrame) -> DataFrame:
    """(doc_id, source, row_hash, size) of each row of ``docs`` (doc_id, text, source)."""
    names = F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), text_hash().alias("row_hash")
    return saved(docs.select(*names, word_count(F.col("text")).alias("size")), "word-counts")


def mixed_sizes(docs: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target and taken, in words.

    A null text has no words; a null source is a source of its own. Rows that
    repeat doc_id, source and text are taken together or not at all.
    """
    words = count_words(docs)
    placed = plan_mix(words, shards, seed).place(words)
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.greatest(F.size("shards"), F.lit(0))).alias("taken"))


def mix_documents(docs: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` mixed to the target weights, dealt to ``shards`` partitions and shuffled within each.

    ``plan_mix`` chooses their number by the words if none is given.
    A document comes as often as the mix takes it, with all its columns. A source
    without words isn't drawn. Reruns give the same rows.
    """
    plan = plan_mix(count_words(docs), shards, seed)
    rows = plan.apply(docs).select("doc", F.posexplode("shards").alias("pass", "shard"))
    order = F.xxhash64("shard", "pass", "doc.doc_id", text_hash(F.col("doc.text")), F.lit(seed))
    return rows.repartitionById(plan.shards, F.col("shard").cast("int")).sortWithinPartitions("shard", order).select("doc.*")
