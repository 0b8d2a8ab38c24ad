"""Queries over a folder of corpus tables: documents, labels, pages and embeddings.

Each takes (spark, folder), applies one operator to a whole table and returns
one row per input row, with digests in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollsight.llm.exact_dedup import exact_duplicates
from tollsight.llm.html_text import extract_main_text
from tollsight.llm.line_dedup import repeated_lines
from tollsight.llm.mixing import mixed_sizes
from tollsight.llm.near_dedup import near_duplicates
from tollsight.llm.passages import repeated_spans
from tollsight.llm.phrases import collocations
from tollsight.llm.quality import CUT, score_quality, train_quality
from tollsight.llm.tables import text_hash
from tollsight.llm.token_files import document_tokens, read_token_files, write_token_files
from tollsight.llm.trie_bpe import encode_texts
from tollsight.llm.vector_graph import nearest_neighbours
from tollsight.runtime import new_run_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents")).drop("row_hash")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of a fifth of them (held_out)."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(docs, _table(spark, folder, "labels"), ~held_out)
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of equal texts it belongs to and the document that stays."""
    found = exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many of its words a mix of all sources takes."""
    return mixed_sizes(_table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in freshly written token files, with a checksum of what is read there."""
    files = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), files)
    return document_tokens(read_token_files(spark, files))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text decoded from them."""
    texts = encode_texts(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), ["doc_id"], decode=True)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of lines and which of them repeat earlier lines of the corpus."""
    docs = _table(spark, folder, "documents")
    found = repeated_lines(docs).groupBy("doc_id", "row_hash").agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("row_hash"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    both = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["row_hash"] == found["row_hash"])
    return rows.join(found, both, "left").select(rows["doc_id"], "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))


def repeated_passage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how much of it repeats elsewhere, and a digest of the rest."""
    found = repeated_spans(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
