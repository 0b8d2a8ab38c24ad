"""A training corpus from raw documents: filter, deduplicate, mix and tokenize.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last keep the columns of documents. ``run`` writes what each stage
returns to the shared folder and hands the next one the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tollsight.llm.exact_dedup import drop_exact_duplicates
from tollsight.llm.mixing import mix_documents
from tollsight.llm.near_dedup import drop_near_duplicates
from tollsight.llm.quality import drop_poor_documents
from tollsight.llm.tables import saved
from tollsight.llm.trie_bpe import encode_texts


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, doesn't reject."""
    return drop_poor_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose word shingles agree to at least 80 percent."""
    return drop_near_duplicates(docs, 80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, in random order."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every whole text, with its doc_id, language and source."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["doc_id", "lang", "source"])


STAGES = [
    ("quality filter", keep_good_documents),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near deduplication", keep_one_of_similar_texts),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenized corpus made from ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
