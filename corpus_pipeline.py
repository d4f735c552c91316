"""From raw documents to a mixed, tokenised training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents that go on; its result is
written before the next one reads it. The last stage returns token ids and each document's place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opencatalog.llm import byte_pairs, exact_dedup, language, mixing, near_copies
from opencatalog.llm.ordering import in_written_order
from opencatalog.session import run_folder
from opencatalog.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language and name the language where the table doesn't."""
    return language.drop_unknown(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that gives every source its share throughout."""
    return mixing.in_mixture_order(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and its place in the mixture, by the vocabulary in the folder TOKENIZER_DIR."""
    return byte_pairs.encode_texts(in_written_order(docs), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken",
                                   ("doc_id", "place"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs, folder = load(spark, data_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
