"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the one before it
kept, and the folder of tables that holds labels and benchmark items. All but the
last one return documents in the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, line_dedup, packing, simhash, texts, toxicity
from larder.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is under 0.3."""
    labels = texts.read_table(spark, sf_dir, "labels", "doc_id", "toxic").filter(texts.id_remainder("doc_id", 4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.filter("score < 0.3").select("row.*")


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of 50 or more words that an earlier place holds."""
    found = line_dedup.remove_repeated_runs(docs)
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    return decontaminate.clean_documents(docs, texts.read_table(spark, sf_dir, "benchmark", "item_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_runs),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
