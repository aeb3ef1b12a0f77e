"""Cleaning and packing of a document corpus in stages, each written as Parquet and read by the next.

Every stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
table ``documents`` and ``sf_dir`` is the folder of tables.  All stages but the
last return documents with the same columns; the last returns the pieces of
training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annospark.llm.exact_dedup import without_copies
from annospark.llm.packing import pack
from annospark.llm.queries import held_out
from annospark.llm.secret_scan import redact_secrets
from annospark.llm.simhash import one_of_each_group
from annospark.llm.toxicity import fit_toxicity, toxicity_of
from annospark.session import run_folder
from annospark.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is under 0.3; empty ones stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out(F.col("doc_id")))
    return docs.where(toxicity_of(F.col("text"), fit_toxicity(docs, labels)) < 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return one_of_each_group(docs, shingle=4, budget=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1,024 tokens, one row per piece."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("secrets", hide_secrets), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the packed pieces."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
