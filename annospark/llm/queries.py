"""Reports of the text operators over whole tables: digests and counts of what the operators return."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annospark.llm.chunk_encoding import encode_texts
from annospark.llm.exact_dedup import copies
from annospark.llm.lexical_search import search
from annospark.llm.license_scan import scan_licenses
from annospark.llm.packing import pack
from annospark.llm.page_text import main_text
from annospark.llm.periodic_runs import periodic_runs
from annospark.llm.secret_scan import KINDS, find_secrets
from annospark.llm.sharding import assign_shards
from annospark.llm.simhash import near_duplicates
from annospark.llm.token_counts import count_tokens
from annospark.llm.toxicity import fit_toxicity, toxic_passages
from annospark.llm.vptree import nearest
from annospark.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _labels(detections: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licenses named in each document: places of the plain phrases, and the labels of all rules."""
    found = scan_licenses(_table(spark, base, "documents"))
    phrases = F.filter("detections", lambda d: d["phrase"])
    reported = F.filter("detections", lambda d: d["phrase"] | ~d["suppressed"])
    first = F.transform("phrases", lambda d: d["first_word"])
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), _labels(F.col("phrases")).alias("base_labels"), _labels(reported).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of at most 64 MB that holds each document."""
    return assign_shards(_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens."""
    pieces = pack(_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each document, by SimHash over four-word shingles and up to 4 differing bits."""
    found = near_duplicates(_table(spark, base, "documents"), shingle=4, budget=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    found = encode_texts(_table(spark, base, "documents"), _tokenizer("word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _table(spark, base, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the one that stays of its group of equal texts."""
    return copies(_table(spark, base, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base_spans = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))
    return find_secrets(_table(spark, base, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(named(base_spans), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is held out from learning: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labels that are not held out."""
    docs = _table(spark, base, "documents")
    model = fit_toxicity(docs, _table(spark, base, "labels").where(~held_out(F.col("doc_id"))))
    return toxic_passages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a sequence of 1,024 tokens."""
    found = count_tokens(_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in each document: how many, the longest, and digests of all and of the text without repeats."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    return search(_table(spark, base, "documents"), _table(spark, base, "benchmark"), k=50)
