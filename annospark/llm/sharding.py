"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a row's hash to a bucket.  It starts
with one bucket; a bucket with more bytes than a shard may hold is split on
its next bit, all others stay, until every bucket fits.  A shard is therefore
named by as many bits as it needed, and later rows go to the same shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text, saved

HASH_BITS = 62
_LOOK_AHEAD = 8


def _leading(column: str, bits: int) -> F.Column:
    return F.shiftright(F.col(column), HASH_BITS - bits) if bits else F.lit(0).cast("long")


def _split(cells: DataFrame, start: int, end: int, limit: int) -> DataFrame:
    """``cells`` (``cell`` of ``end`` bits, ``bytes``) with ``bits``: the fewest from ``start`` on that fit, else null."""
    levels = cells.withColumn("b", F.explode(F.sequence(F.lit(start), F.lit(end))))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {end} - b)"))
    fits = levels.groupBy("b", "prefix").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    bits = levels.join(fits, ["b", "prefix"]).groupBy("cell").agg(F.min("b").alias("bits"))
    return cells.join(bits, "cell", "left")


def assign_shards(docs: DataFrame, limit: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``bytes`` (UTF-8) and the ``shard`` that holds it.

    ``shard`` is the bits of its bucket as a string of 0 and 1, the empty
    string if one bucket holds all; ``shard_bytes`` and ``shard_rows`` describe it.  No shard
    holds more than ``limit`` bytes, but for one that is a single longer text.
    Rows are hashed by id and text, so a document's shard depends on the other
    documents only through the directory.  Rows equal in both have one hash that no bit can
    split; where they exceed a shard together, a running number is hashed with
    them.  A null id or text is hashed as such; a null text has no bytes.
    """
    rows = id_and_text(docs, id_col, text_col).select(
        "doc_id", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = saved(rows, "shards")
    # Equal keys that no bit can tell apart and that don't fit one shard.
    heavy = rows.groupBy("key").agg(F.sum("bytes").alias("b"), F.count("*").alias("n")).where(f"b > {limit} and n > 1")
    own = F.when(F.col("n").isNull(), F.xxhash64("key")).otherwise(F.xxhash64("key", "row"))
    rows = saved(rows.join(heavy.select("key", "n"), "key", "left").select(
        "doc_id", "bytes", F.shiftrightunsigned(own, 64 - HASH_BITS).alias("hash")), "shards")

    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    start, end = 0, min(HASH_BITS, math.ceil(math.log2(max(1, total / limit))) + _LOOK_AHEAD)
    open_, done = rows, None
    while True:
        cells = open_.groupBy(_leading("hash", end).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        directory = saved(_split(cells, start, end, limit), "shards")
        if end == HASH_BITS:  # what is left is one row longer than a shard
            directory = directory.withColumn("bits", F.coalesce("bits", F.lit(end)))
        found = open_.withColumn("cell", _leading("hash", end)).join(directory.select("cell", "bits"), "cell")
        part = found.where("bits is not null").select("doc_id", "bytes", "hash", "bits")
        done = part if done is None else done.union(part)
        if end == HASH_BITS or directory.where("bits is null").isEmpty():
            break
        open_ = saved(found.where("bits is null").select("doc_id", "bytes", "hash"), "shards")
        start, end = end + 1, min(HASH_BITS, end + _LOOK_AHEAD)
    named = done.withColumn("shard", F.expr(f"substring(lpad(bin(hash), {HASH_BITS}, '0'), 1, bits)"))
    sizes = named.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return named.join(sizes, "shard").select("doc_id", "bytes", "shard", "shard_bytes", "shard_rows")
