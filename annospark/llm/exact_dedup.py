"""Exact duplicate documents, found with counting quotient filters.

Every partition builds a counting quotient filter over the 64-bit fingerprints
of its texts: the leading bits of a fingerprint (its quotient) say where it is
kept, and there the remainders are kept in order, each once, with a count.
Filters of the same quotients merge without loss by merging their sorted
remainders and adding the counts.  A fingerprint that is counted once belongs
to a text without a copy.  Only texts of the other fingerprints are compared,
byte for byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text, saved


def _filter_rows(fps: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """Sorted fingerprints cut by their quotients of ``bits`` bits into remainders and counts."""
    quotients = fps >> np.uint64(64 - bits) if bits else np.zeros(len(fps), np.uint64)
    cuts = np.flatnonzero(np.diff(quotients)) + 1
    remainders = fps & np.uint64((1 << 64 - bits) - 1)
    return (quotients[np.concatenate(([0], cuts))].astype(np.int64),
            [x.tobytes() for x in np.split(remainders, cuts)], [x.tobytes() for x in np.split(counts, cuts)])


def _merged(fps: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with their counts added up."""
    order = np.argsort(fps, kind="stable")
    fps, counts = fps[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], fps[1:] != fps[:-1])))
    return fps[first], np.add.reduceat(counts, first)


def repeated_fingerprints(fps: DataFrame, rows: int, filter_rows: int = 65_536) -> DataFrame:
    """The values of the column ``fp`` that occur more than once, by merged quotient filters.

    ``rows`` is the number of rows; it sets the bits of a quotient, so that a
    merged filter holds about ``filter_rows`` fingerprints.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows / filter_rows))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fps, counts = np.array([], np.uint64), np.array([], np.int64)
        for batch in batches:
            new = batch.column("fp").to_numpy().view(np.uint64)
            fps, counts = _merged(np.concatenate((fps, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
            if len(fps) > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _filter_rows(fps, counts, bits)], names)
                fps, counts = fps[:0], counts[:0]
        if len(fps):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _filter_rows(fps, counts, bits)], names)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = _merged(np.frombuffer(b"".join(group["remainders"]), np.uint64),
                                     np.frombuffer(b"".join(group["counts"]), np.int64))
        quotient = np.uint64(int(group["quotient"].iloc[0]) << 64 - bits if bits else 0)
        return pd.DataFrame({"fp": (quotient | remainders[counts > 1]).view(np.int64)})

    names = ["quotient", "remainders", "counts"]
    return (fps.mapInArrow(build, "quotient long, remainders binary, counts binary")
            .groupBy("quotient").applyInPandas(merge, "fp long"))


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``
    (its rows), ``kept`` and ``text_sha256``.  Exactly one row of each group is
    kept, also if rows repeat the largest id or have none (a null id is less
    than any other).  A null text equals an empty one.
    """
    docs = id_and_text(docs, id_col, text_col)
    rows = saved(docs.select("doc_id", F.xxhash64("text").alias("fp"), F.sha2("text", 256).alias("text_sha256"),
                             F.monotonically_increasing_id().alias("row")), "exact-dedup")
    repeated = saved(repeated_fingerprints(rows.select("fp"), rows.count()), "exact-dedup")

    # The texts themselves are grouping keys, so equal means equal in every byte.
    # Copies are combined before the shuffle, which moves one text per task and group.
    texts = (docs.withColumn("fp", F.xxhash64("text")).join(repeated, "fp", "left_semi")
             .groupBy("text").count()
             .groupBy(F.sha2("text", 256).alias("text_sha256")).agg(F.count("*").alias("texts")))
    one = F.when(F.col("texts") == 1, True).otherwise(
        F.raise_error(F.concat(F.lit("different texts share the SHA-256 digest "), "text_sha256")))
    equal = saved(texts.select("text_sha256", one.alias("verified")), "exact-dedup")

    groups = (rows.join(repeated, "fp", "left_semi").groupBy("text_sha256")
              .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
              .join(equal.where("verified"), "text_sha256"))
    groups = saved(groups.select("text_sha256", "keep", "group_size"), "exact-dedup")
    alone = F.col("keep").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, one row of each group of equal texts (see :func:`copies`).

    Rows that repeat both id and text are one document, of which one row stays.
    """
    names = docs.columns
    found = copies(docs, id_col, text_col).where("group_size > 1")
    fate = saved(found.groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
                 .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows")), "exact-dedup")
    keyed = docs.withColumn("_digest_here", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    same = (keyed["_digest_here"] == fate["_digest"]) & keyed[id_col].eqNullSafe(fate["_id"])
    # The list of copies grows with the documents, so it is joined by sorting at every size, never broadcast.
    once = keyed.join(fate.where("not _kept or _rows > 1").hint("merge"), same, "left_anti").select(*names)
    repeats = fate.where("_kept and _rows > 1")
    if repeats.isEmpty():
        return once
    again = keyed.join(repeats.hint("merge"), same, "left_semi")
    return once.unionByName(again.dropDuplicates([id_col, "_digest_here"]).select(*names))
