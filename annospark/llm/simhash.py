"""Near-duplicate documents by SimHash fingerprints, joined with themselves in binary tries.

A fingerprint has one bit for each bit of a 64-bit hash: set, if more than
half of the document's word shingles have it set.  Documents whose
fingerprints differ in few bits are linked, directly or over others.

The self-join walks pairs of trie nodes downwards together, adds up the bits
in which their paths differ, and gives a pair up once they exceed the budget.
The bits are cut into one more block than the budget has bits, and there is a
trie for each block, with its bits first and the others behind it in a circle.
For two fingerprints within the budget there is a block from which on they
differ in none of the first block's bits, at most one of the first two blocks',
two of the first three's, and so on (otherwise the differences around the
circle would add up to more than the budget).  So each trie is walked with
these smaller budgets, and a fingerprint is only ever compared below nodes
that share a whole block.  Such nodes are the units of work that Spark
distributes; only crowded ones are split further.
Only links that connect something new leave a task, so a large group of near
copies yields as many links as it has fingerprints, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text, saved
from annospark.llm.components import connected_components


def fingerprint(text: str, shingle: int, seed: int = 42) -> int:
    """SimHash of the lower-cased (A-Z) words between ASCII white space; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    data, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], seed) for a, b in spans], np.uint64)
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        bits += np.unpackbits(hashes[k:k + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and its signed 64-bit ``fp`` for every row of ``docs`` (``doc_id``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.mapInArrow(run, "doc_id long, fp long")


class _Forest:
    """Disjoint sets over sorted fingerprints."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.breaks = np.arange(n)  # equal at two places: one set holds everything between them

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            keep = a != b
            a, b = a[keep], b[keep]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root] != self.root).any():
                self.root[up] = self.root[self.root[up]]
        self.breaks = np.concatenate(([0], np.cumsum(self.root[1:] != self.root[:-1])))

    def joined(self, lo1: np.ndarray, hi1: np.ndarray, lo2: np.ndarray, hi2: np.ndarray) -> np.ndarray:
        """Whether two nodes (ranges of fingerprints) lie in one set as a whole."""
        return ((self.breaks[lo1] == self.breaks[hi1 - 1]) & (self.breaks[lo2] == self.breaks[hi2 - 1])
                & (self.root[lo1] == self.root[lo2]))


def trie_join(keys: np.ndarray, pairs: np.ndarray, depth: int, allowed: list[int], step: int = 1 << 18) -> np.ndarray:
    """Roots of the sorted distinct ``keys`` once the keys of ``pairs`` that are near each other are linked.

    ``pairs`` holds rows (lo1, hi1, lo2, hi2, bits that differ so far) of trie
    nodes at ``depth``, each a range of ``keys``; a node paired with itself
    stands for the pairs within it.  ``allowed`` is the number of bits that may
    differ down to each depth, the last one that of whole keys.
    """
    forest = _Forest(len(keys))
    todo = [(depth, pairs)]
    while todo:
        depth, at = todo.pop()
        at = at[~forest.joined(*at[:, :4].T)]
        if len(at) > step:
            todo += [(depth, at[k:k + step]) for k in range(0, len(at), step)]
            continue
        lo1, hi1, lo2, hi2, bits = at.T
        single = (hi1 - lo1 == 1) & (hi2 - lo2 == 1)
        if single.any():
            a, b = lo1[single], lo2[single]
            close = np.bitwise_count(keys[a] ^ keys[b]) <= allowed[-1]
            forest.link(a[close], b[close])
            lo1, hi1, lo2, hi2, bits = at[~single].T
        if not len(lo1):
            continue
        # The next bit splits each range at the first key that has it set.
        unit = np.uint64(1 << 63 - depth)
        middle = [np.searchsorted(keys, (keys[lo] & ~np.uint64((1 << 64 - depth) - 1)) | unit).clip(lo, hi)
                  for lo, hi in ((lo1, hi1), (lo2, hi2))]
        same = (lo1 == lo2) & (hi1 == hi2)
        m1, m2 = middle
        children = [np.column_stack(x) for x in (
            (lo1, m1, lo2, m2, bits), (m1, hi1, m2, hi2, bits), (lo1, m1, m2, hi2, bits + 1),
            (m1[~same], hi1[~same], lo2[~same], m2[~same], bits[~same] + 1))]
        at = np.concatenate(children)
        depth += 1
        todo.append((depth, at[(at[:, 0] < at[:, 1]) & (at[:, 2] < at[:, 3]) & (at[:, 4] <= allowed[depth])]))
    return forest.root


def _crowded(keys: DataFrame, node_rows: int, most: int) -> DataFrame:
    """``trie`` and ``node`` of nodes with over ``node_rows`` keys, and the ``more`` bits that split them, ``most`` at most.

    These are the fewest bits after which no part exceeds ``node_rows``.
    """
    heavy = saved(keys.groupBy("trie", "node").count().where(F.col("count") > node_rows).select("trie", "node"), "simhash")
    parts = (keys.join(heavy, ["trie", "node"]).groupBy("trie", "node", F.expr(f"shiftrightunsigned(rest, {64 - most})").alias("part"))
             .count().withColumn("more", F.explode(F.sequence(F.lit(1), F.lit(most)))))
    sizes = parts.groupBy("trie", "node", "more", F.expr(f"shiftright(part, {most} - more)")).agg(F.sum("count").alias("n"))
    fits = sizes.groupBy("trie", "node", "more").agg(F.max("n").alias("n")).where((F.col("n") <= node_rows) | (F.col("more") == most))
    return saved(fits.groupBy("trie", "node").agg(F.min("more").alias("more")), "simhash")


def links(fps: DataFrame, budget: int, node_rows: int = 1 << 20, unit_rows: int = 1 << 16) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``budget`` (0 to 31) bits of each other.

    Every fingerprint goes to one node in each of ``budget`` + 1 tries.  Nodes
    are put together to units of about ``unit_rows`` fingerprints.  A node with over
    ``node_rows`` is split on bits of its next block, in which only one may
    differ, so each part meets itself and one other part for each of these bits.
    """
    starts = [64 * k // (budget + 1) for k in range(budget + 1)]
    widths = [b - a for a, b in zip(starts, [*starts[1:], 64])]
    distinct = saved(fps.select("fp").distinct(), "simhash")
    units = max(1, distinct.count() // unit_rows)
    # A key has the bits of its trie's block first; the rest behind them decides how a node is split.
    keys = distinct.select(F.explode(F.array(*(F.struct(
        F.lit(k).alias("trie"), F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", 64 - s)).alias("key"),
        F.shiftrightunsigned(F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", 64 - s)), 64 - w).alias("node"),
        F.shiftleft("fp", s + w).bitwiseOR(F.shiftrightunsigned("fp", 64 - s - w)).alias("rest"))
        for k, (s, w) in enumerate(zip(starts, widths))))).alias("x")).select("x.*")
    crowded = _crowded(keys, node_rows, min(widths)) if budget else None
    none = F.lit(0).cast("long")
    if crowded is None or crowded.isEmpty():
        met = keys.select("trie", "key", F.pmod(F.xxhash64("node"), F.lit(units)).alias("unit"), F.lit(0).alias("more"),
                          none.alias("p"), none.alias("q"))
    else:
        part = F.expr("shiftrightunsigned(rest, 64 - more)")
        other = F.explode(F.expr("concat(array(0L), transform(sequence(0, more - 1), k -> shiftleft(1L, k)))"))
        split = keys.join(crowded, ["trie", "node"]).withColumn("p", part).withColumn("q", other).withColumn("q", F.col("p").bitwiseXOR(F.col("q")))
        whole = keys.join(crowded, ["trie", "node"], "left_anti")
        met = (whole.select("trie", "key", F.pmod(F.xxhash64("node"), F.lit(units)).alias("unit"), F.lit(0).alias("more"),
                            none.alias("p"), none.alias("q"))
               .union(split.select("trie", "key", "node", "more", F.least("p", "q"), F.greatest("p", "q"))))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        keys, first = np.sort(group["key"].to_numpy().view(np.uint64)), group.iloc[0]
        trie, depth = int(first["trie"]), widths[int(first["trie"])] + int(first["more"])
        begun = [sum((s - starts[trie]) % 64 < d for s in starts) for d in range(65)]
        cuts = np.flatnonzero(np.diff(keys >> np.uint64(64 - depth))) + 1
        lo, hi = np.append(0, cuts), np.append(cuts, len(keys))
        if first["p"] == first["q"]:
            pairs = np.column_stack((lo, hi, lo, hi, np.zeros_like(lo)))
        else:  # two parts of a node, if both have keys
            pairs = np.column_stack((lo[:-1], hi[:-1], lo[1:], hi[1:], np.ones_like(lo[1:])))
        root = trie_join(keys, pairs, depth, [max(0, b - 1) for b in begun])
        linked = np.flatnonzero(root != np.arange(len(keys)))
        back = keys >> np.uint64(starts[trie]) | keys << np.uint64(-starts[trie] % 64)
        return pd.DataFrame({"a": back[linked].view(np.int64), "b": back[root[linked]].view(np.int64)})

    return met.groupBy("trie", "unit", "more", "p", "q").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, budget: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp`` (signed 64-bit) and ``component_id``.

    Rows whose fingerprints differ in at most ``budget`` bits are linked;
    ``component_id`` is the smallest id that a row reaches over links.  Texts
    without words (null, empty, white space) have fingerprint zero and are
    linked like any other.  Repeated rows stay; a null id stays null and never
    names a component unless all of its ids are null.
    """
    fps = saved(fingerprints(id_and_text(docs, id_col, text_col), shingle), "simhash")
    roots = saved(connected_components(links(fps, budget)), "simhash")
    own = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    classes = own.join(roots, own["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = saved(classes.join(least, "root").select("fp", "component_id"), "simhash")
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, budget: int = 4, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, without those that a near copy of smaller id stands for.

    Documents without an id can't be told apart and stay, as do rows that
    repeat the id of one that stays.
    """
    dropped = (near_duplicates(docs, shingle, budget, id_col, text_col)
               .where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct())
    dropped = saved(dropped, "simhash")
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
