"""Ranked search by words: the documents of highest score for each query, exactly.

Every task holds a share of the documents as impact lists: for each term the
documents with it, by falling contribution to the score.  A query reads its
lists from the top.  Each document met is scored at once by direct access to
its other terms, which also marks its positions in the other lists.  The best
position of a list is the end of its unbroken stretch of marked positions.  No
document that is still unseen can score more than the contributions behind the
best positions together; reading stops once that is strictly below the k-th
score found, so equal scores are all seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text, saved

# Bytes as they count for terms: A-Z in lower case, other ASCII characters than digits and letters as separators.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split(b" ")


def _index(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and the numbered ones with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part, sizes, found, counts = batch.slice(k, 1000), [], [], []
                for text in part.column("text").to_pylist():
                    words = terms(text)
                    known = [t for w in words if (t := number.get(w)) is not None]
                    ids, times = np.unique(np.array(known, np.int32), return_counts=True)
                    sizes.append(len(words) - words.count(b""))
                    found.append(ids)
                    counts.append(times.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class ImpactLists:
    """Impact lists of some documents, with direct access by document.

    ``bounds`` delimits each document's terms in ``term``, and ``impact`` is what each adds to a score.
    """

    def __init__(self, bounds: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.bounds, self.term, self.impact = bounds, term, impact
        order = np.lexsort((-impact, term))
        self.doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[order]
        self.listed = impact[order]
        self.lists = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.empty(len(term), np.int64)  # of each document's terms in the lists
        self.place[order] = np.arange(len(term))
        self.seen = np.zeros(len(term), bool)

    def best(self, query: np.ndarray, k: int, least: int = 1, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the ``k`` highest that are at least ``least``."""
        wanted = np.zeros(len(self.lists) - 1, bool)
        wanted[query] = True
        at, ends = self.lists[query], self.lists[query + 1]
        known, docs, scores, marked = np.zeros(len(self.bounds) - 1, bool), [], [], []
        top = np.zeros(0, np.int64)
        while (open_ := at < ends).any():
            if self.listed[at[open_]].sum() < least:
                break
            reads = [np.arange(a, min(a + step, b)) for a, b in zip(at[open_].tolist(), ends[open_].tolist())]
            new = self.doc[np.concatenate(reads)]
            new = np.unique(new[~known[new]])
            known[new] = True
            # Direct access: all terms of the new documents.
            sizes = self.bounds[new + 1] - self.bounds[new]
            starts = np.cumsum(sizes) - sizes
            rows = np.repeat(self.bounds[new] - starts, sizes) + np.arange(sizes.sum())
            asked = wanted[self.term[rows]]
            found = np.add.reduceat(np.where(asked, self.impact[rows], 0), starts) if len(new) else np.zeros(0, np.int64)
            marked.append(self.place[rows[asked]])
            self.seen[marked[-1]] = True
            docs.append(new)
            scores.append(found)
            top = np.concatenate([top, found])
            if len(top) >= k:
                top = np.partition(top, len(top) - k)[-k:]
                least = max(least, int(top[0]))
            for i in np.flatnonzero(open_).tolist():  # past the unbroken stretch of seen positions
                a, b = int(at[i]), int(ends[i])
                while a < b and self.seen[a]:
                    ahead = self.seen[a:min(b, a + 4 * step)]
                    a += len(ahead) if ahead.all() else int(ahead.argmin())
                at[i] = a
            step *= 2
        for places in marked:
            self.seen[places] = False
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *docs]), np.concatenate([none, *scores])


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_block(docs: DataFrame, queries: list[Row], k: int, first: int, postings: int) -> DataFrame:
    number: dict[bytes, int] = {}
    asked = [np.array(sorted({number.setdefault(t, len(number)) for t in terms(q["text"]) if t}), np.int64) for q in queries]
    index = saved(_index(docs, number), "term-index")
    n_docs, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(number), np.int64)
    for t, n in index.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weight[t] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        parts: list[tuple[np.ndarray, ...]] = []

        def search() -> None:
            ids, n, sizes, term, count = (np.concatenate(c) for c in zip(*parts))
            length = np.repeat(50 + 50 * n * n_docs // n_terms, sizes)
            impact = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * length))
            lists = ImpactLists(np.append(0, np.cumsum(sizes)), term, impact, len(number))
            for i, query in enumerate(asked):
                old_ids, old = best[i]
                found, scores = lists.best(query, k, max(1, int(old[-1])) if len(old) == k else 1)
                good = scores > 0
                best[i] = _top(np.append(old_ids, ids[found[good]]), np.append(old, scores[good]), k)
            parts.clear()

        for batch in batches:
            columns = [batch.column(c) for c in ("terms", "counts")]
            parts.append((*(batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "n")),
                          columns[0].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
                          *(c.flatten().to_numpy().astype(np.int64) for c in columns)))
            if sum(len(p[3]) for p in parts) >= postings:
                search()
        if parts:
            search()
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(asked)) + first, sizes)), pa.array(np.concatenate([none, *(b[0] for b in best)])),
             pa.array(np.concatenate([none, *(b[1] for b in best)]))], ["query", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, block: int = 1000, postings: int = 2_000_000,
           id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for each query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A term weighs more the fewer documents hold it; its occurrences in a
    document count less the more there are and the longer the document is.  A
    query's terms count once each.  All scores are integers above zero; equal
    ones rank by smaller ``doc_id``.

    Null and empty texts hold no term, so such documents are never found and
    such queries find nothing.  Repeated documents rank one by one, a repeated
    query row is answered again, and documents without an id are not found but
    count for the weights.  ``query_id`` keeps its name and type.

    All documents are searched for ``block`` queries at a time, which every
    task holds; a task keeps impact lists of about ``postings`` entries.
    """
    texts, out = id_and_text(docs, id_col, text_col), None
    asked = queries.select(F.col(query_id).alias("id"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    rows, first, more = asked.toLocalIterator(), 0, True
    while more:
        part = [r for r, _ in zip(rows, range(block))]
        more = len(part) == block
        names = queries.sparkSession.createDataFrame([(first + i, r["id"]) for i, r in enumerate(part)], f"query long, id {kind}")
        found = _search_block(texts, part, k, first, postings)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        answers = ranked.join(F.broadcast(names), "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score")
        out = answers if out is None else out.unionByName(answers)
        first += len(part)
    return out
