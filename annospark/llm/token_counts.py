"""Token counts of whole texts without producing token ids.

Byte-pair merges never reach across certain places of a text: before white
space, and behind a single white space that is not a space.  Cutting there
gives pieces, mostly words with the space before them.  The tokens of each
distinct piece are counted once for all documents and joined to the number of
times that each document holds the piece.

The pieces used most are few but make up nearly all of every text.  A bounded
number of them goes to every task, which adds them up in place; only the rare
rest, which has no hot keys, is joined by a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text, saved
from annospark.llm.pieces import load_tokenizer

# White space as byte-level tokenizers know it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f" [^{_WHITE}]+|[{_WHITE}](?=[^{_WHITE}])|[^{_WHITE}]+|[{_WHITE}]+[^{_WHITE}]*")
_CUT = re.compile(f"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")


def _pieces(text: str, part: int = 1_000_000) -> Iterator[list[str]]:
    """The pieces of ``text`` in lists, one for about ``part`` characters."""
    start = 0
    while len(text) - start > part and (cut := _CUT.search(text, start + part)):
        yield _PIECE.findall(text[start:cut.start()])
        start = cut.start()
    yield _PIECE.findall(text[start:])


def piece_tokens(docs: DataFrame, tokenizer: str, held: int = 300_000) -> DataFrame:
    """Each distinct ``piece`` of the texts, its ``uses`` in all of them, and its ``tokens``, counted once.

    A task adds up the uses of ``held`` pieces at a time before they are shuffled.
    """
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for pieces in _pieces(text.as_py()):
                    found.update(pieces)
                    if len(found) > held:
                        yield from rows(found)
                        found.clear()
        yield from rows(found)

    def rows(found: Counter[str]) -> Iterator[pa.RecordBatch]:
        table = pa.table({"piece": pa.array(found.keys(), pa.string()), "uses": pa.array(found.values(), pa.int64())})
        yield from table.to_batches(max_chunksize=50_000)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                encoded = encoder.encode_batch_fast(part.column("piece").to_pylist(), add_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([len(e) for e in encoded], pa.int64())],
                                                 ["piece", "uses", "tokens"])

    distinct = docs.mapInArrow(uses, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))
    return distinct.mapInArrow(tokens, "piece string, uses long, tokens long")


def _most_used(counts: DataFrame, limit: int, length: int = 100) -> tuple[dict[str, int], int]:
    """Tokens of at most ``limit`` short pieces, all those with at least the uses returned beside them."""
    short = counts.where(F.length("piece") <= length)
    sizes = short.groupBy(F.floor(8 * F.log2("uses")).alias("size")).agg(F.count("*").alias("n"), F.min("uses").alias("least"))
    room, least = limit, 2**62
    for row in sorted(sizes.collect(), key=lambda r: -r["size"]):
        room -= row["n"]
        if room < 0:
            break
        least = row["least"]
    found = short.where(F.col("uses") >= least).select("piece", "tokens").toArrow()
    return dict(zip(found["piece"].to_pylist(), found["tokens"].to_pylist())), least


def count_tokens(docs: DataFrame, tokenizer: str, common: int = 300_000,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` of its text in UTF-8, and ``n_tokens``.

    The count is that of the tokenizers library for the whole text without
    added special tokens; special tokens written in a text count as one.  A
    null or empty text has none.  Repeated rows stay, and so does a null id.
    Rows are told apart by their place, so ``docs`` has to come from stored
    tables or another source that gives the same rows again when a task is repeated.

    ``tokenizer`` is the path of a byte-level tokenizer file, the same on every
    machine; at most ``common`` pieces are sent to every task.
    """
    texts = id_and_text(docs, id_col, text_col)
    counts = saved(piece_tokens(texts, tokenizer), "piece-tokens")
    known, least = _most_used(counts, common)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its common pieces, under a key that no piece equals, and one for each rarer piece."""
        tokens_of, row = shared.value.get, TaskContext.get().partitionId() << 33
        columns: tuple[list, ...] = [], [], [], [], []

        def batch_of() -> pa.RecordBatch:
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()
            done = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              ["row", "piece", "n", "doc_id", "n_bytes"])
            for c in columns:
                c.clear()
            return done

        for batch in batches:
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text, total = value.as_py(), 0
                for pieces in _pieces(text):
                    sizes = list(map(tokens_of, pieces))
                    if None in sizes:
                        rare = Counter(p for p, n in zip(pieces, sizes) if n is None)
                        for column, values in zip(columns, ([row] * len(rare), rare.keys(), rare.values(),
                                                            [None] * len(rare), [None] * len(rare))):
                            column.extend(values)
                        sizes = filter(None, sizes)
                    total += sum(sizes)
                for column, v in zip(columns, (row, f"a {row}", total, doc_id, len(text.encode()))):
                    column.append(v)
                row += 1
                if len(columns[0]) > 50_000:
                    yield batch_of()
        yield batch_of()

    rare = counts.where((F.col("uses") < least) | (F.length("piece") > 100)).select("piece", "tokens")
    joined = texts.mapInArrow(parts, "row long, piece string, n long, doc_id long, n_bytes long").join(rare, "piece", "left")
    return (joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                      F.sum(F.col("n") * F.coalesce("tokens", F.lit(1))).alias("n_tokens")).drop("row"))
