"""Packing of tokenized documents into training sequences of equal attention cost.

The cost of a sequence is estimated as a linear part (its tokens) plus a
quadratic part (attention inside each of its pieces).  Documents are taken
longest first, and each goes to the sequence of lowest cost that still has
room; what does not fit is cut off and goes to the next one.  All sequences
end up full, with long and short documents spread evenly over them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from annospark.llm.common import id_and_text
from annospark.llm.pieces import spaced_text_ids

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# A stretch of a document: (document number in the window, first token, end token).
Stretch = tuple[int, int, int]


def balance(stretches: list[Stretch], size: int, linear: float = 1.0,
            quadratic: float = 1 / 256) -> tuple[list[list[Stretch]], list[Stretch]]:
    """Full sequences of ``size`` tokens made of ``stretches``, and what is left (under ``size`` tokens)."""
    full, short = [], []
    for doc, start, end in stretches:
        cut = end - (end - start) % size
        full += [[(doc, k, k + size)] for k in range(start, cut, size)]
        if cut < end:
            short.append((doc, cut, end))
    short.sort(key=lambda s: (s[1] - s[2], s[0]))
    open_ = [[] for _ in range(sum(e - s for _, s, e in short) // size)]
    queue = [(0.0, k, size) for k in range(len(open_))]
    left = []
    for doc, start, end in short:
        while start < end and queue:
            cost, k, room = queue[0]
            length = min(room, end - start)
            open_[k].append((doc, start, start + length))
            start += length
            if room > length:
                heapq.heapreplace(queue, (cost + linear * length + quadratic * length**2, k, room - length))
            else:
                heapq.heappop(queue)
        if start < end:
            left.append((doc, start, end))
    return full + open_, left


def powers_of_two(stretches: list[Stretch]) -> list[list[Stretch]]:
    """The rest as sequences whose lengths are powers of two, longest first, so that none needs padding."""
    out, rest = [], list(stretches)
    total = sum(e - s for _, s, e in rest)
    for bit in reversed(range(total.bit_length())):
        room, sequence = total & 1 << bit, []
        while room:
            doc, start, end = rest.pop(0)
            length = min(room, end - start)
            sequence.append((doc, start, start + length))
            if start + length < end:
                rest.insert(0, (doc, start + length, end))
            room -= length
        if sequence:
            out.append(sequence)
    return out


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, window_tokens: int = 8_000_000, window_rows: int = 500_000,
         end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    A document's tokens are those of its whole text and then ``end_id``; a null
    or empty text has only the latter.  Columns: ``doc_id``, ``start`` (tokens
    of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in it.

    Every task packs the rows that it reads, about ``window_tokens`` or ``window_rows`` at a time,
    and hands what is left over to its next window; nothing is shuffled.  All
    sequences of a task are full, but for a few at its end whose lengths are
    powers of two.  Repeated rows are packed as often as they occur.
    ``tokenizer`` is the path of a byte-level tokenizer file on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = spaced_text_ids(tokenizer), TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()
        window: list[tuple[int | None, bytes, int, int]] = []  # id, token bytes held, first of them, tokens in all
        stretches: list[Stretch] = []
        held = 0

        def rows(sequences: list[list[Stretch]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            for k in range(0, len(sequences), 2048):
                out = [[] for _ in range(7)]
                for sequence in sequences[k:k + 2048]:
                    offset = 0
                    for doc, a, b in sequence:
                        doc_id, ids, first, total = window[doc]
                        for column, value in zip(out, (doc_id, a, b - a, ids[4 * (a - first):4 * (b - first)],
                                                       total, number, offset)):
                            column.append(value)
                        offset += b - a
                    number += 1
                kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)],
                                                 [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.of(text) + end
                stretches.append((len(window), 0, len(ids) // 4))
                window.append((doc_id, ids, 0, len(ids) // 4))
                held += len(ids) // 4
                if held >= window_tokens or len(window) >= window_rows:
                    sequences, left = balance(stretches, size)
                    yield from rows(sequences)
                    window, stretches = [(window[d][0], window[d][1][4 * (a - window[d][2]):4 * (b - window[d][2])],
                                          a, window[d][3]) for d, a, b in left], \
                        [(k, a, b) for k, (_, a, b) in enumerate(left)]
                    held = sum(b - a for _, a, b in left)
        sequences, left = balance(stretches, size)
        yield from rows(sequences + powers_of_two(left))

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECES)
