"""Tokenizer encoding that reuses content-defined chunks, and decoding back.

A rolling hash over the last bytes cuts every text into chunks.  Equal
passages are cut at equal places, wherever they stand, so many texts share
chunks.  A shared chunk is sent to the task that encodes it: it is encoded once
for all texts, and its ids go back to every place it came from.  Texts without
a shared chunk are encoded where they are read and never move.

A cut may fall inside a word.  Therefore only the inside of a chunk, between
its first and last white space, is shared; the join between two chunks is
encoded again, and grows until it has white space on both sides, where the
ids of the parts and of the whole agree exactly.

This holds for tokenizers that drop white space and never merge across it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text
from annospark.llm.pieces import PieceIds, as_ids, load_tokenizer

_SPACE = re.compile(rb"[\t-\r ]")
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)

# A text is one row with ``place`` 0, which holds the ids of its joins, and one row for each shared chunk in it, in
# order of ``place``.  The ids of a chunk belong ``at`` bytes into those of the joins.
_PARTS = pa.schema([("key", pa.binary()), ("row", pa.int64()), ("place", pa.int32()), ("at", pa.int64()),
                    ("doc_id", pa.int64()), ("data", pa.binary())])
_PARTS_SQL = "key binary, row long, place int, at long, doc_id long, data binary"
_ENCODED_SQL = "doc_id long, ids binary, decoded string"

# Shared chunks are marked in a table of so many bits (16 MB), whatever the number of texts.  A chunk that falls on the
# mark of another one is treated as shared too, which costs a little time and changes no result.
_MARKS = 1 << 27


def cut_points(data: bytes, bits: int = 10) -> list[int]:
    """Ends of the chunks of ``data``: where ``bits`` bits of the hash of the last 16 bytes are zero."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):  # doubles the window that a hash covers
        wider = h.copy()
        wider[step:] += h[:-step] << np.uint32(step)
        h = wider
    ends = (np.flatnonzero(h >> np.uint32(32 - bits) == 0) + 1).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


def joins_and_chunks(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """``data`` as pairs of a join and the inside of the chunk behind it, which starts and ends at white space."""
    start, join = 0, b""
    for end in cut_points(data) if data else []:
        chunk = data[start:end]
        if found := _SPACE.search(chunk):
            last = len(chunk) if chunk[-1:].isspace() else len(chunk) - len(chunk.split()[-1])
            yield join + chunk[:found.start()], chunk[found.start():last]
            join = chunk[last:]
        else:
            join += chunk
        start = end
    yield join, b""


def _keyed_chunks(data: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Like :func:`joins_and_chunks`, with a digest of each chunk; it is empty for chunks without a word."""
    for join, chunk in joins_and_chunks(data):
        yield join, chunk, b"" if not chunk or chunk.isspace() else blake2b(chunk, digest_size=16).digest()


def _mark(key: bytes) -> int:
    return int.from_bytes(key[:4], "little") % _MARKS


def shared_marks(texts: DataFrame, held: int = 200_000) -> bytes:
    """The table of marks of all chunks that stand in ``texts`` more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter[int] = Counter()

        def rows() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(met.keys(), pa.int64()), pa.array(met.values(), pa.int64())], ["chunk", "n"])
            met.clear()
            return found

        for batch in batches:
            for text in batch.column("text"):
                met.update(int.from_bytes(key[:8], "little", signed=True)
                           for _, _, key in _keyed_chunks(text.as_py().encode()) if key)
                if len(met) > held:
                    yield rows()
        yield rows()

    shared = texts.mapInArrow(run, "chunk long, n long").groupBy("chunk").agg(F.sum("n").alias("n")).where("n > 1")
    mark = F.col("chunk").bitwiseAND(F.lit(_MARKS - 1)) + 1  # bitmaps count from one
    parts = shared.groupBy(F.bitmap_bucket_number(mark).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    marks = bytearray(_MARKS // 8)
    for part, bits in parts.toLocalIterator():
        marks[(part - 1) * len(bits):part * len(bits)] = bits
    return bytes(marks)


class _Finished:
    """Encoded texts, decoded and handed on together."""

    def __init__(self, tokenizer: str):
        self.reader = load_tokenizer(tokenizer)
        self.doc_ids: list[int | None] = []
        self.ids: list[bytes] = []

    def add(self, doc_id: int | None, ids: bytes) -> bool:
        """Whether it is time to take the texts."""
        self.doc_ids.append(doc_id)
        self.ids.append(ids)
        return len(self.ids) == 256

    def take(self) -> pa.RecordBatch:
        decoded = [self.reader.decode(as_ids(ids), skip_special_tokens=False) for ids in self.ids]
        found = pa.RecordBatch.from_arrays(
            [pa.array(self.doc_ids, pa.int64()), pa.array(self.ids, pa.binary()), pa.array(decoded, pa.string())],
            ["doc_id", "ids", "decoded"])
        self.doc_ids, self.ids = [], []
        return found


@lru_cache(maxsize=2)
def _word_ids(path: str) -> PieceIds:
    return PieceIds(load_tokenizer(path))


class _Batch:
    """Rows for Arrow, handed on when there are many or they are large."""

    def __init__(self, rows: int = 10_000, size: int = 8_000_000):
        self.rows, self.size = rows, size
        self._clear()

    def _clear(self) -> None:
        self.columns: list[list] = [[] for _ in _PARTS]
        self.held = 0

    def add(self, *values) -> None:
        for column, value in zip(self.columns, values):
            column.append(value)
        self.held += len(values[-1] or b"")

    def full(self) -> bool:
        return len(self.columns[0]) >= self.rows or self.held >= self.size

    def take(self) -> pa.RecordBatch:
        done = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(self.columns, _PARTS)], schema=_PARTS)
        self._clear()
        return done


def _unshared_texts(texts: DataFrame, tokenizer: str, marks: Broadcast) -> DataFrame:
    """The texts without a shared chunk, encoded in place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shared, done = _word_ids(tokenizer), marks.value, _Finished(tokenizer)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = text.as_py().encode()
                if not _has_shared(_keyed_chunks(data), shared) and done.add(doc_id, words.of(data.split())):
                    yield done.take()
        yield done.take()

    return texts.mapInArrow(run, _ENCODED_SQL)


def _has_shared(chunks: Iterable[tuple[bytes, bytes, bytes]], marks: bytes) -> bool:
    return any(key and _marked(key, marks) for _, _, key in chunks)


def _marked(key: bytes, marks: bytes) -> int:
    mark = _mark(key)
    return marks[mark >> 3] >> (mark & 7) & 1


def _text_parts(texts: DataFrame, tokenizer: str, marks: Broadcast, often: int, remembered: int = 200_000) -> DataFrame:
    """The parts of the texts with a shared chunk; a task sends the bytes of a chunk along with the first place it meets it at.

    A chunk met ``often`` times in one task is encoded there from then on, so
    that no chunk, however common, sends more places than that to one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row, out = _word_ids(tokenizer), TaskContext.get().partitionId() << 33, _Batch()
        shared = marks.value
        met: dict[bytes, int] = {}
        common: dict[bytes, bytes] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                chunks = list(_keyed_chunks(text.as_py().encode()))
                if not _has_shared(chunks, shared):
                    continue
                own, at, place = [], 0, 0
                for join, chunk, key in chunks:
                    times = met.get(key, 0)
                    if key and times < often and _marked(key, shared):
                        ids = words.of(join.split())
                        met[key] = times + 1
                        place += 1
                        out.add(key, row, place, at + len(ids), None, None if times else chunk)
                    elif times:
                        if key not in common:
                            common[key] = words.of(chunk.split())
                        ids = words.of(join.split()) + common[key]
                    else:
                        ids = words.of([*join.split(), *chunk.split()])
                    own.append(ids)
                    at += len(ids)
                out.add(row.to_bytes(8, "big"), row, 0, 0, doc_id, b"".join(own))
                row += 1
                if len(met) > remembered:
                    met.clear()
                    common.clear()
                if out.full():
                    yield out.take()
        yield out.take()

    return texts.mapInArrow(run, _PARTS_SQL)


def _encoded_parts(parts: DataFrame, tokenizer: str) -> DataFrame:
    """The same parts with the ids of each chunk in place of its bytes; every distinct chunk is encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last, ids, out = _word_ids(tokenizer), None, b"", _Batch()
        for batch in batches:
            for key, row, place, at, doc_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                if place and key != last:
                    last, ids = key, words.of(data.split())
                out.add(None, row, place, at, doc_id, ids if place else data)
                if out.full():
                    yield out.take()
        yield out.take()

    # Of equal keys, a row with the chunk's bytes comes first.
    together = parts.repartition("key").sortWithinPartitions("key", F.col("data").isNull())
    return together.mapInArrow(run, _PARTS_SQL).drop("key")


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", often: int = 64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its token ``ids`` and the text ``decoded`` from them.

    Ids are those of the tokenizers library for the whole text, without added
    special tokens, as little-endian unsigned 32-bit integers in one binary
    value; decoding keeps special tokens.  A null or empty text has no ids and
    decodes to the empty text.  Repeated rows stay, and so does a null id.
    ``tokenizer`` is the path of a tokenizer file, the same on every machine.
    Shared chunks met more than ``often`` times in a task are encoded in that task too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = _Finished(tokenizer)
        text: tuple[int | None, bytes] | None = None  # the id and own ids of the text whose parts come in
        parts: list[bytes] = []
        start = 0
        for batch in batches:
            for _, place, at, doc_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                if place:
                    parts += text[1][start:at], data
                    start = at
                    continue
                if text is not None and done.add(text[0], b"".join([*parts, text[1][start:]])):
                    yield done.take()
                text, parts, start = (doc_id, data), [], 0
        if text is not None:
            done.add(text[0], b"".join([*parts, text[1][start:]]))
        yield done.take()

    texts = id_and_text(docs, id_col, text_col)
    marks = docs.sparkSession.sparkContext.broadcast(shared_marks(texts))
    encoded = _encoded_parts(_text_parts(texts, tokenizer, marks, often), tokenizer)
    joined = encoded.repartition("row").sortWithinPartitions("row", "place").mapInArrow(run, _ENCODED_SQL)
    return _unshared_texts(texts, tokenizer, marks).union(joined)
