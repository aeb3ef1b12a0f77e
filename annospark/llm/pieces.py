"""Exact tokenizer ids put together from the ids of short, often repeated pieces.

Byte-pair merges never reach across certain places of a text.  Cutting there
gives pieces whose ids, joined, are the ids of the whole text; each distinct
piece goes through the tokenizer once and is then looked up.  Ids are kept as
little-endian unsigned 32-bit bytes, so joining them is a plain ``bytes.join``.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# A space before further white space or the end of the text: how such a run
# of white space is split into tokens depends on the whole run.
_RUN_OF_SPACE = re.compile(rb" (?:[\t-\r ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
                           rb"|\xe2\x81\x9f|\xe3\x80\x80|\Z)")


# How byte-level vocabularies of this family split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def as_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, once per process, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceIds:
    """Ids of pieces by their UTF-8 bytes; about twice ``limit`` pieces are remembered.

    ``prefix`` is put before every piece (a space, for vocabularies in which a
    word carries the space before it).
    """

    def __init__(self, tokenizer: Tokenizer, prefix: str = "", limit: int = 400_000):
        self.tokenizer, self.prefix, self.limit = tokenizer, prefix, limit
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        special = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark_id, self.mark = special[-1] if special else (None, None)

    def of(self, pieces: list[bytes]) -> bytes:
        """The joined ids of ``pieces``."""
        found = list(map(self.recent.get, pieces))
        if None in found:
            self._learn({p for p, ids in zip(pieces, found) if ids is None})
            found = [self.recent[p] if ids is None else ids for p, ids in zip(pieces, found)]
            if len(self.recent) > self.limit:
                self.older, self.recent = self.recent, {}
        return b"".join(found)

    def _learn(self, pieces: set[bytes]) -> None:
        new = []
        for p in pieces:
            if (ids := self.older.get(p)) is None:
                new.append(p)
            else:
                self.recent[p] = ids
        for k in range(0, len(new), 64):
            part = new[k:k + 64]
            self.recent.update(zip(part, self._encode([self.prefix + p.decode() for p in part])))

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.mark is None or any("<" in t for t in texts):
            return [as_bytes(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
        # A special token keeps neighbours apart, so that one call encodes many pieces.
        ids = np.array(self.tokenizer.encode(self.mark.join(texts), add_special_tokens=False).ids, "<u4")
        return [x.tobytes() if not k else x[1:].tobytes()
                for k, x in enumerate(np.split(ids, np.flatnonzero(ids == self.mark_id)))]


def _byte_pairs(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The byte-level vocabulary of ``tokenizer`` for a library that encodes short pieces several times as fast."""
    # Such vocabularies write printable bytes as themselves and all others as the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
             if token not in {t.content for t in tokenizer.get_added_tokens_decoder().values()}}
    return tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class _SpacedPieceIds(PieceIds):
    def __init__(self, tokenizer: Tokenizer, pairs: tiktoken.Encoding, prefix: str = ""):
        super().__init__(tokenizer, prefix)
        self.pairs = pairs

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [as_bytes(self.pairs.encode_ordinary(t)) for t in texts]


class SpacedTextIds:
    """Ids of whole texts for byte-level vocabularies in which a word carries the space before it."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        pairs = _byte_pairs(tokenizer)
        self.first, self.rest = _SpacedPieceIds(tokenizer, pairs), _SpacedPieceIds(tokenizer, pairs, " ")
        self.marks = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def of(self, text: str) -> bytes:
        data = text.encode()
        if _RUN_OF_SPACE.search(data) or any(m in text for m in self.marks):
            return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = data.split(b" ")
        return self.first.of([first]) + self.rest.of(rest)


@lru_cache(maxsize=2)
def spaced_text_ids(path: str) -> SpacedTextIds:
    return SpacedTextIds(load_tokenizer(path))
