"""Chunks shared by many texts: ids as for whole texts, each chunk encoded once."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from annospark.llm.chunk_encoding import _text_parts, encode_texts, joins_and_chunks, shared_marks


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[str | None]:
    """Made-up texts around shared passages, with odd white space, long words and special tokens."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé漢'<1-", k=draw.randint(1, 12)))
    passages = [" ".join(word() for _ in range(draw.randint(50, 900))) for _ in range(6)]
    texts = [draw.choice(["", " ", "\n\t", "x"]).join([word(), draw.choice(passages), word(), draw.choice(passages)[draw.randint(0, 99):]])
             for _ in range(300)]
    return [*texts, *texts[:20], *passages, None, "", " \n ", "y" * 30_000, " " * 5_000, "a<|endoftext|>b <|startoftext|>", " a b \x1c c"]


def test_joins_and_chunks_make_up_the_text():
    for text in _texts():
        data = (text or "").encode()
        parts = list(joins_and_chunks(data))
        assert b"".join(a + b for a, b in parts) == data
        assert all(not chunk or chunk[:1].isspace() for _, chunk in parts)


@pytest.mark.parametrize("often", [1, 3, 64])
def test_ids_equal_those_of_whole_texts(spark, path, often):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in encode_texts(docs, path, often=often).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_a_common_chunk_sends_few_places(spark, path):
    """However many texts hold a chunk, each task sends at most the given number of places, and its bytes once."""
    text = " ".join(f"word{i}" for i in range(2_000))
    docs = spark.createDataFrame([(i, text) for i in range(400)], "doc_id long, text string").repartition(4)
    marks = spark.sparkContext.broadcast(shared_marks(docs))
    parts = _text_parts(docs, path, marks, often=10).where("place > 0").select("key", "data").collect()
    assert parts
    assert max(Counter(bytes(p.key) for p in parts).values()) <= 4 * 10
    assert max(Counter(bytes(p.key) for p in parts if p.data is not None).values()) <= 4


def test_only_texts_with_shared_chunks_are_sent(spark, path):
    own = [" ".join(f"{k}word{i}" for i in range(2_000)) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate([*own, own[3] + " more", own[7]])), "doc_id long, text string")
    marks = spark.sparkContext.broadcast(shared_marks(docs))
    sent = _text_parts(docs, path, marks, often=10).where("place = 0").select("doc_id").collect()
    assert sorted(r.doc_id for r in sent) == [3, 7, 20, 21]
