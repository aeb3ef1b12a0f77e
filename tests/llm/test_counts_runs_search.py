"""Token counts, runs of repeating words and ranked search against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from annospark.llm.lexical_search import search
from annospark.llm.periodic_runs import find_word_runs, periodic_runs
from annospark.llm.token_counts import count_tokens
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("common", [0, 500, 300_000])
def test_counts_equal_those_of_whole_texts(spark, tokenizer, common):
    # Made-up texts of everything that decides where tokens end.
    dice = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "　", " ", "a", "Bc", "'s", "'ll", "é", "中", "1", "22", "!",
             "?!", "<|endoftext|>", "<|", " the", "​", "﻿", "\U0001f600", "\x00", "_", "ª", "²"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(13))) for _ in range(5000)]
    plain = Tokenizer.from_file(tokenizer)
    want = [(i, len(t.encode()), len(plain.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, count_tokens(docs, tokenizer, common).collect())) == want


def test_counts_of_a_very_long_text(spark, tokenizer):
    text = "word, another\n\n  and 12 more. " * 100_000
    (row,) = count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer).collect()
    assert row.n_tokens == len(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids)


def _plain_runs(words: list, times: int, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least, times * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("times, least", [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_a_plain_search(times, least):
    dice = random.Random(times)
    for _ in range(1500):
        texts = []
        for _ in range(dice.randrange(4)):
            n, kinds = dice.choice([0, 1, 5, 20, 60, 150]), dice.choice([1, 2, 3, 5])
            words = [b"%d" % dice.randrange(kinds) for _ in range(n)]
            if n and dice.random() < 0.5:  # loops from some word on
                a = dice.randrange(n)
                period = dice.randint(1, max(1, (n - a) // 3))
                words = [w if i < a else words[a + (i - a) % period] for i, w in enumerate(words)]
            texts.append(words)
        assert find_word_runs(texts, times, least) == [_plain_runs(w, times, least) for w in texts]


def test_long_loops_take_no_quadratic_time():
    line = [x for k in range(20_000) for x in (b"%d" % k, b"one", b"common", b"line", b"of", b"seven", b"words")]
    assert find_word_runs([[b"a"] * 100_000, [b"a", b"b", b"c"] * 30_000, line]) == [[(0, 100_000, 1)], [(0, 90_000, 3)], []]


def test_collapsed_text_keeps_one_period(spark):
    docs = spark.createDataFrame([(1, "so  it\n" + "goes on " * 5 + "and ends"), (2, None)], "doc_id long, text string")
    one, two = sorted(periodic_runs(docs).collect())
    assert [tuple(r) for r in one.runs] == [(2, 10, 2)] and one.collapsed == "so it goes on and ends"
    assert (two.n_words, two.runs, two.collapsed) == (0, [], "")


def _plain_search(docs: list, queries: list, k: int) -> list[tuple]:
    fold = lambda t: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(fold(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held, out = Counter(t for _, c in counts for t in c), []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(fold(text)) if c[t])
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_equals_scoring_every_document(spark, folder):
    docs, items = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = [tuple(r) for t in (docs.select("doc_id", "text"), items.select("item_id", "text")) for r in t.collect()]
    want = _plain_search(rows[:docs.count()], rows[docs.count():], 50)
    # Small lists, so that a task goes through several.
    assert sorted(map(tuple, search(docs, items, postings=5000).collect())) == want


def test_search_with_ties_odd_rows_and_blocks_of_queries(spark):
    dice = random.Random(5)
    texts = [" ".join(dice.choices("a B c d é f1 the The".split(), k=dice.randrange(6))) for _ in range(400)]
    rows = [(i // 2, t) for i, t in enumerate(texts)] + [(None, "a b c"), (900, None), (901, ""), (902, "c " * 50_000)]
    asked = [("q", "a b"), ("q", "a b"), ("none", None), ("stop", "the é zzz"), ("", "C c-c")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, score int, terms int")
    queries = spark.createDataFrame(asked, "item_id string, text string")
    got = search(docs, queries, k=7, block=2, postings=100)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _plain_search(rows, asked, 7)
    assert search(docs.limit(0), queries).collect() == [] == search(docs, queries.limit(0)).collect()
