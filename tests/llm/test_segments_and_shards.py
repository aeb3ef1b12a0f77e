"""Toxic passages and shards against plain versions that try everything."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from annospark.llm.sharding import HASH_BITS, assign_shards
from annospark.llm.toxicity import _decay, segments


def _plain_segments(scores: list[int]) -> list[tuple[int, int, float]]:
    """The best stretch (the shortest, then the first), and then the same left and right of it."""
    def best(lo: int, hi: int) -> list[tuple[int, int, float]]:
        found = max(((sum(scores[a:b]), a - b, -a) for a in range(lo, hi) for b in range(a + 1, hi + 1)), default=(0, 0, 0))
        if found[0] <= 0:
            return []
        total, length, first = found[0], -found[1], -found[2]
        return best(lo, first) + [(first, first + length - 1, total)] + best(first + length, hi)
    return best(0, len(scores))


def test_segments_equal_a_search_over_all_stretches():
    rng = random.Random(5)
    for _ in range(400):
        # Gains are random fractions, so no two stretches tie.
        scores = [rng.choice([-1.0, -1.0, rng.uniform(0.1, 4)]) for _ in range(rng.randrange(0, 25))]
        got = segments([(i, s) for i, s in enumerate(scores) if s > 0], 1.0)
        want = _plain_segments(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_chance_of_high_segments_in_clean_text():
    """At most about n * exp(-decay * score) texts of n words hold a segment of that score by chance."""
    words, rates, cost = {"a": 2.0, "b": 3.0}, {"a": 0.05, "b": 0.02}, 0.5
    decay, rng, n = _decay(words, rates, cost), np.random.default_rng(1), 50
    drawn = rng.choice([2.0, 3.0, -cost], p=[0.05, 0.02, 0.93], size=(20_000, n))
    top, running = np.zeros(len(drawn)), np.zeros(len(drawn))
    for column in drawn.T:
        running = np.maximum(running + column, 0)
        top = np.maximum(top, running)
    for score in (6, 8, 10):
        assert 0 < (top >= score).mean() <= n * np.exp(-decay * score)


@pytest.mark.parametrize("limit", [300, 2_000, 10 ** 9])
def test_only_full_buckets_are_split(spark, limit):
    rng = random.Random(limit)
    docs = spark.createDataFrame([(i, "x" * rng.randrange(0, 200)) for i in range(400)], "doc_id long, text string")
    hashed = docs.select("doc_id", F.length("text"), F.shiftrightunsigned(F.xxhash64(F.xxhash64("doc_id", "text")), 64 - HASH_BITS))
    buckets, want = {"": hashed.collect()}, {}
    while buckets:  # split one full bucket after the other
        name, rows = buckets.popitem()
        if sum(r[1] for r in rows) <= limit:
            want |= {r[0]: name for r in rows}
            continue
        halves = defaultdict(list)
        for r in rows:
            halves[name + f"{r[2]:0{HASH_BITS}b}"[len(name)]].append(r)
        buckets |= halves
    assert {r["doc_id"]: r["shard"] for r in assign_shards(docs, limit).collect()} == want
