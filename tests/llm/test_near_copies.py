"""Links between fingerprints against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from annospark.llm.components import connected_components
from annospark.llm.simhash import links


def _fingerprints(seed: int) -> np.ndarray:
    """Random fingerprints, and around some of them others that differ in up to six bits."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 1 << 63, 150, np.uint64) * np.uint64(2)
    near = np.repeat(centres[:60], 8)
    for k in range(6):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, len(near), np.uint64)) * (rng.random(len(near)) < 0.6)
    return np.unique(np.concatenate((centres, near, np.array([0, 1, (1 << 64) - 1], np.uint64))))


@pytest.mark.parametrize("budget, node_rows, unit_rows", [(4, 1 << 20, 1 << 16), (4, 3, 50), (0, 10, 10), (1, 2, 100), (7, 20, 40)])
def test_components_equal_those_of_all_pairs(spark, budget, node_rows, unit_rows):
    fps = _fingerprints(budget)
    table = spark.createDataFrame([(int(x),) for x in np.tile(fps, 2).view(np.int64)], "fp long")
    found = connected_components(links(table, budget, node_rows, unit_rows)).collect()
    near = np.bitwise_count(fps[:, None] ^ fps[None]) <= budget
    signed = fps.view(np.int64)
    least = signed.copy()
    while (lower := np.array([least[n].min() for n in near])).tolist() != least.tolist():
        least = lower
    alone = near.sum(1) == 1
    assert {(r["node"], r["root"]) for r in found} == set(zip(signed[~alone].tolist(), least[~alone].tolist()))
