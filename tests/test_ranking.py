"""Skew-safe ranks equal a plain per-group window, also for one huge group.

Groups and names below are made up for these tests.
"""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from annospark.operators.ranking import rank_by_position, rank_within


def _frame(spark):
    # One hot group ("big") with most rows, small groups, a one-row group and
    # copies of two rows; positions are sparse and unordered in the input.
    rows = [("big", p * 3 + 1, f"g{p:05d}") for p in range(5000)]
    rows += [("small", p * 7, f"s{p}") for p in (5, 1, 3)]
    rows += [("one", 42, "only")]
    rows += [("big", 1, "g00000"), ("small", 7, "s1")]
    # a row without a position ranks first in its group
    rows += [("small", None, "s-")]
    return spark.createDataFrame(rows, "grp string, pos int, name string").repartition(5)


def _plain(df, order):
    w = Window.partitionBy("grp").orderBy(*order)
    return {(r.grp, r.pos, r.name): (r.r, r.n) for r in df.distinct().select(
        "*", (F.row_number().over(w) - 1).alias("r"),
        F.count("*").over(Window.partitionBy("grp")).alias("n")).collect()}


def test_rank_by_position_matches_window(spark):
    df = _frame(spark)
    got = {(r.grp, r.pos, r.name): (r.r, r.n)
           for r in rank_by_position(df, "grp", "pos", ["name"], width=64).collect()}
    assert got == _plain(df, ["pos", "name"])
    assert got[("big", 14998, "g04999")] == (4999, 5000)
    assert got[("one", 42, "only")] == (0, 1)


def test_rank_within_matches_window(spark):
    df = _frame(spark).distinct()
    got = {(r.grp, r.pos, r.name): (r.r, r.n)
           for r in rank_within(df, "grp", [F.col("name").cast("binary")], partitions=7).collect()}
    assert got == _plain(df, [F.col("name").cast("binary")])
    assert sorted(v[0] for k, v in got.items() if k[0] == "small") == [0, 1, 2, 3]

