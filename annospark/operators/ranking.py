"""Row numbers within groups that stay parallel when one group is huge.

A plain ``row_number() over (partition by g order by o)`` sends every row of
a group to one task and sorts it there; a group holding a large share of
the table (one genome file holding a third of all rows) then becomes a
single long task.  :func:`rank_within` numbers rows in three steps instead:

1. range-partition the rows on ``(g, o)``: the sampled range bounds cut a
   large group into consecutive slices held by different tasks;
   the sliced rows are saved once with a reliable checkpoint (in the
   cluster's checkpoint folder), because the slice a row lands in depends
   on the sampled bounds and both later steps must see the same slices;
2. number the rows of each ``(g, slice)`` (each bounded by one partition);
3. per group, add the row counts of its earlier slices (a small table of
   one row per ``(g, slice)``) to get the rank within the whole group.

The ordering must be unique within a group (ties are numbered in an
arbitrary order, as with ``row_number``), and the group column must not be
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annospark.session import work_root


def rank_within(df: DataFrame, group: str, order: list[str | Column],
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``r`` (0-based rank by ``order`` within ``group``) and ``n`` (group size).

    ``partitions`` is the number of range slices (default: the session's
    shuffle partitions).  Each task sorts at most one slice, whatever the
    size of the largest group.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    work_root(spark)
    sliced = (df.repartitionByRange(parts, F.col(group), *keys)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    local = sliced.withColumn(
        "_lr", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*keys)) - 1)
    counts = local.groupBy(group, "_slice").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "_slice",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(group)).alias("n"))
    return (local.join(offsets, [group, "_slice"], "inner")
            .withColumn("r", (F.col("_off") + F.col("_lr")).cast("long"))
            .drop("_slice", "_lr", "_off"))


def rank_by_position(df: DataFrame, group: str, position: str, tiebreak: list[str] | None = None,
                     width: int = 4096) -> DataFrame:
    """Distinct rows of ``df`` with ``r`` and ``n``, ranked by an integer position.

    For a position that is unique within its group (a row index inside a
    file), rows fall into fixed buckets of ``width`` positions, so each
    bucket holds at most ``width`` rows however large the group is.  The
    rows are shuffled once, by ``(group, bucket)``; copies are removed,
    numbered and counted on that same partitioning, and only the bucket
    counts (one row per bucket) are shuffled again for the offsets.  The
    group column must not be null.
    """
    order = [position, *(tiebreak or [])]
    # A null position ranks first (as in an ascending window), so it gets bucket -1.
    bucket = F.coalesce(F.floor(F.col(position) / F.lit(width)), F.lit(-1).cast("long"))
    bucketed = (df.withColumn("_b", bucket)
                .repartition(group, "_b").distinct())
    local = bucketed.withColumn(
        "_lr", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order)) - 1)
    counts = bucketed.groupBy(group, "_b").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "_b",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(group)).alias("n"))
    return (local.join(offsets, [group, "_b"], "inner")
            .withColumn("r", (F.col("_off") + F.col("_lr")).cast("long"))
            .drop("_b", "_lr", "_off"))
