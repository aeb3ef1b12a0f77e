"""The broadcast hint for lookup tables is given only after a row count check."""

from __future__ import annotations

from annospark.operators.lookup import sized_broadcast


def test_sized_broadcast_checks_row_count(spark):
    small = spark.range(5)
    large = spark.range(50)
    hinted = small.join(sized_broadcast(small, 10), "id")
    assert "broadcast" in hinted._jdf.queryExecution().optimizedPlan().toString().lower()
    assert sized_broadcast(large, 10) is large
