"""Approximate reports against exact answers computed by brute force in DuckDB.

The distinct-id estimate must lie within 5% of the exact count; each
quantile must be an observed value whose rank is within 1% of the rows of
the exact rank.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from annospark.plans import genomes
from tests.conftest import data_dir

FLAT = "flatten(list_filter(coalesce(protein_id, []::VARCHAR[][]), lambda c: c IS NOT NULL))"


def _duck(folder: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW assemblies AS SELECT * FROM read_parquet('{folder}/assemblies.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_proteins_within_five_percent(spark, folder):
    base = data_dir(folder)
    exact = dict(_duck(base).execute(f"""
        SELECT species_dir, count(DISTINCT p) FROM (
          SELECT species_dir, unnest({FLAT}) AS p FROM assemblies) GROUP BY 1""").fetchall())
    genomes_exact = dict(_duck(base).execute(
        "SELECT species_dir, count(DISTINCT genome_name) FROM assemblies GROUP BY 1").fetchall())
    got = genomes.approx_distinct_proteins_per_species(spark, base).collect()
    assert {r.species_dir for r in got} == set(genomes_exact)
    for r in got:
        assert r.genomes == genomes_exact[r.species_dir]
        want = exact.get(r.species_dir, 0)
        assert abs(r.proteins_approx - want) <= 0.05 * want, (r.species_dir, r.proteins_approx, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_observed_values_within_one_percent_rank(spark, folder):
    base = data_dir(folder)
    rows = _duck(base).execute(f"""
        SELECT DISTINCT species_dir, genome_name, file_path, len({FLAT}) AS n FROM assemblies""").fetchall()
    per: dict[str, list[int]] = {}
    for sp, _, _, n in rows:
        per.setdefault(sp, []).append(n)
    got = genomes.approx_proteins_per_genome_quantiles(spark, base).collect()
    assert {r.species_dir for r in got} == set(per)
    for r in got:
        values = sorted(per[r.species_dir])
        total = len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert v in values
            exact_rank = max(1, math.ceil(q * total))
            low = sum(1 for x in values if x < v) + 1
            high = sum(1 for x in values if x <= v)
            slack = 0.01 * total
            assert low - slack <= exact_rank <= high + slack, (r.species_dir, q, v)
