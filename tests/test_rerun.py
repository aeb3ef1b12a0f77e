"""Differences between original and rerun hit files of the same genome.

Genome names, protein ids and hit lines below are made up for these tests.
"""

from __future__ import annotations

from annospark.operators.hits import rerun_differences
from annospark.schemas import RAW_HIT_HEADER

RAW = "\t".join(RAW_HIT_HEADER)


def _line(pid, symbol):
    f = ["NA"] * len(RAW_HIT_HEADER)
    f[0], f[5] = pid, symbol
    return "\t".join(f)


def test_rerun_differences_counts_each_kind(spark):
    files = {
        # G1: P1 same, P2 only original, P3 only rerun, P4 symbol changed (last line wins)
        "sp/amr_results/G1_amr_results.tsv": [RAW, _line("P1", "a"), _line("P2", "b"), _line("P4", "x")],
        "sp/amr_results_rerun/G1_amr_results.tsv": [RAW, _line("P4", "x"), _line("P1", "a"), _line("P3", "c"),
                                                    _line("P4", "NA")],
        # G2: header-only in both folders
        "sp/amr_results/G2_amr_results.tsv": [RAW],
        "sp/amr_results_rerun/G2_amr_results.tsv": [RAW],
        # G3: original only, not reported
        "sp/amr_results/G3_amr_results.tsv": [RAW, _line("P9", "z")],
    }
    rows = [(path, i + 1, text) for path, lines in files.items() for i, text in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = {r.genome_name: tuple(r)[1:] for r in rerun_differences(lines).collect()}
    assert got == {"G1": (3, 4, 1, 1, 1, False), "G2": (0, 0, 0, 0, 0, True)}
