"""Files that arrive late, restarts after a crash, and tables whose columns differ from the declared ones."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from annospark.operators.enrich import enrich_proteins
from annospark.operators.runlog import annotate_run_summary
from annospark.sources.tables import read_table
from tests.conftest import data_dir

HEADER = "Protein id\tElement symbol\tClass"


def _hit_file(root: str, genome: str, text: str, age_days: float = 0, species: str = "a b") -> None:
    path = f"{root}/{species}/amr_results/{genome}_amr_results.tsv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)
    os.utime(path, (time.time() - age_days * 86400,) * 2)


def test_tables_keep_further_columns_and_miss_absent_ones(spark, tmp_out):
    proteins = spark.createDataFrame([("G1", 3)], "genome_name string, gene_count int")
    proteins.write.parquet(f"{tmp_out}/protein_embeddings.parquet")
    table = read_table(spark, tmp_out, "protein_embeddings")
    assert table.columns == ["genome_name", "gene_count"]
    with pytest.raises(ValueError, match="protein_id"):
        enrich_proteins(table, read_table(spark, data_dir("sf0.001"), "hit_lines"))


def test_empty_run_log_has_a_whole_run_row(spark):
    base = data_dir("sf0.001")
    rows = annotate_run_summary(read_table(spark, base, "run_log").where(F.lit(False)), read_table(spark, base, "hit_lines")).collect()
    assert [(r.file_path, r.genomes_in_scope, r.hit_lines) for r in rows] == [(None, 0, 0)]
