"""Batches of a gene-finder run, and what new genomes get from annotated ones."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from annospark.operators import sharing
from annospark.plans import annotate
from annospark.sources.tables import read_table
from tests.conftest import data_dir


def test_finder_run_writes_one_file_per_unit(spark, tmp_out):
    base = data_dir("sf0.001")
    units = annotate.write_finder_run(spark, base, f"{tmp_out}/run", 3).collect()
    records = annotate.annotate_fasta_chunk_scope(spark, base).where("record IS NOT NULL").collect()
    texts = Counter()
    for r in sorted(records, key=lambda r: r.ord):
        texts[r.genome_name, r.file_path] = (texts[r.genome_name, r.file_path] or "") + r.record
    for u in units:
        with open(f"{tmp_out}/run/batch_{u.batch}/{u.fasta_file}") as text:
            assert text.read() == texts[u.genome_name, u.file_path]
    assert sum(len(files) for folder, _, files in os.walk(f"{tmp_out}/run") if "batch_" in folder) == len(units)


def test_unknown_species_folder_is_named(spark):
    base = data_dir("sf0.001")
    genomes = read_table(spark, base, "assemblies").withColumn("species_dir", F.lit("new species"))
    with pytest.raises(Exception, match="new species"):
        sharing.finder_batches(genomes, read_table(spark, base, "organisms")).collect()


def test_new_genomes_get_known_hits_and_only_new_sequences(spark):
    # Made-up genomes: OLD is annotated; NEW holds one of its sequences under another id, and one of its own.
    genomes = spark.createDataFrame([("OLD", "s", [["a", "b"]], [["MA", "MB"]]), ("NEW", "s", [["x", "y"]], [["MA", "MC"]]),
                                     ("ELSE", "t", [["a"]], [["MA"]])],
                                    "genome_name string, species_dir string, protein_id array<array<string>>, protein_sequence array<array<string>>")
    log = spark.createDataFrame([("OLD", "hits"), ("NEW", "failed")], "genome_name string, status string")
    lines = spark.createDataFrame([("s/amr_results/OLD_amr_results.tsv", 1, "Protein id\tElement symbol"),
                                   ("s/amr_results/OLD_amr_results.tsv", 2, "a\tblaX")], "file_path string, line_no int, line string")
    assert sorted(map(tuple, sharing.unseen_proteins(genomes, log).collect())) == [("s", "MC", ["y"], 1), ("t", "MA", ["a"], 1)]
    known = sharing.known_hits_of_new_genomes(genomes, log, lines).collect()
    assert [(r.genome_name, r.protein_id, r.donor, r.element_symbol) for r in known] == [("NEW", "x", "OLD", "blaX")]


def test_completed_hits_keep_own_ones(spark):
    base = data_dir("sf0.001")
    tables = read_table(spark, base, "assemblies"), read_table(spark, base, "hit_lines")
    rows = sharing.completed_hits(*tables).groupBy("genome_name", "protein_id").agg(F.count("*").alias("n"), F.max("shared").alias("s"))
    assert rows.where("n > 1").count() == 0 and rows.where("NOT s").count() > 0
