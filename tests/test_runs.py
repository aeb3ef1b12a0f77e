"""Runs that write: hit tables with quarantine, winning hit files, repair input, compacted upsert tables.

Genomes, hit lines and status rows here are made up for these tests.
"""

from __future__ import annotations

import pytest

from annospark.operators.dedup import first_seen_chunk_scope
from annospark.operators.hits import hit_maps, parse_hits, preferred_hits
from annospark.plans.coverage import WrongSpecies, check_then_locate, write_annotation_run, write_repair_run
from annospark.plans.enrich import enriched_rows

LINES = "file_path string, line_no int, line string"
GENOMES = ("genome_name string, species_dir string, file_path string, file_row int, "
           "protein_id array<array<string>>, protein_sequence array<array<string>>")


def test_hits_of_the_file_written_last(spark):
    old, new = "s/amr_results/G1_amr_results.tsv", "s/amr_results_rerun/G1_amr_results.tsv"
    lines = spark.createDataFrame([(p, n, t) for p, x in ((old, "a"), (new, "b")) for n, t in ((1, "protein_id"), (2, x))], LINES)
    listing = spark.createDataFrame([(old, "2024-01-02"), (new, "2024-01-01")], "file_path string, modified_at string")
    assert [r.protein_id for r in preferred_hits(lines, listing).collect()] == ["a"]
    assert [r.protein_id for r in preferred_hits(lines, listing.where("false")).collect()] == ["b"]


def test_repair_run_leaves_wrong_labels_out_and_goes_on(spark, tmp_out):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/{name}.parquet")

    table("assemblies", [(g, "s", "s/f.parquet", i, [["p"]], [["MA"]]) for i, g in enumerate(("G1", "G2", "G3"))], GENOMES)
    table("result_files", [("s/amr_results/G3_amr_results.tsv", 1, None)], "file_path string, size_bytes long, modified_at timestamp_ntz")
    table("species_labels", [("G1", "S one", 1), ("G2", "Other", 2), ("G3", "Other", 3)], "genome_name string, species string, line_no long")
    table("organisms", [("s", "tool", "S one")], "species_dir string, tool_organism string, label_species string")
    wrong = write_repair_run(spark, tmp_out, f"{tmp_out}/repair").collect()
    assert [(r.label, r.genomes) for r in wrong] == [("Other", 1)]
    fasta = spark.read.text(f"{tmp_out}/repair/fasta").collect()
    assert [(r.genome_name, r.value) for r in fasta] == [("G1", ">p"), ("G1", "MA")]
    with pytest.raises(WrongSpecies, match="Other=2"):
        check_then_locate(spark, tmp_out)


def test_genomes_to_annotate_are_written_once(spark, tmp_out):
    rows = [("G1", "s", "s/a", 0, None, None), ("G1", "s", "s/b", 0, [["p", "p", "q"]], [["MA", "MB", None]]),
            ("G1", "s", "s/c", 0, [["p"]], [["MC"]]), ("G2", "s", "s/a", 1, [["p"]], [["MA"]]), ("G3", "s", "s/a", 2, [["p"]], [["MA"]])]
    spark.createDataFrame([*rows, rows[1]], GENOMES).write.parquet(f"{tmp_out}/assemblies.parquet")
    spark.createDataFrame([("s/amr_results/G2_amr_results.tsv", 1, None)], "file_path string, size_bytes long, modified_at timestamp_ntz"
                          ).write.parquet(f"{tmp_out}/result_files.parquet")
    downstream = spark.createDataFrame([("f", "G1"), ("f", "G2"), ("g", "G1"), ("g", "G4")], "file_path string, genome_name string")
    gaps = write_annotation_run(spark, downstream, tmp_out, f"{tmp_out}/run").collect()
    assert {r.file_path: (r.to_annotate, r.unlocated) for r in gaps} == {"f": (["G1"], []), "g": (["G1", "G4"], ["G4"])}
    texts = spark.read.text(f"{tmp_out}/run/fasta", wholetext=True).collect()
    assert [(r.genome_name, r.file_path, r.value) for r in texts] == [("G1", "s/b", ">p\nMA\n")]


def test_failing_genomes_go_to_quarantine_and_a_stored_hit_table_serves(spark, tmp_out):
    lines = spark.createDataFrame([("s/amr_results/G1_amr_results.tsv", n, t) for n, t in
                                   ((1, "Protein id\tElement symbol"), (2, "a\tx"))], LINES)
    genomes = spark.createDataFrame([("G1", "f", ["a"]), ("G2", "f", ["b"])],
                                    "genome_name string, file_path string, protein_id_flattened array<string>")
    stored = parse_hits(lines)
    assert hit_maps(stored).collect() == hit_maps(lines).collect()
    rows, _ = enriched_rows(genomes, stored, "genome", f"{tmp_out}/quarantine")
    assert [r.genome_name for r in rows.collect()] == ["G1"]
    assert [r.genome_name for r in spark.read.parquet(f"{tmp_out}/quarantine").collect()] == ["G2"]
