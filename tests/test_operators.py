"""Operators on tiny hand-made frames, one edge case at a time.

All genome names, protein ids, sequences and hit lines below are made up for
these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from annospark.operators import coverage as C
from annospark.operators import dedup as D
from annospark.operators import enrich as E
from annospark.operators import hits as H
from annospark.operators import labels as L
from annospark.operators import runlog as R
from annospark.schemas import RAW_HIT_HEADER

GENOME_SCHEMA = ("genome_name string, species_dir string, file_path string, file_row int, "
                 "protein_id array<array<string>>, protein_sequence array<array<string>>")
LINES_SCHEMA = "file_path string, line_no int, line string"
RAW = "\t".join(RAW_HIT_HEADER)
RENAMED = RAW.replace("Protein id", "protein_id").replace("Element symbol", "element_symbol")


def hit_line(pid, symbol, cls="BETA-LACTAM", pct="99.50", n=22):
    f = ["NA"] * n
    f[0], f[5], f[8], f[10], f[16] = pid, symbol, "AMR", cls, pct
    return "\t".join(f)


@pytest.fixture()
def genomes(spark):
    rows = [
        # one contig, a repeated id
        ("G1", "sp", "sp/genomes_chunk_0.parquet", 0, [["a", "b", "a"]], [["MA", "MB", "MA"]]),
        # several contigs with an empty and a null contig
        ("G2", "sp", "sp/genomes_chunk_0.parquet", 1, [["c"], [], None, ["a", "d"]], [["MC"], [], None, ["MA", "MD"]]),
        # no proteins at all
        ("G3", "sp", "sp/genomes_chunk_0.parquet", 2, [], []),
        # null list
        ("G4", "sp", "sp/genomes_chunk_0.parquet", 3, None, None),
        # more ids than sequences
        ("G5", "sp", "sp/genomes_chunk_0.parquet", 4, [["e", "f", "g"]], [["ME"]]),
        # exact copy of a row
        ("G1", "sp", "sp/genomes_chunk_0.parquet", 0, [["a", "b", "a"]], [["MA", "MB", "MA"]]),
        # same genome in a second file
        ("G1", "sp", "sp/genomes_extra_0.parquet", 0, [["a", "b", "a"]], [["MA", "MB", "MA"]]),
    ]
    return spark.createDataFrame(rows, GENOME_SCHEMA)


def test_first_seen_genome_scope_and_records(genomes):
    out = D.first_seen_genome_scope(genomes).where("genome_name = 'G1'").orderBy("file_path", "ord").collect()
    assert [(r.ord, r.protein_id) for r in out] == [(0, "a"), (1, "b"), (0, "a"), (1, "b")]
    assert out[0].record == ">a\nMA\n"


def test_first_seen_chunk_scope_skips_ids_seen_in_earlier_genomes(genomes):
    out = D.first_seen_chunk_scope(genomes, k=5).where("file_path = 'sp/genomes_chunk_0.parquet'").collect()
    by_genome = {}
    for r in out:
        by_genome.setdefault(r.genome_name, []).append((r.ord, r.protein_id))
    assert sorted(by_genome["G2"]) == [(0, "c"), (1, "d")]
    skipped = {r.genome_name: r.reason for r in D.skipped_units(
        genomes, D.first_seen_chunk_scope(genomes, 5), D.chunk_assignment(genomes, 5)).collect()}
    assert skipped == {"G3": "no_proteins", "G4": "no_proteins"}


def test_chunk_assignment_last_chunk_takes_rest(spark):
    rows = [("G%02d" % i, "s", "s/f.parquet", i, [["x"]], [["M"]]) for i in range(23)]
    df = spark.createDataFrame(rows, GENOME_SCHEMA)
    sizes = {r.chunk: r["count"] for r in D.chunk_assignment(df, 5).groupBy("chunk").count().collect()}
    assert sizes == {1: 4, 2: 4, 3: 4, 4: 4, 5: 7}
    small = spark.createDataFrame(rows[:5], GENOME_SCHEMA)
    assert {r.chunk for r in D.chunk_assignment(small, 5).collect()} == {None}


@pytest.fixture()
def lines(spark):
    rows = [
        ("sp/amr_results/G1_amr_results.tsv", 1, RAW),
        ("sp/amr_results/G1_amr_results.tsv", 2, hit_line("a", "blaX", pct="98.00")),
        ("sp/amr_results/G1_amr_results.tsv", 3, hit_line("a", "NA")),      # later hit, null symbol
        ("sp/amr_results/G1_amr_results.tsv", 4, hit_line("b", "tetY") + "\r"),
        ("sp/amr_results/G1_amr_results.tsv", 5, hit_line("NA", "orphan")),
        ("sp/amr_results/G2_amr_results.tsv", 1, RENAMED),
        ("sp/amr_results/G2_amr_results.tsv", 2, hit_line("d", "sulZ")),
        ("sp/amr_results/G2_amr_results.tsv", 3, hit_line("d", "sulW")),
        ("sp/amr_results/G2_amr_results.tsv", 4, hit_line("d", "sulV")),
        ("sp/amr_results/G3_amr_results.tsv", 1, RAW),                       # header only
        ("sp/amr_results/G9_amr_results.tsv", 1, "Contig id\tStart"),        # no protein column
        ("sp/amr_results/G9_amr_results.tsv", 2, "c1\t5"),
        ("sp/amr_results_rerun/G1_amr_results.tsv", 1, RAW),                 # ignored folder
        ("sp/amr_results_rerun/G1_amr_results.tsv", 2, hit_line("a", "rerun")),
        ("sp/amr_results/G5_amr_results.tsv", 1, RAW.replace("\tSubclass", "")),  # no Subclass
        ("sp/amr_results/G5_amr_results.tsv", 2, hit_line("e", "ermE", n=21)),
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_parse_hits_headers_na_and_rejected_files(lines):
    hits = {(r.genome_name, r.hit_ord): r for r in H.parse_hits(lines).collect()}
    assert set(g for g, _ in hits) == {"G1", "G2", "G5"}
    assert hits[("G1", 2)].pct_identity_to_reference == 98.0
    assert hits[("G1", 3)].element_symbol is None
    assert hits[("G1", 4)].element_symbol == "tetY"
    assert hits[("G1", 5)].protein_id is None
    assert hits[("G2", 2)].element_symbol == "sulZ"
    assert hits[("G5", 2)].amr_subclass is None and hits[("G5", 2)].amr_class == "BETA-LACTAM"
    assert {r.genome_name for r in H.hit_file_genomes(lines).collect()} == {"G1", "G2", "G3", "G5"}


def test_parse_hit_texts_equals_line_parse(spark, lines):
    texts = (lines.groupBy("file_path")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                           lambda x: x["line"]), "\n").alias("text")))
    texts = texts.where(F.col("file_path").contains("/amr_results/"))
    a = sorted(map(tuple, H.parse_hit_texts(texts).collect()))
    b = sorted(map(tuple, H.parse_hits(lines).collect()))
    assert a == b


def test_keep_first_and_last_whole_row(lines):
    last = {(r.genome_name, r.protein_id): r for r in H.keep_hit(H.parse_hits(lines), "last").collect()}
    first = {(r.genome_name, r.protein_id): r for r in H.keep_hit(H.parse_hits(lines), "first").collect()}
    assert last[("G1", "a")].element_symbol is None and last[("G1", "a")].hit_ord == 3
    assert first[("G1", "a")].element_symbol == "blaX"
    assert last[("G2", "d")].element_symbol == "sulV" and first[("G2", "d")].element_symbol == "sulZ"
    assert ("G1", None) not in last


def test_validate_hit_files(lines):
    v = {r.file_path: r for r in H.validate_hit_files(lines).collect()}
    assert v["sp/amr_results/G9_amr_results.tsv"].status == "rejected"
    assert v["sp/amr_results/G3_amr_results.tsv"].status == "header_only"
    g5 = v["sp/amr_results/G5_amr_results.tsv"]
    assert g5.missing == ["Subclass"] and g5.columns == 21 and g5.bad_lines == 0
    g1 = v["sp/amr_results/G1_amr_results.tsv"]
    assert g1.header_kind == "raw" and g1.hit_lines == 4 and g1.bad_lines == 0
    assert v["sp/amr_results/G2_amr_results.tsv"].header_kind == "renamed"


def test_positional_enrichment_last_wins_and_lengths(spark, lines):
    down = spark.createDataFrame(
        [("G1", "d/f1.parquet", [["a", "b"], ["a"]], None),
         ("G2", "d/f1.parquet", None, ["d", "x", "d"]),
         ("G7", "d/f2.parquet", [["q"]], None)],
        "genome_name string, file_path string, protein_id array<array<string>>, protein_id_flattened array<string>")
    e = {r.genome_name: r for r in E.enrich_genomes(down, lines).collect()}
    assert e["G1"].protein_id_flattened == ["a", "b", "a"]
    assert e["G1"].element_symbol == [None, "tetY", None]
    assert e["G1"].amr_class == ["BETA-LACTAM", "BETA-LACTAM", "BETA-LACTAM"]
    assert e["G2"].element_symbol == ["sulV", None, "sulV"]
    assert e["G7"].element_symbol == [None]
    chk = {r.genome_name: r for r in E.hit_count_check(down, lines).collect()}
    assert (chk["G1"].symbols, chk["G1"].hit_proteins, chk["G1"].status) == (1, 2, "under")
    assert (chk["G2"].symbols, chk["G2"].hit_proteins, chk["G2"].status) == (2, 1, "over")
    assert all(r.ok for r in E.array_length_check(down, lines).collect())
    status = {r.file_path: r.passed for r in E.file_status(down, lines).collect()}
    assert status == {"d/f1.parquet": False, "d/f2.parquet": False}


def test_earlier_annotation_columns_are_replaced(spark, lines):
    down = spark.createDataFrame(
        [("G2", "d/f1.parquet", ["d"], ["old"])],
        "genome_name string, file_path string, protein_id_flattened array<string>, element_symbol array<string>")
    out = E.with_hit_arrays(down, lines).first()
    assert out.element_symbol == ["sulV"]


def test_rowwise_first_wins_and_requires_columns(spark, lines):
    prot = spark.createDataFrame([("G1", "a", 0), ("G1", "a", 0), ("G1", "z", 1), ("G8", "a", 0)],
                                 "genome_name string, protein_id string, protein_index int")
    out = E.enrich_proteins(prot, lines).collect()
    assert len(out) == 4
    assert sorted((r.genome_name, r.protein_id, r.element_symbol) for r in out) == [
        ("G1", "a", "blaX"), ("G1", "a", "blaX"), ("G1", "z", None), ("G8", "a", None)]
    with pytest.raises(ValueError):
        E.enrich_proteins(prot.drop("protein_id"), lines)
    rate = E.match_rate(prot, lines).first()
    assert (rate.rows, rate.matched, rate.genomes_without_file) == (4, 2, 1)
    un = E.unmatched_hit_pairs(prot, lines).collect()
    assert [(r.genome_name, r.protein_id, r.occurrences) for r in un] == [("G1", "z", 1)]


def test_coverage_zero_byte_unexpected_and_listing(spark, genomes):
    listing = spark.createDataFrame(
        [("sp/amr_results/G1_amr_results.tsv", 10), ("sp/amr_results/G2_amr_results.tsv", 0),
         ("other/amr_results/G9_amr_results.tsv", 5), ("sp/amr_results/G3_amr_results.tsv.partial", 7),
         ("sp/amr_results/G4.fasta", 3)],
        "file_path string, size_bytes bigint")
    rep = C.coverage_report(genomes, listing).first()
    assert (rep.expected, rep.with_results, rep.missing, rep.unexpected) == (5, 3, 3, 1)
    assert (rep.empty_files, rep.non_empty_files, rep.complete) == (1, 2, False)
    assert rep.raw_rate == pytest.approx(40.0) and rep.rate == pytest.approx(20.0)
    assert C.coverage_exit_code(C.coverage_report(genomes, listing)) == 2
    top = C.missing_listing_top(genomes, listing, limits=(2, 10, 10)).collect()
    miss = [(r.rank, r.genome_name, r.more) for r in top if r.list == "missing"]
    assert miss == [(1, "G3", 1), (2, "G4", 1)]


def test_labels_first_row_and_not_found(spark, genomes):
    labels = spark.createDataFrame([("G1", "Sp one ", 5), ("G1", "Other", 2), ("G2", "sp", 3)],
                                   "genome_name string, species string, line_no bigint")
    lk = {r.genome_name: (r.species, r.label_rows) for r in L.label_lookup(genomes, labels).collect()}
    assert lk["G1"] == ("Other", 2) and lk["G3"] == ("NOT_FOUND", 0)
    orgs = spark.createDataFrame([("sp", "Sp", "Sp one")], "species_dir string, tool_organism string, label_species string")
    chk = {r.genome_name: r for r in L.species_check(genomes, labels, orgs).collect()}
    assert chk["G1"].verdict == "wrong" and chk["G3"].verdict == "not_found"
    assert chk["G1"].files == ["sp/genomes_chunk_0.parquet", "sp/genomes_extra_0.parquet"]
    assert L.first_labels(labels.drop("species")).count() == 0


def test_run_log_final_states(spark, genomes):
    rows = [(1, "G1", "sp/genomes_chunk_0.parquet", 1, 1, "failed"),
            (2, "G1", "sp/genomes_chunk_0.parquet", 1, 2, "hits"),
            (2, "G1", "sp/genomes_chunk_0.parquet", 1, 2, "hits"),
            (3, "G2", "sp/genomes_chunk_0.parquet", 2, 1, "failed"),
            (4, "G1", "sp/genomes_extra_0.parquet", None, 1, "no_hits")]
    log = spark.createDataFrame(rows, "run_id bigint, genome_name string, file_path string, chunk_id int, "
                                      "attempt int, status string")
    u = R.unit_success_counts(log).first()
    assert (u.units, u.succeeded, u.failed) == (3, 2, 1)
    pend = {r.file_path: (r.pending, r.pending_genomes) for r in R.resume_pending_files(genomes, log).collect()}
    assert pend["sp/genomes_chunk_0.parquet"] == (4, ["G2", "G3", "G4", "G5"])
    assert "sp/genomes_extra_0.parquet" not in pend


def test_missing_hit_file_policy_and_column_check(spark, lines):
    down = spark.createDataFrame([("G7", "d/f.parquet", ["q"])],
                                 "genome_name string, file_path string, protein_id_flattened array<string>")
    with pytest.raises(Exception, match="no hit file for genome G7"):
        E.with_hit_arrays(down, lines, missing="error").collect()
    out = E.with_hit_arrays(down, lines)
    assert E.check_enriched_columns(out) == []
    assert E.check_enriched_columns(down) == ["element_symbol", "element_name", "amr_type", "amr_subtype",
                                              "amr_class", "amr_subclass", "pct_identity_to_reference"]
