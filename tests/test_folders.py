"""Folders of genome files: mixed column types, damaged files, footers, stored layouts, rewrites.

All genomes, hits and damage are made up for these tests.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from annospark.operators.dedup import chunk_assignment
from annospark.operators.enrich import with_hit_arrays
from annospark.plans.annotate import species_translation
from annospark.plans.enrich import load_annotated_folder, unannotated_files
from annospark.plans.genomes import row_slice, target_genome_filter
from annospark.schemas import ENRICH_FIELDS
from annospark.sources.footers import audit_files, column_profile
from annospark.sources.tables import read_table
from tests.conftest import data_dir


def _file(root: str, path: str, columns: dict, **options) -> str:
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    pq.write_table(pa.table(columns), f"{root}/{path}", **options)
    return f"{root}/{path}"


@pytest.mark.parametrize("names", ["abcd", "dcba"])
def test_files_whose_hit_columns_differ_in_type(spark, tmp_out, names):
    none = {c: pa.array([[None, None]], pa.list_(pa.int32())) for c in ENRICH_FIELDS}
    ids = {"protein_id_flattened": [["p", "q"]]}
    text = none | {"element_symbol": [["blaX", None]], "pct_identity_to_reference": [[99.5, None]]}
    unknown = {c: pa.array([[None, None]], pa.list_(pa.null())) for c in ENRICH_FIELDS}
    for name, columns in zip(names, (none, text, {"element_symbol": [["only"]]}, unknown)):
        _file(tmp_out, f"s p/{name}.parquet", {"genome_name": [name.upper()]} | ids | columns)
    rows = {r.file_path[4]: r for r in load_annotated_folder(spark, tmp_out).collect()}
    a, b, c, d = (rows[n] for n in names)
    assert [r.annotated for r in (a, b, c, d)] == [True, True, False, True]
    assert (a.element_symbol, b.element_symbol, c.element_symbol) == ([None, None], ["blaX", None], ["only"])
    assert b.pct_identity_to_reference == [99.5, None] and c.amr_class is None and d.amr_class == [None, None]
    assert dict(load_annotated_folder(spark, tmp_out).dtypes)["pct_identity_to_reference"] == "array<double>"
    lacking = unannotated_files(spark, tmp_out).collect()
    assert [(r.file_path, r.rows, len(r.missing)) for r in lacking] == [(f"s p/{names[2]}.parquet", 1, 6)]


def test_first_files_without_annotation_by_path(spark, tmp_out):
    for name in "dBac":
        _file(tmp_out, f"s/{name}.parquet", {"genome_name": ["G"]})
    assert [r.file_path for r in unannotated_files(spark, tmp_out, first=2).collect()] == ["s/B.parquet", "s/a.parquet"]


def test_damaged_files_are_reported_and_others_read(spark, tmp_out):
    columns = {"b": list(range(12)), "A": [None, "x", "y"] * 4, "list": [[1, None]] * 12}
    paths = [_file(tmp_out, f"s/{k}.parquet", columns, row_group_size=5) for k in range(3)]
    for path, change in zip(paths, (lambda d: d[:-100], lambda d: d[:4] + bytes(100) + d[104:])):
        data = change(open(path, "rb").read())
        open(path, "wb").write(data)
    open(f"{tmp_out}/s/3.parquet", "wb").close()
    rows = {r.file_path: tuple(r)[1:] for r in audit_files(spark, tmp_out).collect()}
    footer = (12, 3, ["A", "b", "list"])
    assert {p: r[:4] for p, r in rows.items()} == {
        "s/0.parquet": ("no_footer", None, None, None), "s/1.parquet": ("bad_data", *footer),
        "s/2.parquet": ("ok", *footer), "s/3.parquet": ("no_footer", None, None, None)}
    assert [bool(rows[f"s/{k}.parquet"][4]) for k in range(4)] == [True, True, False, True]


def test_profile_from_footers_equals_a_scan(spark, tmp_out):
    _file(tmp_out, "s/a.parquet", {"x": [1, None, 3, None, 5, 6, None], "y": ["a"] * 7, "z": [[1]] * 7}, row_group_size=3)
    rows = {r.column: tuple(r)[2:] for r in column_profile(spark, tmp_out).collect()}
    scan = spark.read.parquet(f"{tmp_out}/s")
    assert rows == {"x": (7, 3, scan.where("x IS NULL").count()), "y": (7, 3, 0), "z": (7, 3, None)}


def test_slices_targets_and_unknown_species(spark, tmp_out):
    rows = [(f"G{k}", "new species", "new species/a.parquet", k, [[f"p{k}"]], [["M"]]) for k in (0, 1, 2, 3, 3)]
    schema = ("genome_name string, species_dir string, file_path string, file_row int, protein_id array<array<string>>, "
              "protein_sequence array<array<string>>")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/assemblies.parquet")
    read_table(spark, data_dir("sf0.001"), "organisms").write.parquet(f"{tmp_out}/organisms.parquet")
    names = lambda df: sorted(r.genome_name for r in df.collect())
    assert names(row_slice(spark, tmp_out, 1, 3)) == ["G1", "G2"] and names(row_slice(spark, tmp_out, 2)) == ["G2", "G3"]
    assert names(target_genome_filter(spark, tmp_out, ["G3", "G0", "none"])) == ["G0", "G3", "G3"]
    assert names(target_genome_filter(spark, tmp_out, [])) == []
    with pytest.raises(Exception, match="new species"):
        species_translation(spark, tmp_out).collect()
