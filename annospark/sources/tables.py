"""Named tables stored as ``<folder>/<name>.parquet``.

The tables of an annotation workspace have fixed layouts, declared below in
Spark DDL.  A table keeps whatever further columns its files have.  Columns
that only some files carry are optional and null where absent; any other
absent column stays absent, so that a job that needs it says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column layout of every workspace table.
TABLE_SCHEMAS = {
    "assemblies": "genome_name string, species_dir string, file_path string, file_row int, "
                  "protein_id array<array<string>>, protein_sequence array<array<string>>",
    "annotated_genomes": "genome_name string, file_path string, split string, protein_id array<array<string>>, "
                         "protein_id_flattened array<string>, gene_names array<string>, "
                         "gene_products array<string>, genome_embedding array<float>, written_at timestamp_ntz",
    "protein_embeddings": "genome_name string, protein_id string, contig_index int, protein_index int, "
                          "embedding array<float>",
    "hit_lines": "file_path string, line_no int, line string",
    "result_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "run_log": "run_id bigint, genome_name string, file_path string, chunk_id int, attempt int, status string, "
               "tool_version string, started_at timestamp_ntz, finished_at timestamp_ntz, logged_at timestamp_ntz",
    "species_labels": "genome_name string, species string, line_no bigint",
    "organisms": "species_dir string, tool_organism string, label_species string",
    "hit_upserts": "source_path string, hit_ord int, commit_id bigint, genome_name string, protein_id string, "
                   "element_symbol string, amr_class string, pct_identity_to_reference double",
}

TABLES = tuple(TABLE_SCHEMAS)

OPTIONAL_COLUMNS = {"annotated_genomes": ("protein_id_flattened", "gene_names", "gene_products", "genome_embedding")}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named table: all columns of its files, declared ones in their declared types."""
    path = table_path(base, name)
    found = spark.read.parquet(path).schema
    if name not in TABLE_SCHEMAS:
        return spark.read.schema(found).parquet(path)
    declared = {f.name: f for f in T.StructType.fromDDL(TABLE_SCHEMAS[name])}
    there = {f.name for f in found}
    fields = [f for f in declared.values() if f.name in there or f.name in OPTIONAL_COLUMNS.get(name, ())]
    return spark.read.schema(T.StructType(fields + [f for f in found if f.name not in declared])).parquet(path)
