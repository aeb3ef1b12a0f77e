"""Schemas, column names and fixed lookup values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Suffix of a per-genome hit result file; the genome name is the rest.
RESULT_SUFFIX = "_amr_results.tsv"
# Folder holding the hit result files of a species.
RESULT_FOLDER = "amr_results"
# Folder holding the hit files of genomes annotated a second time.
RERUN_FOLDER = "amr_results_rerun"

# Canonical hit attributes: (canonical name, raw header name, renamed header
# name, type).  The hit tool writes the raw names; a renaming step writes the
# second spelling for five of them.  Both mean the same column.
HIT_FIELDS: list[tuple[str, str, str, T.DataType]] = [
    ("protein_id", "Protein id", "protein_id", T.StringType()),
    ("element_symbol", "Element symbol", "element_symbol", T.StringType()),
    ("element_name", "Element name", "element_name", T.StringType()),
    ("amr_type", "Type", "Type", T.StringType()),
    ("amr_subtype", "Subtype", "Subtype", T.StringType()),
    ("amr_class", "Class", "Class", T.StringType()),
    ("amr_subclass", "Subclass", "Subclass", T.StringType()),
    ("pct_identity_to_reference", "% Identity to reference", "% Identity to reference", T.DoubleType()),
    ("closest_reference_name", "Closest reference name", "closest_reference_name", T.StringType()),
    ("hmm_description", "HMM description", "HMM_description", T.StringType()),
]

# The 22 columns of a raw hit file, in file order.
RAW_HIT_HEADER = [
    "Protein id", "Contig id", "Start", "Stop", "Strand", "Element symbol", "Element name",
    "Scope", "Type", "Subtype", "Class", "Subclass", "Method", "Target length",
    "Reference sequence length", "% Coverage of reference", "% Identity to reference",
    "Alignment length", "Closest reference accession", "Closest reference name",
    "HMM accession", "HMM description",
]
# Renamed spellings of five raw header names.
HEADER_RENAMES = {
    "Protein id": "protein_id",
    "Element symbol": "element_symbol",
    "Element name": "element_name",
    "Closest reference name": "closest_reference_name",
    "HMM description": "HMM_description",
}

# Missing value marker in hit files (an empty field is missing too).
NA = "NA"

# The seven attributes added to genome rows, in output order.
ENRICH_FIELDS = [
    "element_symbol", "element_name", "amr_type", "amr_subtype",
    "amr_class", "amr_subclass", "pct_identity_to_reference",
]
# Output names of the row-level enrichment (lower-case second naming).
ROWWISE_NAMES = {
    "element_symbol": "element_symbol",
    "element_name": "element_name",
    "amr_type": "type",
    "amr_subtype": "subtype",
    "amr_class": "class",
    "amr_subclass": "subclass",
}
# Names the positional enrichment columns had in files written before;
# dropped before new ones are added.
EARLIER_ENRICH_COLUMNS = ENRICH_FIELDS + [
    "amrf_type", "amrf_subtype", "amrf_class", "amrf_subclass",
    "type", "subtype", "class", "subclass",
]

# Run-log statuses.
STATUS_HITS, STATUS_NO_HITS, STATUS_FAILED = "hits", "no_hits", "failed"
DONE_STATUSES = (STATUS_HITS, STATUS_NO_HITS)

# Species label given to genomes without a label row.
NOT_FOUND = "NOT_FOUND"

# The 20 standard amino-acid letters.
AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"

LABEL_SCHEMA = T.StructType([
    T.StructField("genome_name", T.StringType()),
    T.StructField("species", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
])
