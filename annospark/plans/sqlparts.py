"""Shared pieces of the reference SQL (DuckDB dialect) that state job results.

The reference SQL runs over the plain tables registered as views under their
names.  Each job module keeps the full statement of a report as a constant
named ``<REPORT>_SQL``; this module holds the common table expressions those
statements share, so each statement is self-contained once assembled.
"""

from __future__ import annotations

from annospark.schemas import HIT_FIELDS

_pos = ",\n    ".join(
    f"coalesce(nullif(list_position(h, '{raw}'), 0), nullif(list_position(h, '{ren}'), 0)) AS i_{name}"
    for name, raw, ren, _ in HIT_FIELDS)
_val = ",\n    ".join(
    (f"TRY_CAST(CASE WHEN f[i_{name}] IN ('NA', '') THEN NULL ELSE f[i_{name}] END AS DOUBLE) AS {name}"
     if dtype.typeName() == "double" else
     f"CASE WHEN f[i_{name}] IN ('NA', '') THEN NULL ELSE f[i_{name}] END AS {name}")
    for name, _, _, dtype in HIT_FIELDS)
_ix = ", ".join(f"x.i_{name}" for name, _, _, _ in HIT_FIELDS)

# Hit files and parsed hits: relations hl (clean lines), hix (header
# positions per file), hit_files (accepted files) and hits (typed hit rows).
HITS_CTE = rf"""
hl AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line,
         replace(regexp_extract(file_path, '[^/]*$'), '_amr_results.tsv', '') AS genome_name
  FROM hit_lines
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '_amr_results.tsv')
    AND regexp_matches(file_path, '(^|/)amr_results/[^/]*$')
),
hix AS (
  SELECT file_path AS source_path, genome_name, {_pos}
  FROM (SELECT file_path, genome_name, string_split(line, chr(9)) AS h FROM hl WHERE line_no = 1)
),
hit_files AS (SELECT source_path, genome_name FROM hix WHERE i_protein_id IS NOT NULL),
hraw AS (
  SELECT x.genome_name, x.source_path, CAST(l.line_no AS INTEGER) AS hit_ord,
         string_split(l.line, chr(9)) AS f, {_ix}
  FROM hl l JOIN hix x ON l.file_path = x.source_path
  WHERE l.line_no > 1 AND x.i_protein_id IS NOT NULL
),
hits AS (
  SELECT genome_name, source_path, hit_ord,
    {_val}
  FROM hraw
)"""

# Last and first winning hit per (genome, protein): relations last_hit, first_hit.
KEEP_CTE = """
last_hit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genome_name, protein_id
                                             ORDER BY hit_ord DESC, source_path DESC) AS rn
                 FROM hits WHERE protein_id IS NOT NULL) WHERE rn = 1
),
first_hit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genome_name, protein_id
                                             ORDER BY hit_ord, source_path) AS rn
                 FROM hits WHERE protein_id IS NOT NULL) WHERE rn = 1
)"""

# Flat list of every downstream genome row, one row per position:
# relations ag_flat (genome_name, file_path, flat) and ag_pos (genome_name, pos, protein_id).
DOWNSTREAM_FLAT_CTE = """
ag_flat AS (
  SELECT genome_name, file_path,
         coalesce(protein_id_flattened,
                  flatten(list_filter(coalesce(protein_id, []), lambda c: c IS NOT NULL))) AS flat
  FROM annotated_genomes
),
ag_pos AS (
  SELECT genome_name, CAST(generate_subscripts(flat, 1) - 1 AS INTEGER) AS pos, unnest(flat) AS protein_id
  FROM ag_flat
)"""

# Distinct genome rows and their protein positions: relations a (distinct
# rows), a_contig (genome row x contig) and a_pos (flat positions).
ASSEMBLY_CTE = """
a AS (SELECT DISTINCT ON (file_path, file_row) * FROM assemblies),
a_contig AS (
  SELECT genome_name, file_path, file_row, species_dir,
         generate_subscripts(protein_id, 1) - 1 AS contig, unnest(protein_id) AS ids
  FROM a
),
a_idx AS (
  SELECT genome_name, file_path, file_row, species_dir, contig,
         generate_subscripts(ids, 1) - 1 AS idx, unnest(ids) AS protein_id
  FROM a_contig WHERE ids IS NOT NULL
),
a_pos AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, file_row ORDER BY contig, idx) - 1 AS pos FROM a_idx
)"""

# Ids paired with sequences contig by contig, cut to the shorter list: relation pairs.
PAIRS_CTE = """
pc AS (
  SELECT genome_name, file_path, file_row, generate_subscripts(protein_id, 1) - 1 AS contig,
         unnest(protein_id) AS ids, protein_sequence
  FROM a
),
pc2 AS (SELECT *, protein_sequence[contig + 1] AS seqs FROM pc WHERE ids IS NOT NULL),
pairs AS (
  SELECT genome_name, file_path, file_row, contig, idx, ids[idx + 1] AS protein_id, seqs[idx + 1] AS sequence
  FROM (SELECT *, unnest(range(least(len(ids), len(seqs)))) AS idx FROM pc2 WHERE seqs IS NOT NULL)
)"""

# Result genomes from the listing: relation rm (file_path, genome_name, size_bytes).
RESULTS_CTE = """
rm AS (
  SELECT file_path, replace(regexp_extract(file_path, '[^/]*$'), '_amr_results.tsv', '') AS genome_name, size_bytes
  FROM result_files WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '_amr_results.tsv')
),
expected AS (SELECT DISTINCT genome_name FROM assemblies)"""


def with_ctes(*parts: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",".join(parts)
