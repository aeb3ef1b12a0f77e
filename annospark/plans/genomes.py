"""Jobs over the genome table: flattening, counts, pairs, checks, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annospark.operators import proteins as P
from annospark.operators import stats as S
from annospark.plans.sqlparts import ASSEMBLY_CTE, PAIRS_CTE, with_ctes
from annospark.sources.files import excluded_filter
from annospark.sources.tables import read_table


def _assemblies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "assemblies")


def flatten_proteins(spark: SparkSession, base: str) -> DataFrame:
    """One row per protein position of each genome row."""
    return P.flatten_proteins(_assemblies(spark, base))


def genome_protein_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per genome row: contigs, proteins, distinct ids, duplicates, null contigs."""
    return P.genome_protein_counts(_assemblies(spark, base))


def dataset_stats(spark: SparkSession, base: str) -> DataFrame:
    """Whole-input genome, contig and protein counts with averages."""
    return P.dataset_stats(_assemblies(spark, base))


def protein_sequence_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each protein id paired with its sequence, cut to the shorter list."""
    return P.protein_sequence_pairs(_assemblies(spark, base))


def unpaired_ids_report(spark: SparkSession, base: str) -> DataFrame:
    """Side report of ids that have no sequence to pair with."""
    return P.unpaired_counts(_assemblies(spark, base))


def protein_sequence_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Protein ids with more than one distinct sequence."""
    return P.protein_sequence_conflicts(_assemblies(spark, base))


def sequence_quality(spark: SparkSession, base: str) -> DataFrame:
    """Flagged protein sequences (lower case, stop mark, other letters, long)."""
    return P.sequence_quality(_assemblies(spark, base))


def genome_shape_check(spark: SparkSession, base: str) -> DataFrame:
    """Distinct genome rows whose id and sequence lists differ in shape."""
    checked = P.genome_shape_check(_assemblies(spark, base).select(
        "genome_name", "file_path", "file_row", "protein_id", "protein_sequence"))
    return (checked.where(F.col("reason").isNotNull())
            .select("genome_name", "file_path", "file_row", "reason")
            .distinct())


def split_by_shape(genomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reason) of a genome table."""
    checked = P.genome_shape_check(genomes)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return valid, bad


def write_shape_quarantine(genomes: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing rows to ``quarantine_path`` (parquet) and return valid rows."""
    valid, bad = split_by_shape(genomes)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return valid


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, null counts, inner elements and sequence characters of picked columns."""
    return P.table_profile(_assemblies(spark, base))


def genome_in_many_files(spark: SparkSession, base: str) -> DataFrame:
    """Genomes held by more than one genome file, and whether the copies agree."""
    return P.genome_in_many_files(_assemblies(spark, base))


def approx_distinct_proteins_per_species(spark: SparkSession, base: str) -> DataFrame:
    """Sketch estimate of distinct protein ids per species folder."""
    return S.approx_distinct_proteins_per_species(_assemblies(spark, base))


def approx_proteins_per_genome_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of proteins per genome."""
    return S.approx_proteins_per_genome_quantiles(_assemblies(spark, base))


def top_shared_proteins(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Per species folder, the ids found in the most genomes."""
    return S.top_shared_proteins(_assemblies(spark, base), k)


def pangenome_classes(spark: SparkSession, base: str) -> DataFrame:
    """Per species folder, each protein id as core, soft core, shell or cloud."""
    return S.pangenome_classes(_assemblies(spark, base))


def excluded_dirs_scan(spark: SparkSession, base: str, excluded: list[str] | None = None) -> DataFrame:
    """Rows and genomes per genome file, leaving out excluded folders."""
    excluded = ["ecoli"] if excluded is None else excluded
    a = _assemblies(spark, base).where(excluded_filter(F.col("file_path"), excluded))
    return (a.groupBy("file_path")
            .agg(F.count("*").alias("rows"), F.count_distinct("genome_name").alias("genomes"))
            .orderBy(F.col("file_path").cast("binary")))


def row_slice(spark: SparkSession, base: str, start: int = 0, end: int | None = None) -> DataFrame:
    """Distinct genome rows of each file whose position lies in ``[start, end)``."""
    a = _assemblies(spark, base).select("file_path", "file_row", "genome_name")
    cond = F.col("file_row") >= start
    if end is not None:
        cond = cond & (F.col("file_row") < end)
    return a.where(cond).distinct()


def target_genome_filter(spark: SparkSession, base: str, targets: list[str] | None = None) -> DataFrame:
    """Genome rows named in ``targets`` (all rows when none), copies kept.

    The target list is joined as a DataFrame (left semi join), so it may be
    as large as the genome table.
    """
    a = _assemblies(spark, base).select("genome_name", "file_path", "file_row")
    if targets is None:
        return a
    t = spark.createDataFrame([(x,) for x in targets], "genome_name string")
    return a.join(t, "genome_name", "left_semi")


def sample_genomes(spark: SparkSession, base: str) -> DataFrame:
    """First, middle and last genome of every downstream file."""
    return S.sample_genomes(read_table(spark, base, "annotated_genomes"))


def file_schema_probe(spark: SparkSession, base: str) -> DataFrame:
    """Which optional columns each downstream file carries."""
    return S.file_schema_probe(read_table(spark, base, "annotated_genomes"))


def file_schema_examples(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Example files with and without flattened lists."""
    return S.schema_examples(S.file_schema_probe(read_table(spark, base, "annotated_genomes")), k)


# Reference SQL (DuckDB) stating what the reports above return.

_FLAT = "flatten(list_filter(coalesce({c}, []::VARCHAR[][]), lambda x: x IS NOT NULL))"

FLATTEN_PROTEINS_SQL = with_ctes(ASSEMBLY_CTE) + """
SELECT genome_name, file_path, CAST(contig AS INTEGER) AS contig, CAST(pos AS INTEGER) AS pos, protein_id
FROM a_pos"""

GENOME_PROTEIN_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT ON (file_path, file_row) * FROM assemblies),
f AS (SELECT genome_name, file_path, protein_id, """ + _FLAT.format(c="protein_id") + """ AS flat FROM a)
SELECT genome_name, file_path,
       CAST(coalesce(len(protein_id), 0) AS INTEGER) AS contigs,
       CAST(len(flat) AS INTEGER) AS proteins,
       CAST(len(list_distinct(flat)) AS INTEGER) AS unique_proteins,
       CAST(len(flat) - len(list_distinct(flat)) AS INTEGER) AS duplicates,
       CAST(len(list_filter(coalesce(protein_id, []::VARCHAR[][]), lambda x: x IS NULL)) AS INTEGER) AS null_contigs
FROM f"""

DATASET_STATS_SQL = """
WITH a AS (SELECT DISTINCT ON (file_path, file_row) * FROM assemblies),
f AS (SELECT coalesce(len(protein_id), 0) AS c, len(""" + _FLAT.format(c="protein_id") + """) AS p FROM a)
SELECT CAST(count(*) AS BIGINT) AS genomes, CAST(coalesce(sum(c), 0) AS BIGINT) AS contigs,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS proteins,
       CAST(sum(c) AS DOUBLE) / nullif(count(*), 0) AS contigs_per_genome,
       CAST(sum(p) AS DOUBLE) / nullif(count(*), 0) AS proteins_per_genome,
       CAST(sum(p) AS DOUBLE) / nullif(sum(c), 0) AS proteins_per_contig
FROM f"""

PROTEIN_SEQUENCE_PAIRS_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE) + """
SELECT genome_name, file_path, CAST(contig AS INTEGER) AS contig, CAST(idx AS INTEGER) AS idx,
       protein_id, sequence, CAST(length(sequence) AS INTEGER) AS length
FROM pairs"""

PROTEIN_SEQUENCE_CONFLICTS_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE) + """
SELECT protein_id, CAST(count(DISTINCT sequence) AS BIGINT) AS sequences,
       CAST(count(DISTINCT genome_name) AS BIGINT) AS genomes
FROM pairs WHERE protein_id IS NOT NULL
GROUP BY protein_id HAVING count(DISTINCT sequence) > 1"""

SEQUENCE_QUALITY_SQL = r"""
WITH a AS (SELECT DISTINCT ON (file_path, file_row) * FROM assemblies),
sc AS (SELECT file_path, file_row, generate_subscripts(protein_sequence, 1) AS contig,
              unnest(protein_sequence) AS seqs FROM a),
s AS (SELECT file_path, file_row, contig, generate_subscripts(seqs, 1) AS idx, unnest(seqs) AS sequence
      FROM sc WHERE seqs IS NOT NULL),
f AS (SELECT sequence,
             regexp_matches(sequence, '[a-z]') AS "lower",
             ends_with(sequence, '*') AS "stop",
             regexp_matches(regexp_replace(upper(sequence), '\*$', ''), '[^ACDEFGHIKLMNPQRSTVWY]') AS "other",
             length(sequence) > 5000 AS "long"
      FROM s WHERE sequence IS NOT NULL)
SELECT sequence, "lower", "stop", "other", "long", CAST(count(*) AS BIGINT) AS occurrences
FROM f WHERE "lower" OR "stop" OR "other" OR "long"
GROUP BY ALL"""

GENOME_SHAPE_CHECK_SQL = """
WITH a AS (SELECT DISTINCT ON (file_path, file_row) * FROM assemblies),
r AS (
  SELECT genome_name, file_path, file_row,
    CASE WHEN protein_id IS NULL THEN 'null_ids'
         WHEN list_bool_or(list_transform(protein_id, lambda c: c IS NULL)) THEN 'null_contig'
         WHEN len(protein_id) <> coalesce(len(protein_sequence), 0) THEN 'contig_count'
         WHEN list_bool_or(list_transform(range(len(protein_id)), lambda i:
                protein_id[i + 1] IS NOT NULL AND protein_sequence[i + 1] IS NOT NULL
                AND len(protein_id[i + 1]) <> len(protein_sequence[i + 1]))) THEN 'length'
    END AS reason
  FROM a)
SELECT genome_name, file_path, CAST(file_row AS INTEGER) AS file_row, reason FROM r WHERE reason IS NOT NULL"""

TABLE_PROFILE_SQL = """
SELECT 'genome_name' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE genome_name IS NULL) AS BIGINT) AS nulls,
       CAST(NULL AS BIGINT) AS elements, CAST(NULL AS VARCHAR[]) AS chars
FROM assemblies
UNION ALL
SELECT 'protein_id', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE protein_id IS NULL) AS BIGINT),
       CAST(sum(len(""" + _FLAT.format(c="protein_id") + """)) AS BIGINT), CAST(NULL AS VARCHAR[])
FROM assemblies
UNION ALL
SELECT 'protein_sequence', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE protein_sequence IS NULL) AS BIGINT),
       CAST(sum(len(""" + _FLAT.format(c="protein_sequence") + """)) AS BIGINT),
       (SELECT list_sort(list(DISTINCT ch)) FROM (
          SELECT unnest(string_split(s, '')) AS ch FROM (
            SELECT unnest(""" + _FLAT.format(c="protein_sequence") + """) AS s FROM assemblies) WHERE s IS NOT NULL)
        WHERE ch <> '')
FROM assemblies"""

GENOME_IN_MANY_FILES_SQL = """
SELECT genome_name, list_sort(list(DISTINCT file_path)) AS files,
       count(DISTINCT {'i': protein_id, 's': protein_sequence}) = 1 AS same_content,
       min(file_path) AS first_file
FROM assemblies GROUP BY genome_name HAVING count(DISTINCT file_path) > 1"""

TOP_SHARED_PROTEINS_SQL = with_ctes(ASSEMBLY_CTE) + """,
per AS (SELECT species_dir, protein_id, count(DISTINCT genome_name) AS genomes, count(*) AS copies
        FROM a_pos WHERE protein_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY species_dir ORDER BY genomes DESC, copies DESC, protein_id) AS rn
      FROM per)
SELECT species_dir, CAST(rn AS INTEGER) AS rank, protein_id, CAST(genomes AS BIGINT) AS genomes,
       CAST(copies AS BIGINT) AS copies
FROM r WHERE rn <= 20"""

PANGENOME_CLASSES_SQL = with_ctes(ASSEMBLY_CTE) + """,
n AS (SELECT species_dir, count(DISTINCT genome_name) AS species_genomes FROM assemblies GROUP BY 1),
h AS (SELECT species_dir, protein_id, count(DISTINCT genome_name) AS genomes FROM a_pos
      WHERE protein_id IS NOT NULL GROUP BY ALL),
r AS (SELECT species_dir, protein_id, genomes, species_genomes, genomes / species_genomes AS share FROM h JOIN n USING (species_dir))
SELECT *, CASE WHEN share >= 0.99 THEN 'core' WHEN share >= 0.95 THEN 'soft_core' WHEN share >= 0.15 THEN 'shell'
               ELSE 'cloud' END AS "class"
FROM r"""

EXCLUDED_DIRS_SCAN_SQL = """
SELECT file_path, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT genome_name) AS BIGINT) AS genomes
FROM assemblies WHERE NOT list_contains(string_split(file_path, '/'), 'ecoli')
GROUP BY file_path ORDER BY file_path"""

ROW_SLICE_SQL = """
SELECT DISTINCT file_path, CAST(file_row AS INTEGER) AS file_row, genome_name FROM assemblies WHERE file_row >= 0"""

TARGET_GENOME_FILTER_SQL = """
SELECT genome_name, file_path, CAST(file_row AS INTEGER) AS file_row FROM assemblies"""

SAMPLE_GENOMES_SQL = """
SELECT file_path, genome_name, CAST(r AS INTEGER) AS r
FROM (SELECT file_path, genome_name,
             row_number() OVER (PARTITION BY file_path ORDER BY genome_name) - 1 AS r,
             count(*) OVER (PARTITION BY file_path) AS n
      FROM annotated_genomes)
WHERE n < 3 OR r = 0 OR r = n // 2 OR r = n - 1"""

FILE_SCHEMA_PROBE_SQL = """
SELECT file_path, CAST(count(*) AS BIGINT) AS rows,
       count(protein_id_flattened) > 0 AS has_flattened,
       count(gene_names) > 0 AS has_gene_names,
       count(gene_products) > 0 AS has_gene_products,
       count(protein_id_flattened) > 0 AND count(gene_names) > 0 AND count(gene_products) > 0 AS complete
FROM annotated_genomes GROUP BY file_path"""

UNPAIRED_IDS_REPORT_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE) + """,
ids AS (SELECT file_path, file_row, count(*) AS n FROM a_idx GROUP BY ALL),
paired AS (SELECT file_path, file_row, count(*) AS n FROM pairs GROUP BY ALL),
u AS (SELECT a.genome_name, a.file_path, CAST(coalesce(ids.n, 0) - coalesce(paired.n, 0) AS INTEGER) AS unpaired
      FROM a LEFT JOIN ids USING (file_path, file_row) LEFT JOIN paired USING (file_path, file_row))
SELECT * FROM u WHERE unpaired > 0"""

FILE_SCHEMA_EXAMPLES_SQL = """
WITH p AS (SELECT file_path, count(protein_id_flattened) > 0 AS has_flattened FROM annotated_genomes GROUP BY file_path)
SELECT file_path, has_flattened
FROM (SELECT *, row_number() OVER (PARTITION BY has_flattened ORDER BY file_path) AS rn FROM p)
WHERE rn <= 5"""
