"""Annotation run jobs: gene-finder input, chunks, run log rollups, verdicts.

The gene finder itself is an external single-machine program and is not
part of this package; these jobs build its input (FASTA records of
first-seen proteins) and account for its output (run log and hit files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annospark.operators import dedup as D
from annospark.operators import runlog as R
from annospark.operators import sharing as S
from annospark.operators.lookup import sized_broadcast
from annospark.plans.sqlparts import ASSEMBLY_CTE, HITS_CTE, KEEP_CTE, PAIRS_CTE, RESULTS_CTE, with_ctes
from annospark.session import run_folder
from annospark.sinks.writers import write_files
from annospark.sources.tables import read_table


def _assemblies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "assemblies")


def annotate_fasta_genome_scope(spark: SparkSession, base: str) -> DataFrame:
    """FASTA records per genome: each protein id at its first position only."""
    return D.first_seen_genome_scope(_assemblies(spark, base))


def annotate_fasta_chunk_scope(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """FASTA records with proteins seen earlier in the same file chunk skipped."""
    return D.first_seen_chunk_scope(_assemblies(spark, base), k).drop("sequence")


def genomes_skipped_genome_scope(spark: SparkSession, base: str) -> DataFrame:
    """Genome units that submit no protein under per-genome dedupe."""
    a = _assemblies(spark, base)
    return D.skipped_units(a, D.units_with_pairs(a))


def genomes_skipped_chunk_scope(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Genome units that submit no protein under chunk-scope dedupe, with the reason."""
    a = _assemblies(spark, base)
    chunks = D.chunk_assignment(a, k)
    return D.skipped_units(a, D.chunk_scope_units(a, chunks), chunks)


def chunk_assignment(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Chunk of every genome row of a file, the last chunk taking the remainder."""
    return D.chunk_assignment(_assemblies(spark, base), k)


def species_translation(spark: SparkSession, base: str) -> DataFrame:
    """Organism name for every species folder of the genome files.

    A folder missing from the organism map fails the job with a message that
    names it and lists the valid folders.
    """
    a = _assemblies(spark, base)
    orgs = read_table(spark, base, "organisms")
    valid = orgs.agg(F.array_join(F.array_sort(F.collect_list("species_dir")), ", ")).scalar()
    per = (a.groupBy("species_dir").agg(F.count_distinct("genome_name").alias("genomes"))
           .join(sized_broadcast(orgs.select("species_dir", "tool_organism")), "species_dir", "left"))
    checked = F.when(F.col("tool_organism").isNull(), F.raise_error(F.concat(
        F.lit("unknown species folder '"), F.col("species_dir"), F.lit("'; valid folders: "), valid)))
    return per.select("species_dir", F.coalesce("tool_organism", checked.cast("string")).alias("tool_organism"),
                      "genomes")


def shared_hits_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Hits that a chunked run leaves out for later genomes of a chunk, taken from the first genome with the protein."""
    return S.shared_hits(_assemblies(spark, base), read_table(spark, base, "hit_lines"))


def unseen_proteins_input(spark: SparkSession, base: str) -> DataFrame:
    """Protein sequences of new genomes that no annotated genome of the species holds."""
    return S.unseen_proteins(_assemblies(spark, base), read_table(spark, base, "run_log"))


def write_unseen_proteins(spark: SparkSession, base: str, out: str) -> None:
    """Write those sequences as gene-finder input, one folder of FASTA text per species."""
    record = F.concat(F.lit(">"), S.record_name("sequence"), F.lit("\n"), F.col("sequence"))
    unseen_proteins_input(spark, base).select("species_dir", record.alias("value")).write.partitionBy("species_dir").text(out)


def gene_finder_batches(spark: SparkSession, base: str, batches: int = 76) -> DataFrame:
    """Every work unit of a gene-finder run with its files, organism and batch."""
    return S.finder_batches(_assemblies(spark, base), read_table(spark, base, "organisms"), batches)


def write_finder_run(spark: SparkSession, base: str, out: str, batches: int = 76) -> DataFrame:
    """Write the input of a gene-finder run, a folder ``batch_<number>`` of FASTA files per batch; returns its units."""
    path = f"{run_folder(spark, 'finder-run')}/units"
    gene_finder_batches(spark, base, batches).write.parquet(path)
    units = spark.read.parquet(path)
    records = D.first_seen_chunk_scope(_assemblies(spark, base)).join(units, ["genome_name", "file_path"])
    name = F.concat(F.lit("batch_"), F.col("batch"), F.lit("/"), F.col("fasta_file"))
    text = F.expr("left(record, length(record) - 1)")  # the writer ends each row with a line break itself
    write_files(records.where("record IS NOT NULL").select(name.alias("file_path"), "ord", text.alias("value")), out, order=("ord",), form="text")
    return units


def annotate_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Run rollup per file chunk and for the whole run."""
    return R.annotate_run_summary(read_table(spark, base, "run_log"), read_table(spark, base, "hit_lines"))


def unit_success_counts(spark: SparkSession, base: str) -> DataFrame:
    """Succeeded and failed work units (file chunks)."""
    return R.unit_success_counts(read_table(spark, base, "run_log"))


def run_verdict_code(spark: SparkSession, base: str) -> DataFrame:
    """Exit code of the annotation run: 1 failed units, 2 incomplete, 0 done."""
    return R.run_verdict_code(_assemblies(spark, base), read_table(spark, base, "result_files"),
                              read_table(spark, base, "run_log"))


def processed_log_states(spark: SparkSession, base: str) -> DataFrame:
    """State of every expected genome: hits, no_hits, failed or not_run."""
    return R.processed_log_states(_assemblies(spark, base), read_table(spark, base, "run_log"))


def resume_pending_files(spark: SparkSession, base: str) -> DataFrame:
    """Genome files that still hold genomes not done, for a restart."""
    return R.resume_pending_files(_assemblies(spark, base), read_table(spark, base, "run_log"))


# Reference SQL (DuckDB) stating what the reports above return.

_RECORD = "'>' || protein_id || chr(10) || sequence || chr(10)"

ANNOTATE_FASTA_GENOME_SCOPE_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE) + """,
k AS (SELECT *, row_number() OVER (PARTITION BY genome_name, file_path, protein_id ORDER BY contig, idx) AS rn
      FROM pairs WHERE protein_id IS NOT NULL),
kk AS (SELECT * FROM k WHERE rn = 1)
SELECT genome_name, file_path,
       CAST(row_number() OVER (PARTITION BY genome_name, file_path ORDER BY contig, idx) - 1 AS INTEGER) AS ord,
       protein_id, sequence, """ + _RECORD + """ AS record
FROM kk"""

_CHUNKS = """
rws AS (SELECT DISTINCT file_path, file_row, genome_name FROM assemblies),
rk AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_row, genome_name) - 1 AS r,
              count(*) OVER (PARTITION BY file_path) AS n FROM rws),
ch AS (SELECT file_path, file_row, genome_name,
              CASE WHEN n <= 5 THEN NULL ELSE least(r // (n // 5), 4) + 1 END AS chunk FROM rk),
pp AS (SELECT p.*, ch.chunk FROM pairs p JOIN ch USING (file_path, file_row, genome_name)
       WHERE p.protein_id IS NOT NULL),
ck AS (SELECT *, row_number() OVER (PARTITION BY file_path, chunk, protein_id
                                    ORDER BY file_row, contig, idx, genome_name) AS rn FROM pp),
kk AS (SELECT * FROM ck WHERE rn = 1)"""

ANNOTATE_FASTA_CHUNK_SCOPE_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE, _CHUNKS) + """
SELECT genome_name, file_path, CAST(chunk AS INTEGER) AS chunk,
       CAST(row_number() OVER (PARTITION BY genome_name, file_path ORDER BY contig, idx) - 1 AS INTEGER) AS ord,
       protein_id, """ + _RECORD + """ AS record
FROM kk"""

CHUNK_ASSIGNMENT_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE, _CHUNKS) + """
SELECT file_path, CAST(file_row AS INTEGER) AS file_row, genome_name, CAST(chunk AS INTEGER) AS chunk FROM ch"""

GENOMES_SKIPPED_CHUNK_SCOPE_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE, _CHUNKS) + """,
units AS (SELECT DISTINCT genome_name, file_path FROM assemblies),
uc AS (SELECT DISTINCT genome_name, file_path, chunk FROM ch),
paired AS (SELECT DISTINCT genome_name, file_path FROM pairs WHERE protein_id IS NOT NULL)
SELECT u.genome_name, u.file_path, CAST(uc.chunk AS INTEGER) AS chunk,
       CASE WHEN p.genome_name IS NULL THEN 'no_proteins' ELSE 'all_seen_before' END AS reason
FROM units u
LEFT JOIN uc ON uc.genome_name = u.genome_name AND uc.file_path = u.file_path
LEFT JOIN paired p ON p.genome_name = u.genome_name AND p.file_path = u.file_path
WHERE NOT EXISTS (SELECT 1 FROM kk WHERE kk.genome_name = u.genome_name AND kk.file_path = u.file_path)"""

_UNITS = """,
u AS (SELECT genome_name, file_path, any_value(species_dir) AS species_dir, min(chunk) AS chunk,
             CAST(coalesce(sum(length(sequence)), 0) AS BIGINT) AS residues
      FROM kk JOIN (SELECT DISTINCT file_path, species_dir FROM assemblies) USING (file_path) GROUP BY 1, 2)
SELECT u.genome_name, u.file_path,
       regexp_replace(regexp_extract(u.file_path, '[^/]*$'), '[.][^.]*$', '') || coalesce('_chunk' || chunk, '') || '_' || u.genome_name
         || '_proteins.fasta' AS fasta_file, tool_organism, u.genome_name || '_amr_results.tsv' AS result_file, residues
FROM u JOIN organisms USING (species_dir)"""

# All columns but the batch, which is open within bounds.
FINDER_UNITS = with_ctes(ASSEMBLY_CTE, PAIRS_CTE, _CHUNKS) + _UNITS

SHARED_HITS_RECOVERY_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE, _CHUNKS, HITS_CTE, KEEP_CTE) + """,
d AS (SELECT kk.file_path, kk.chunk, kk.protein_id, kk.genome_name AS donor, l.* EXCLUDE (genome_name, protein_id)
      FROM kk JOIN last_hit l ON l.genome_name = kk.genome_name AND l.protein_id = kk.protein_id)
SELECT DISTINCT pp.genome_name, pp.file_path, pp.protein_id, d.donor, d.element_symbol, d.element_name, d.amr_type, d.amr_subtype,
       d.amr_class, d.amr_subclass, d.pct_identity_to_reference
FROM pp JOIN d ON d.file_path = pp.file_path AND d.chunk IS NOT DISTINCT FROM pp.chunk AND d.protein_id = pp.protein_id
WHERE NOT EXISTS (SELECT 1 FROM d o WHERE o.donor = pp.genome_name AND o.protein_id = pp.protein_id)"""

UNSEEN_PROTEINS_INPUT_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE) + """,
s AS (SELECT species_dir, p.genome_name, protein_id, sequence,
             p.genome_name IN (SELECT genome_name FROM run_log WHERE status IN ('hits', 'no_hits')) AS known
      FROM pairs p JOIN (SELECT DISTINCT file_path, species_dir FROM assemblies) USING (file_path)
      WHERE protein_id IS NOT NULL AND sequence IS NOT NULL)
SELECT species_dir, sequence, list_sort(list(DISTINCT protein_id)) AS protein_ids, count(DISTINCT genome_name) AS genomes
FROM s GROUP BY species_dir, sequence HAVING NOT bool_or(known)"""

SPECIES_TRANSLATION_SQL = """
SELECT a.species_dir, o.tool_organism, CAST(count(DISTINCT a.genome_name) AS BIGINT) AS genomes
FROM assemblies a LEFT JOIN organisms o USING (species_dir) GROUP BY ALL"""

_FINAL = "arg_max(status, {'a': attempt, 'r': run_id})"

UNIT_SUCCESS_COUNTS_SQL = """
WITH fs AS (SELECT file_path, chunk_id, genome_name, """ + _FINAL + """ AS state FROM run_log GROUP BY ALL),
u AS (SELECT file_path, chunk_id, count(*) FILTER (WHERE state = 'failed') AS f FROM fs GROUP BY ALL)
SELECT CAST(count(*) AS BIGINT) AS units, CAST(count(*) FILTER (WHERE f = 0) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE f > 0) AS BIGINT) AS failed
FROM u"""

RUN_VERDICT_CODE_SQL = with_ctes(RESULTS_CTE) + """,
fs AS (SELECT file_path, chunk_id, genome_name, """ + _FINAL + """ AS state FROM run_log GROUP BY ALL),
u AS (SELECT file_path, chunk_id FROM fs GROUP BY ALL HAVING count(*) FILTER (WHERE state = 'failed') > 0),
v AS (SELECT (SELECT count(*) FROM u) AS fu,
             (SELECT count(*) FROM expected WHERE genome_name NOT IN (SELECT genome_name FROM rm)) AS m,
             (SELECT count(DISTINCT genome_name) FROM run_log WHERE status IN ('hits', 'no_hits')
                AND genome_name NOT IN (SELECT genome_name FROM rm)) AS pu)
SELECT CAST(fu AS BIGINT) AS failed_units, (m > 0 OR pu > 0) AS incomplete,
       CAST(CASE WHEN fu > 0 THEN 1 WHEN m > 0 OR pu > 0 THEN 2 ELSE 0 END AS INTEGER) AS code
FROM v"""

PROCESSED_LOG_STATES_SQL = """
WITH l AS (SELECT genome_name,
                  arg_max({'s': status, 'f': finished_at}, {'f': finished_at, 'a': attempt, 'r': run_id}) AS w,
                  count(DISTINCT run_id) AS attempts
           FROM run_log GROUP BY genome_name)
SELECT e.genome_name, coalesce(struct_extract(l.w, 's'), 'not_run') AS state,
       CAST(coalesce(l.attempts, 0) AS BIGINT) AS attempts, struct_extract(l.w, 'f') AS last_finished_at
FROM (SELECT DISTINCT genome_name FROM assemblies) e LEFT JOIN l USING (genome_name)"""

RESUME_PENDING_FILES_SQL = """
WITH done AS (SELECT DISTINCT genome_name, file_path FROM run_log WHERE status IN ('hits', 'no_hits')),
p AS (SELECT DISTINCT file_path, genome_name FROM assemblies),
j AS (SELECT p.file_path, p.genome_name, d.genome_name IS NULL AS pend
      FROM p LEFT JOIN done d ON d.genome_name = p.genome_name AND d.file_path = p.file_path)
SELECT file_path, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE pend) AS BIGINT) AS pending,
       list_sort(list(genome_name) FILTER (WHERE pend)) AS pending_genomes
FROM j GROUP BY file_path HAVING count(*) FILTER (WHERE pend) > 0"""

ANNOTATE_RUN_SUMMARY_SQL = """
WITH cnt AS (SELECT file_path AS result_file, count(*) AS lines FROM hit_lines WHERE line_no > 1 GROUP BY 1),
gs AS (SELECT file_path, chunk_id, genome_name, """ + _FINAL + """ AS state FROM run_log GROUP BY ALL),
gsl AS (SELECT gs.*, c.lines FROM gs LEFT JOIN cnt c
        ON c.result_file = split_part(gs.file_path, '/', 1) || '/amr_results/' || gs.genome_name || '_amr_results.tsv'),
ps AS (SELECT file_path, genome_name, """ + _FINAL + """ AS state FROM run_log GROUP BY ALL),
psl AS (SELECT ps.*, c.result_file, c.lines FROM ps LEFT JOIN cnt c
        ON c.result_file = split_part(ps.file_path, '/', 1) || '/amr_results/' || ps.genome_name || '_amr_results.tsv'),
per AS (SELECT file_path, chunk_id, count(*) AS genomes_in_scope,
               count(*) FILTER (WHERE state IN ('hits', 'no_hits')) AS genomes_ok,
               count(*) FILTER (WHERE state = 'failed') AS genomes_failed,
               count(*) FILTER (WHERE state = 'hits') AS genomes_with_hits,
               coalesce(sum(lines) FILTER (WHERE state = 'hits'), 0) AS hit_lines
        FROM gsl GROUP BY ALL),
whole AS (SELECT CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS INTEGER) AS chunk_id, count(*) AS genomes_in_scope,
                 count(*) FILTER (WHERE state IN ('hits', 'no_hits')) AS genomes_ok,
                 count(*) FILTER (WHERE state = 'failed') AS genomes_failed,
                 count(*) FILTER (WHERE state = 'hits') AS genomes_with_hits,
                 (SELECT coalesce(sum(lines), 0) FROM (SELECT DISTINCT result_file, lines FROM psl WHERE state = 'hits'))
                   AS hit_lines
          FROM psl),
u AS (SELECT * FROM per UNION ALL SELECT * FROM whole)
SELECT file_path, CAST(chunk_id AS INTEGER) AS chunk_id, CAST(genomes_in_scope AS BIGINT) AS genomes_in_scope,
       CAST(genomes_ok AS BIGINT) AS genomes_ok, CAST(genomes_failed AS BIGINT) AS genomes_failed,
       CAST(genomes_with_hits AS BIGINT) AS genomes_with_hits, CAST(hit_lines AS BIGINT) AS hit_lines,
       CAST(hit_lines AS DOUBLE) / nullif(genomes_with_hits, 0) AS hits_per_genome
FROM u"""

GENOMES_SKIPPED_GENOME_SCOPE_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE) + """,
units AS (SELECT DISTINCT genome_name, file_path FROM assemblies),
paired AS (SELECT DISTINCT genome_name, file_path FROM pairs WHERE protein_id IS NOT NULL)
SELECT u.genome_name, u.file_path, 'no_proteins' AS reason
FROM units u
WHERE NOT EXISTS (SELECT 1 FROM paired p WHERE p.genome_name = u.genome_name AND p.file_path = u.file_path)"""
