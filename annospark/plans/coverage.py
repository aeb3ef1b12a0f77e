"""Coverage, location and label jobs over genomes, result listings and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annospark.functions.nested import paired_proteins
from annospark.operators import coverage as C
from annospark.operators import labels as L
from annospark.operators.dedup import first_seen_genome_scope
from annospark.plans.sqlparts import ASSEMBLY_CTE, PAIRS_CTE, RESULTS_CTE, with_ctes
from annospark.sinks.writers import write_fasta
from annospark.sources.tables import read_table


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """One-row coverage summary of expected genomes against result files."""
    return C.coverage_report(*_t(spark, base, "assemblies", "result_files"))


def validation_run(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, int]:
    """The whole validation run: summary, name listing and exit code (0 or 2)."""
    genomes, listing = _t(spark, base, "assemblies", "result_files")
    report = C.coverage_report(genomes, listing)
    return report, C.missing_listing_top(genomes, listing), C.coverage_exit_code(report)


def missing_genomes(spark: SparkSession, base: str) -> DataFrame:
    """Expected genomes that have no result file."""
    return C.missing_genomes(*_t(spark, base, "assemblies", "result_files"))


def unexpected_results(spark: SparkSession, base: str) -> DataFrame:
    """Result files of genomes that are not expected."""
    return C.unexpected_results(*_t(spark, base, "assemblies", "result_files"))


def processed_with_without_result(spark: SparkSession, base: str) -> DataFrame:
    """Processed genomes with and without a result file."""
    return C.processed_with_without_result(*_t(spark, base, "run_log", "result_files"))


def completeness_verdict(spark: SparkSession, base: str) -> DataFrame:
    """One-row verdict: none missing and none processed without a result file."""
    return C.completeness_verdict(*_t(spark, base, "assemblies", "result_files", "run_log"))


def coverage_by_species(spark: SparkSession, base: str) -> DataFrame:
    """Coverage per species folder."""
    return C.coverage_by_species(*_t(spark, base, "assemblies", "result_files"))


def result_size_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of empty and non-empty result files."""
    return C.result_size_counts(*_t(spark, base, "result_files"))


def sample_result_files(spark: SparkSession, base: str) -> DataFrame:
    """First ten non-empty result files by name, with size in KB."""
    return C.sample_result_files(*_t(spark, base, "result_files"))


def missing_listing_top(spark: SparkSession, base: str) -> DataFrame:
    """First missing, unexpected and empty names, with how many more."""
    return C.missing_listing_top(*_t(spark, base, "assemblies", "result_files"))


def result_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of hit result files from the folder listing."""
    return C.result_manifest(*_t(spark, base, "result_files"))


def repair_targets(spark: SparkSession, base: str) -> DataFrame:
    """Per genome file, the genomes still lacking results and the folder's organism."""
    return C.repair_targets(*_t(spark, base, "assemblies", "result_files", "organisms"))


def repair_missing_results(spark: SparkSession, base: str) -> DataFrame:
    """Genomes without results, checked by label, with the files holding them and their gene-finder input."""
    return C.repair_plan(*_t(spark, base, "assemblies", "result_files", "species_labels", "organisms"))


def write_repair_run(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the repair plan and, for its correctly labelled genomes, their FASTA input under ``out``.

    Returns the wrongly labelled genomes per species folder and label, all of
    them; they are left out and don't stop the run.
    """
    repair_missing_results(spark, base).write.mode("errorifexists").parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    correct = plan.where("verdict = 'correct'").select("genome_name", "file_path")
    genomes = read_table(spark, base, "assemblies").join(correct, ["genome_name", "file_path"], "left_semi")
    write_fasta(first_seen_genome_scope(genomes), f"{out}/fasta")
    return L.wrong_species_breakdown(plan.select("genome_name", "species_dir", "label", "verdict").distinct())


def write_annotation_run(spark: SparkSession, downstream: DataFrame, base: str, out: str) -> DataFrame:
    """Write what the files of ``downstream`` genomes lack, and the FASTA input of the genomes to annotate, under ``out``.

    Each genome is written once, however many files hold it: from its first
    row (by file and position) that has a protein with a sequence.  Returns
    the report of :func:`annospark.operators.coverage.annotation_gaps`.
    """
    genomes, listing = _t(spark, base, "assemblies", "result_files")
    C.annotation_gaps(downstream, genomes, listing).write.mode("errorifexists").parquet(f"{out}/gaps")
    gaps = spark.read.parquet(f"{out}/gaps")
    todo = gaps.select(F.explode("to_annotate").alias("genome_name")).distinct()
    usable = F.exists(paired_proteins("protein_id", "protein_sequence"),
                      lambda x: x["protein_id"].isNotNull() & x["sequence"].isNotNull())
    first = (genomes.where(usable).join(todo, "genome_name", "left_semi").groupBy("genome_name")
             .agg(F.min(F.struct("file_path", "file_row")).alias("row")).select("genome_name", "row.*"))
    rows = genomes.join(first, ["genome_name", "file_path", "file_row"], "left_semi")
    write_fasta(first_seen_genome_scope(rows).where("record is not null"), f"{out}/fasta")
    return gaps


def genome_locations(spark: SparkSession, base: str) -> DataFrame:
    """Per genome, the sorted genome files holding it."""
    return C.genome_locations(*_t(spark, base, "assemblies"))


def file_genome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct genomes per genome file, plus the whole-input row."""
    return C.file_genome_counts(*_t(spark, base, "assemblies"))


def file_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Downstream files against genome files sharing genomes."""
    return C.file_overlap(*_t(spark, base, "annotated_genomes", "assemblies"))


def genome_name_set(spark: SparkSession, base: str) -> DataFrame:
    """Genome names of the genome and downstream tables with membership flags."""
    return C.genome_name_set(*_t(spark, base, "assemblies", "annotated_genomes"))


def label_lookup(spark: SparkSession, base: str) -> DataFrame:
    """First species label of every expected genome, or NOT_FOUND."""
    return L.label_lookup(*_t(spark, base, "assemblies", "species_labels"))


def label_file_load(spark: SparkSession, base: str) -> DataFrame:
    """One label per genome from the label table, with row count and conflicts."""
    return L.first_labels(*_t(spark, base, "species_labels"))


def species_check_locate(spark: SparkSession, base: str) -> DataFrame:
    """Label against folder species for every genome, with the files holding it."""
    return L.species_check(*_t(spark, base, "assemblies", "species_labels", "organisms"))


def wrong_species_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Wrongly labelled genomes per (species folder, label)."""
    return L.wrong_species_breakdown(species_check_locate(spark, base))


class WrongSpecies(RuntimeError):
    """Raised when genomes carry a label of another species."""


def check_then_locate(spark: SparkSession, base: str) -> DataFrame:
    """Species gate: stop when wrong labels exist, else return the locations.

    Only the (bounded) per-label breakdown is brought to the driver to build
    the error message.
    """
    checked = species_check_locate(spark, base)
    breakdown = L.wrong_species_breakdown(checked)
    wrong = breakdown.orderBy(F.desc("genomes"), "species_dir", "label").limit(50).collect()
    if wrong:
        detail = ", ".join(f"{r['species_dir']}:{r['label']}={r['genomes']}" for r in wrong)
        if more := breakdown.count() - len(wrong):
            detail += f" and {more} more labels"
        raise WrongSpecies(f"genomes with a wrong species label: {detail}")
    return checked.select("genome_name", "species_dir", "files")


# Reference SQL (DuckDB) stating what the reports above return.

_R = with_ctes(RESULTS_CTE)

COVERAGE_REPORT_SQL = _R + """,
rg AS (SELECT genome_name, count(*) FILTER (WHERE size_bytes = 0) AS ef, count(*) FILTER (WHERE size_bytes > 0) AS nf
       FROM rm GROUP BY 1),
j AS (SELECT e.genome_name IS NOT NULL AS in_e, rg.genome_name IS NOT NULL AS in_r, ef, nf
      FROM expected e FULL OUTER JOIN rg ON e.genome_name = rg.genome_name)
SELECT CAST(count(*) FILTER (WHERE in_e) AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE in_r) AS BIGINT) AS with_results,
       CAST(count(*) FILTER (WHERE in_e AND NOT in_r) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE in_r AND NOT in_e) AS BIGINT) AS unexpected,
       CAST(coalesce(sum(ef), 0) AS BIGINT) AS empty_files,
       CAST(coalesce(sum(nf), 0) AS BIGINT) AS non_empty_files,
       100.0 * CAST(coalesce(sum(nf), 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE in_e), 0) AS raw_rate,
       100.0 * CAST(count(*) FILTER (WHERE in_e AND nf > 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE in_e), 0) AS rate,
       count(*) FILTER (WHERE in_e AND NOT in_r) = 0 AS complete
FROM j"""

MISSING_GENOMES_SQL = _R + """
SELECT genome_name, min(species_dir) AS species_dir FROM assemblies
WHERE genome_name NOT IN (SELECT genome_name FROM rm) GROUP BY genome_name"""

UNEXPECTED_RESULTS_SQL = _R + """
SELECT file_path, genome_name, size_bytes FROM rm WHERE genome_name NOT IN (SELECT genome_name FROM expected)"""

PROCESSED_WITH_WITHOUT_RESULT_SQL = _R + """
SELECT genome_name, genome_name IN (SELECT genome_name FROM rm) AS has_result,
       arg_max(status, {'a': attempt, 'r': run_id}) AS last_status
FROM run_log GROUP BY genome_name
HAVING count(*) FILTER (WHERE status IN ('hits', 'no_hits')) > 0"""

COMPLETENESS_VERDICT_SQL = _R + """
SELECT CAST(m AS BIGINT) AS missing, CAST(u AS BIGINT) AS processed_without_result, m = 0 AND u = 0 AS complete
FROM (SELECT (SELECT count(*) FROM expected WHERE genome_name NOT IN (SELECT genome_name FROM rm)) AS m,
             (SELECT count(DISTINCT genome_name) FROM run_log WHERE status IN ('hits', 'no_hits')
                AND genome_name NOT IN (SELECT genome_name FROM rm)) AS u)"""

COVERAGE_BY_SPECIES_SQL = _R + """,
rg AS (SELECT genome_name, count(*) AS files, count(*) FILTER (WHERE size_bytes > 0) AS nf FROM rm GROUP BY 1),
p AS (SELECT DISTINCT species_dir, genome_name FROM assemblies),
c AS (SELECT species_dir, count(*) AS total, count(*) FILTER (WHERE nf > 0) AS available,
             count(*) FILTER (WHERE files IS NULL) AS missing
      FROM p LEFT JOIN rg USING (genome_name) GROUP BY species_dir)
SELECT species_dir, CAST(total AS BIGINT) AS total, CAST(available AS BIGINT) AS available,
       CAST(missing AS BIGINT) AS missing, CAST(total - available - missing AS BIGINT) AS empty_only,
       100.0 * CAST(available AS DOUBLE) / total AS pct
FROM c"""

RESULT_SIZE_COUNTS_SQL = _R + """
SELECT CAST(count(*) AS BIGINT) AS files, CAST(count(*) FILTER (WHERE size_bytes = 0) AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE size_bytes > 0) AS BIGINT) AS non_empty,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM rm"""

SAMPLE_RESULT_FILES_SQL = _R + """
SELECT CAST(rk AS INTEGER) AS rank, file_path, name, size_bytes / 1024.0 AS size_kb
FROM (SELECT file_path, regexp_extract(file_path, '[^/]*$') AS name, size_bytes,
             row_number() OVER (ORDER BY regexp_extract(file_path, '[^/]*$'), file_path) AS rk
      FROM rm WHERE size_bytes > 0)
WHERE rk <= 10"""

MISSING_LISTING_TOP_SQL = _R + """,
sets AS (
  SELECT 'missing' AS list, genome_name FROM expected WHERE genome_name NOT IN (SELECT genome_name FROM rm)
  UNION ALL
  SELECT 'unexpected', genome_name FROM (SELECT DISTINCT genome_name FROM rm)
  WHERE genome_name NOT IN (SELECT genome_name FROM expected)
  UNION ALL
  SELECT 'empty', genome_name FROM (SELECT DISTINCT genome_name FROM rm WHERE size_bytes = 0)),
r AS (SELECT list, genome_name, row_number() OVER (PARTITION BY list ORDER BY genome_name) AS rk,
             count(*) OVER (PARTITION BY list) AS n,
             CASE list WHEN 'missing' THEN 20 ELSE 10 END AS lim
      FROM sets)
SELECT list, CAST(rk AS INTEGER) AS rank, genome_name, CAST(n - least(n, lim) AS BIGINT) AS more
FROM r WHERE rk <= lim"""

RESULT_MANIFEST_SQL = _R + """
SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, genome_name, size_bytes,
       size_bytes = 0 AS empty
FROM rm"""

REPAIR_TARGETS_SQL = _R + """,
m AS (SELECT DISTINCT file_path, species_dir, genome_name FROM assemblies
      WHERE genome_name NOT IN (SELECT genome_name FROM rm)),
pf AS (SELECT file_path, min(species_dir) AS species_dir, list_sort(list(DISTINCT genome_name)) AS genomes
       FROM m GROUP BY file_path)
SELECT pf.file_path, pf.species_dir, o.tool_organism, pf.genomes, CAST(len(pf.genomes) AS INTEGER) AS n
FROM pf LEFT JOIN organisms o USING (species_dir)"""

REPAIR_MISSING_RESULTS_SQL = with_ctes(ASSEMBLY_CTE, PAIRS_CTE) + """,
fl AS (SELECT genome_name, arg_min(species, line_no) AS found FROM species_labels GROUP BY 1),
n AS (SELECT genome_name, file_path, species_dir, count(DISTINCT protein_id) AS n
      FROM pairs JOIN (SELECT DISTINCT genome_name, file_path, file_row, species_dir FROM a)
                 USING (genome_name, file_path, file_row)
      WHERE sequence IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT genome_name, file_path, species_dir FROM assemblies
      WHERE genome_name || '_amr_results.tsv' NOT IN (SELECT regexp_extract(file_path, '[^/]*$') FROM result_files)),
v AS (SELECT m.*, found, tool_organism, coalesce(n, 0) AS n,
             CASE WHEN found IS NULL THEN 'not_found' WHEN found = coalesce(label_species, species_dir) THEN 'correct'
                  ELSE 'wrong' END AS verdict
      FROM m LEFT JOIN fl USING (genome_name) LEFT JOIN organisms USING (species_dir)
             LEFT JOIN n USING (genome_name, file_path, species_dir))
SELECT genome_name, file_path, species_dir, coalesce(found, 'NOT_FOUND') AS label, verdict,
       CASE WHEN verdict = 'correct' THEN tool_organism END AS tool_organism,
       CAST(CASE WHEN verdict = 'correct' THEN n ELSE 0 END AS BIGINT) AS proteins
FROM v"""

GENOME_LOCATIONS_SQL = """
SELECT genome_name, list_sort(list(DISTINCT file_path)) AS files, CAST(count(DISTINCT file_path) AS INTEGER) AS n_files
FROM assemblies GROUP BY genome_name"""

FILE_GENOME_COUNTS_SQL = """
SELECT file_path, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT genome_name) AS BIGINT) AS unique_genomes
FROM assemblies GROUP BY file_path
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), CAST(count(DISTINCT genome_name) AS BIGINT) FROM assemblies"""

FILE_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT file_path AS down_file, genome_name FROM annotated_genomes),
u AS (SELECT DISTINCT file_path AS up_file, genome_name FROM assemblies),
s AS (SELECT down_file, up_file, count(*) AS shared FROM d JOIN u USING (genome_name) GROUP BY ALL),
dg AS (SELECT down_file, count(*) AS down_genomes FROM d GROUP BY 1)
SELECT down_file, up_file, CAST(shared AS BIGINT) AS shared, CAST(down_genomes AS BIGINT) AS down_genomes,
       100.0 * CAST(shared AS DOUBLE) / down_genomes AS pct,
       up_file = min(up_file) OVER (PARTITION BY down_file) AS first_match
FROM s JOIN dg USING (down_file)"""

GENOME_NAME_SET_SQL = """
SELECT coalesce(a.genome_name, b.genome_name) AS genome_name, a.genome_name IS NOT NULL AS in_assemblies,
       b.genome_name IS NOT NULL AS in_annotated
FROM (SELECT DISTINCT genome_name FROM assemblies) a
FULL OUTER JOIN (SELECT DISTINCT genome_name FROM annotated_genomes) b ON a.genome_name = b.genome_name"""

_FIRST_LABEL = """
fl AS (SELECT genome_name, arg_min(species, line_no) AS species, count(*) AS n,
              count(DISTINCT species) > 1 AS conflicting
       FROM species_labels GROUP BY genome_name)"""

LABEL_LOOKUP_SQL = with_ctes(_FIRST_LABEL) + """
SELECT e.genome_name, coalesce(fl.species, 'NOT_FOUND') AS species, CAST(coalesce(fl.n, 0) AS BIGINT) AS label_rows
FROM (SELECT DISTINCT genome_name FROM assemblies) e LEFT JOIN fl USING (genome_name)"""

LABEL_FILE_LOAD_SQL = with_ctes(_FIRST_LABEL) + """
SELECT genome_name, species, CAST(n AS BIGINT) AS rows, conflicting FROM fl"""

_CHECK = with_ctes(_FIRST_LABEL, """
p AS (SELECT genome_name, species_dir, list_sort(list(DISTINCT file_path)) AS files FROM assemblies GROUP BY ALL),
j AS (SELECT p.genome_name, p.species_dir, coalesce(fl.species, 'NOT_FOUND') AS label,
             coalesce(o.label_species, p.species_dir) AS expected_label, files
      FROM p LEFT JOIN fl USING (genome_name) LEFT JOIN organisms o USING (species_dir))""")

SPECIES_CHECK_LOCATE_SQL = _CHECK + """
SELECT genome_name, species_dir, label, expected_label,
       CASE WHEN label = expected_label THEN 'correct' WHEN label = 'NOT_FOUND' THEN 'not_found' ELSE 'wrong' END AS verdict,
       files
FROM j"""

WRONG_SPECIES_BREAKDOWN_SQL = _CHECK + """
SELECT species_dir, label, CAST(count(*) AS BIGINT) AS genomes FROM j
WHERE label <> expected_label AND label <> 'NOT_FOUND' GROUP BY ALL"""
