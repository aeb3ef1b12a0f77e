"""Enrichment jobs: hit attributes onto downstream genome rows and protein rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annospark.functions.nested import downstream_flat_ids
from annospark.operators import enrich as E
from annospark.operators.hits import hit_maps
from annospark.operators.lookup import sized_broadcast
from annospark.plans.sqlparts import DOWNSTREAM_FLAT_CTE, HITS_CTE, KEEP_CTE, with_ctes
from annospark.schemas import ENRICH_FIELDS, HIT_FIELDS
from annospark.session import run_folder
from annospark.sinks.writers import GENOME_FILTER, write_files
from annospark.sources.files import excluded_filter, probe_file_columns, read_genome_files, read_hit_files, relative_path
from annospark.sources.footers import read_mixed_files
from annospark.sources.tables import read_table


# Most file names that are sent to every task; with more, rows are matched to files by a shuffle.
MANY_FILES = 1_000_000


def _pair(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "annotated_genomes"), read_table(spark, base, "hit_lines")


def enrich_genomes_positional(spark: SparkSession, base: str) -> DataFrame:
    """Seven hit arrays per downstream genome, aligned to its flat list (last hit wins)."""
    return E.enrich_genomes(*_pair(spark, base))


def enrich_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per downstream genome: positions, matched, non-null symbols, hit file."""
    return E.match_counts(*_pair(spark, base))


def array_length_check(spark: SparkSession, base: str) -> DataFrame:
    """Per downstream genome: do the seven arrays have the flat length."""
    return E.array_length_check(*_pair(spark, base))


def hit_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Per genome with a hit file: non-null symbols against distinct hit proteins."""
    return E.hit_count_check(*_pair(spark, base)).drop("file_path")


def file_status(spark: SparkSession, base: str) -> DataFrame:
    """Per downstream file: genomes, failing genomes, passed."""
    return E.file_status(*_pair(spark, base))


def quarantined_genomes(spark: SparkSession, base: str) -> DataFrame:
    """Downstream genomes that fail the hit count check, with the reason."""
    return E.quarantined_genomes(*_pair(spark, base))


def resistance_islands(spark: SparkSession, base: str, gap: int = 5) -> DataFrame:
    """Stretches of contigs where resistance genes lie close together."""
    return E.resistance_islands(*_pair(spark, base), gap)


def first_hit_sample(spark: SparkSession, base: str) -> DataFrame:
    """Per downstream genome: the first position with a non-null symbol."""
    return E.first_hit_sample(*_pair(spark, base))


def enriched_hits_long(spark: SparkSession, base: str) -> DataFrame:
    """Positional enrichment in long form, one row per genome position."""
    return E.enriched_hits_long(*_pair(spark, base))


def _proteins(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "protein_embeddings"), read_table(spark, base, "hit_lines")


def enrich_proteins_rowwise(spark: SparkSession, base: str) -> DataFrame:
    """Hit attributes on every protein row of the long table (first hit wins)."""
    return E.enrich_proteins(*_proteins(spark, base))


def match_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of protein rows with a hit and genomes without a hit file."""
    return E.match_rate(*_proteins(spark, base))


def unmatched_hit_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Protein occurrences without a hit, for genomes that have a hit file."""
    return E.unmatched_hit_pairs(*_proteins(spark, base))


def long_table_consistency(spark: SparkSession, base: str) -> DataFrame:
    """The long protein table checked against each downstream flat list."""
    return E.long_table_consistency(read_table(spark, base, "protein_embeddings"),
                                    read_table(spark, base, "annotated_genomes"))


def enriched_rows(genomes: DataFrame, lines: DataFrame, policy: str = "file",
                  quarantine: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Enriched downstream rows to write, and the per-file status.

    ``policy='file'`` writes only files whose genomes all pass the hit count
    check (a failing genome fails its whole file); ``policy='genome'`` leaves
    out only the failing genomes, which are written to the folder ``quarantine``
    if one is given.  Every input column passes through, earlier annotation
    columns replaced.  Hit maps and file status are computed once and saved in
    the work folder.
    """
    if policy not in ("file", "genome"):
        raise ValueError("policy must be 'file' or 'genome'")
    symbols = F.expr("size(filter(element_symbol, x -> x IS NOT NULL))")
    passes = F.col("has_hit_file") & (symbols == F.col("hit_proteins"))
    # The status comes from a narrow plan (names and protein lists only), so
    # the wide rows are read once, by the write.
    work = run_folder(genomes.sparkSession, "enriched-rows")
    hit_maps(lines, "last").write.parquet(f"{work}/maps")
    maps = genomes.sparkSession.read.parquet(f"{work}/maps")
    narrow = E.with_hit_arrays(genomes, None, "last", keep_columns=False, maps=maps)
    status = (narrow.groupBy("file_path").agg(F.count("*").alias("genomes"),
                                              F.count_if(~passes).alias("failing"))
              .withColumn("passed", F.col("failing") == 0))
    status.write.parquet(f"{work}/status")
    status = genomes.sparkSession.read.parquet(f"{work}/status")
    e = E.with_hit_arrays(genomes, None, "last", keep_columns=True, maps=maps).withColumn("_passes", passes)
    if policy == "file":
        keep = e.join(sized_broadcast(status.where("passed").select("file_path"), MANY_FILES), "file_path", "left_semi")
    else:
        keep = e.where("_passes")
        if quarantine:
            e.where("NOT _passes").drop("_passes").write.parquet(quarantine)
    return keep.drop("_passes", "has_hit_file", "hit_proteins", "matched"), status


def enrich_genome_folder(spark: SparkSession, source: str, hits: str, out: str, quarantine: str,
                         excluded: list[str] | None = None) -> DataFrame:
    """Enrich the genome files under ``source`` from the hit files under ``hits``.

    Genomes that pass the hit count check are written to the same relative
    path under ``out``, with all their columns; the others go to
    ``quarantine`` with the ``reason``.  Files below an ``excluded`` folder and
    files that have hit columns already are left out.  Returns one row per
    genome file: ``file_path``, ``state`` (``excluded``, ``skipped``,
    ``written``, or ``failed`` without a passing genome), ``genomes``,
    ``written``, ``quarantined`` and ``symbols`` (non-null ones in the output).
    """
    work = run_folder(spark, "enrich-folder")
    state = (F.when(~excluded_filter(F.col("file_path"), excluded), "excluded")
             .when(F.array_contains("present", "element_symbol"), "skipped"))
    (probe_file_columns(spark, source, ["element_symbol"])
     .select("file_path", state.alias("state"), F.col("rows").alias("genomes")).write.parquet(f"{work}/files"))
    files = spark.read.parquet(f"{work}/files")
    hit_maps(read_hit_files(spark, hits), "last").write.parquet(f"{work}/maps")

    genomes = read_genome_files(spark, source).drop("species_dir").join(
        sized_broadcast(files.where("state IS NULL").select("file_path"), MANY_FILES), "file_path", "left_semi")
    rows = E.with_hit_arrays(genomes, None, "last", maps=spark.read.parquet(f"{work}/maps"))
    symbols = F.expr("size(filter(element_symbol, x -> x IS NOT NULL))")
    reason = (F.when(~F.col("has_hit_file"), "no_hit_file").when(symbols != F.col("hit_proteins"), "hit_count"))
    rows = rows.withColumn("reason", reason).drop("has_hit_file", "hit_proteins", "matched")
    write_files(rows.where("reason IS NULL").drop("reason"), out, order=("file_row",), options=GENOME_FILTER)
    write_files(rows.where("reason IS NOT NULL"), quarantine, order=("file_row",))

    written = (spark.read.schema("element_symbol array<string>").option("recursiveFileLookup", "true").parquet(out)
               .groupBy(relative_path(F.col("_metadata.file_path"), out).alias("file_path"))
               .agg(F.count("*").alias("n"), F.sum(symbols).alias("s")))
    todo, n = F.col("state").isNull(), F.coalesce("n", F.lit(0))
    return files.join(written, "file_path", "left").select(
        "file_path", F.coalesce("state", F.when(n > 0, "written").otherwise("failed")).alias("state"), "genomes",
        F.when(todo, n).otherwise(0).alias("written"), F.when(todo, F.col("genomes") - n).otherwise(0).alias("quarantined"),
        F.when(todo, F.coalesce("s", F.lit(0))).otherwise(0).alias("symbols"))


def unannotated_files(spark: SparkSession, root: str, first: int | None = None) -> DataFrame:
    """Genome files under ``root`` that lack hit columns, which ones, and their rows; the ``first`` ones by path, or all."""
    lacking = probe_file_columns(spark, root, ENRICH_FIELDS).where("NOT complete").select("file_path", "rows", "missing")
    return lacking if first is None else lacking.orderBy(F.col("file_path").cast("binary")).limit(first)


def load_annotated_folder(spark: SparkSession, root: str, excluded: list[str] | None = None) -> DataFrame:
    """All genomes in a folder of enriched files as one table, whatever column types each file has.

    Writers that infer types leave a hit column without any value as integers,
    and some files have no hit columns.  ``annotated`` says whether a genome's
    file has all seven; arrays that it lacks are null, arrays of nulls stay.
    """
    text = T.ArrayType(T.StringType())
    hit_types = {name: T.ArrayType(kind) for name, _, _, kind in HIT_FIELDS if name in ENRICH_FIELDS}
    kinds = {"genome_name": T.StringType(), "protein_id": T.ArrayType(text), "protein_id_flattened": text, **hit_types}
    rows = read_mixed_files(spark, root, T.StructType([T.StructField(n, t) for n, t in kinds.items()]), excluded)
    complete = F.size(F.array_intersect("present", F.array(*map(F.lit, ENRICH_FIELDS)))) == len(ENRICH_FIELDS)
    return rows.select("genome_name", "file_path", downstream_flat_ids(rows).alias("protein_id_flattened"),
                       complete.alias("annotated"), *ENRICH_FIELDS)


# Reference SQL (DuckDB) stating what the reports above return.

_LAST_JOIN = "LEFT JOIN last_hit l ON l.genome_name = p.genome_name AND l.protein_id = p.protein_id"
_ENRICH_CTES = with_ctes(HITS_CTE, KEEP_CTE, DOWNSTREAM_FLAT_CTE)

ENRICH_GENOMES_POSITIONAL_SQL = _ENRICH_CTES + """,
e AS (SELECT p.genome_name, p.pos, l.* EXCLUDE (genome_name, protein_id) FROM ag_pos p """ + _LAST_JOIN + """),
agg AS (SELECT genome_name, """ + ", ".join(f"list({c} ORDER BY pos) AS {c}" for c in ENRICH_FIELDS) + """
        FROM e GROUP BY genome_name)
SELECT f.genome_name, f.file_path, f.flat AS protein_id_flattened, """ + ", ".join(
    f"coalesce(agg.{c}, []::{'DOUBLE' if c.startswith('pct') else 'VARCHAR'}[]) AS {c}" for c in ENRICH_FIELDS) + """
FROM ag_flat f LEFT JOIN agg USING (genome_name)"""

ENRICH_MATCH_COUNTS_SQL = _ENRICH_CTES + """,
m AS (SELECT p.genome_name, count(l.genome_name) AS matched, count(l.element_symbol) AS nn
      FROM ag_pos p """ + _LAST_JOIN + """ GROUP BY p.genome_name)
SELECT f.genome_name, CAST(len(f.flat) AS INTEGER) AS positions, CAST(coalesce(m.matched, 0) AS INTEGER) AS matched,
       CAST(coalesce(m.nn, 0) AS INTEGER) AS non_null_symbols,
       f.genome_name IN (SELECT genome_name FROM hit_files) AS has_hit_file
FROM ag_flat f LEFT JOIN m USING (genome_name)"""

ARRAY_LENGTH_CHECK_SQL = """
SELECT genome_name,
       CAST(len(coalesce(protein_id_flattened,
            flatten(list_filter(coalesce(protein_id, []::VARCHAR[][]), lambda c: c IS NOT NULL)))) AS INTEGER) AS flat_length,
       CAST(len(flatten(list_filter(coalesce(protein_id, []::VARCHAR[][]), lambda c: c IS NOT NULL))) AS INTEGER) AS nested_count,
       TRUE AS ok
FROM annotated_genomes"""

PASS_CTES = _ENRICH_CTES + """,
sym AS (SELECT p.genome_name, count(l.element_symbol) AS symbols FROM ag_pos p """ + _LAST_JOIN + """ GROUP BY 1),
hp AS (SELECT genome_name, count(DISTINCT protein_id) AS hit_proteins FROM hits GROUP BY 1),
chk AS (SELECT f.genome_name, f.file_path, CAST(coalesce(symbols, 0) AS INTEGER) AS symbols,
               CAST(coalesce(hit_proteins, 0) AS INTEGER) AS hit_proteins,
               f.genome_name IN (SELECT genome_name FROM hit_files) AS has_file
        FROM ag_flat f LEFT JOIN sym USING (genome_name) LEFT JOIN hp USING (genome_name))"""

HIT_COUNT_CHECK_SQL = PASS_CTES + """
SELECT genome_name, symbols, hit_proteins,
       CASE WHEN symbols = hit_proteins THEN 'ok' WHEN symbols > hit_proteins THEN 'over' ELSE 'under' END AS status
FROM chk WHERE has_file"""

QUARANTINED_GENOMES_SQL = PASS_CTES + """
SELECT genome_name, file_path,
       CASE WHEN genome_name NOT IN (SELECT genome_name FROM hl) THEN 'no_hit_file' WHEN NOT has_file THEN 'no_protein_column'
            WHEN symbols < hit_proteins THEN 'under' ELSE 'over' END AS reason, symbols, hit_proteins
FROM chk WHERE NOT has_file OR symbols <> hit_proteins"""

RESISTANCE_ISLANDS_SQL = with_ctes(HITS_CTE, KEEP_CTE) + """,
c AS (SELECT genome_name, generate_subscripts(protein_id, 1) - 1 AS contig_index, unnest(protein_id) AS ids FROM annotated_genomes),
g AS (SELECT genome_name, contig_index, generate_subscripts(ids, 1) - 1 AS pos, unnest(ids) AS protein_id FROM c WHERE ids IS NOT NULL),
r AS (SELECT g.*, element_symbol, amr_class,
             CASE WHEN pos - lag(pos) OVER (PARTITION BY genome_name, contig_index ORDER BY pos) <= 6 THEN 0 ELSE 1 END AS starts
      FROM g JOIN last_hit USING (genome_name, protein_id) WHERE amr_type = 'AMR'),
i AS (SELECT *, sum(starts) OVER (PARTITION BY genome_name, contig_index ORDER BY pos) AS island FROM r)
SELECT genome_name, CAST(contig_index AS INT) AS contig_index, CAST(min(pos) AS INT) AS first_gene, CAST(max(pos) AS INT) AS last_gene,
       CAST(count(*) AS INT) AS genes, list(element_symbol ORDER BY pos) AS symbols,
       coalesce(list_sort(list(DISTINCT amr_class) FILTER (WHERE amr_class IS NOT NULL)), []::VARCHAR[]) AS classes
FROM i GROUP BY genome_name, contig_index, island HAVING count(*) > 1"""

FILE_STATUS_SQL = PASS_CTES + """
SELECT file_path, CAST(count(*) AS BIGINT) AS genomes,
       CAST(count(*) FILTER (WHERE NOT (has_file AND symbols = hit_proteins)) AS BIGINT) AS failing,
       count(*) FILTER (WHERE NOT (has_file AND symbols = hit_proteins)) = 0 AS passed
FROM chk GROUP BY file_path"""

FIRST_HIT_SAMPLE_SQL = _ENRICH_CTES + """,
e AS (SELECT p.genome_name, p.pos, p.protein_id, l.element_symbol, l.amr_class
      FROM ag_pos p """ + _LAST_JOIN + """ WHERE l.element_symbol IS NOT NULL)
SELECT genome_name, pos, protein_id, element_symbol, amr_class
FROM (SELECT *, row_number() OVER (PARTITION BY genome_name ORDER BY pos) AS rn FROM e) WHERE rn = 1"""

ENRICHED_HITS_LONG_SQL = _ENRICH_CTES + """
SELECT p.genome_name, p.pos, p.protein_id, l.element_symbol, l.amr_class, l.pct_identity_to_reference
FROM ag_pos p """ + _LAST_JOIN

ENRICH_PROTEINS_ROWWISE_SQL = with_ctes(HITS_CTE, KEEP_CTE) + """
SELECT p.genome_name, p.protein_index, p.protein_id, f.element_symbol, f.element_name,
       f.amr_type AS "type", f.amr_subtype AS subtype, f.amr_class AS "class", f.amr_subclass AS subclass
FROM protein_embeddings p
LEFT JOIN first_hit f ON f.genome_name = p.genome_name AND f.protein_id = p.protein_id"""

MATCH_RATE_SQL = with_ctes(HITS_CTE) + """,
hp AS (SELECT DISTINCT genome_name, protein_id FROM hits WHERE protein_id IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(hp.genome_name) AS BIGINT) AS matched,
       CAST(count(hp.genome_name) AS DOUBLE) / nullif(count(*), 0) AS match_rate,
       (SELECT CAST(count(DISTINCT genome_name) AS BIGINT) FROM protein_embeddings
        WHERE genome_name NOT IN (SELECT genome_name FROM hit_files)) AS genomes_without_file
FROM protein_embeddings p LEFT JOIN hp ON hp.genome_name = p.genome_name AND hp.protein_id = p.protein_id"""

UNMATCHED_HIT_PAIRS_SQL = with_ctes(HITS_CTE) + """
SELECT p.genome_name, p.protein_id, CAST(count(*) AS BIGINT) AS occurrences
FROM protein_embeddings p
WHERE p.genome_name IN (SELECT genome_name FROM hit_files)
  AND NOT EXISTS (SELECT 1 FROM hits h WHERE h.genome_name = p.genome_name AND h.protein_id = p.protein_id)
GROUP BY ALL"""

LONG_TABLE_CONSISTENCY_SQL = with_ctes(DOWNSTREAM_FLAT_CTE) + """,
j AS (SELECT p.genome_name, p.protein_index, p.protein_id, f.flat
      FROM protein_embeddings p LEFT JOIN ag_flat f USING (genome_name)),
per AS (SELECT genome_name, protein_index, count(*) AS n, max(coalesce(len(flat), 0)) AS fl,
               bool_or(protein_index < 0 OR protein_index >= coalesce(len(flat), 0)
                       OR protein_id IS DISTINCT FROM flat[protein_index + 1]) AS bad
        FROM j GROUP BY ALL)
SELECT genome_name, CAST(max(fl) AS INTEGER) AS flat, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_positions, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS mismatched,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated,
       max(fl) = count(*) AND count(*) FILTER (WHERE bad) = 0 AS ok
FROM per GROUP BY genome_name"""


def rewrite_in_place(spark: SparkSession, table_root: str, lines: DataFrame, policy: str = "file") -> str:
    """Rewrite a staged downstream table with enrichment, publishing it only when complete.

    The published version is read, enriched (files, or genomes, that fail
    the hit count check keep their rows as they were, with the new columns
    null) and written as a new version beside it; a new pointer then switches
    to it in one step.  Returns the new version's name.
    """
    from annospark.sinks.writers import read_staged, staged_replace

    current = read_staged(spark, table_root)
    enriched, status = enriched_rows(current, lines, policy)
    if policy == "file":
        failed = sized_broadcast(status.where(~F.col("passed")).select("file_path"), MANY_FILES)
        kept = current.join(failed, "file_path", "left_semi")
    else:
        kept = current.join(enriched.select("file_path", "genome_name"), ["file_path", "genome_name"], "left_anti")
    merged = enriched.unionByName(kept, allowMissingColumns=True)
    return staged_replace(spark, table_root, merged)
