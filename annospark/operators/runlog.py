"""Run log: final attempt states, work units, verdicts and resume lists.

A genome's final state within a group is the status of its row with the
largest attempt (ties: larger ``run_id``), computed with ``max_by`` so that
repeated log rows need no separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.functions.paths import first_part, result_path
from annospark.operators.coverage import completeness_verdict
from annospark.schemas import DONE_STATUSES, STATUS_FAILED, STATUS_HITS

def _final():
    return F.max_by("status", F.struct("attempt", "run_id"))


def final_states(run_log: DataFrame, keys: list[str]) -> DataFrame:
    """Final status per ``keys`` (which should include ``genome_name``)."""
    return run_log.groupBy(*keys).agg(_final().alias("state"))


def unit_states(run_log: DataFrame) -> DataFrame:
    """Per work unit ``(file_path, chunk_id)``: genomes and whether any failed."""
    s = final_states(run_log, ["file_path", "chunk_id", "genome_name"])
    return s.groupBy("file_path", "chunk_id").agg(
        F.count("*").alias("genomes"), F.count_if(F.col("state") == STATUS_FAILED).alias("failed_genomes"))


def unit_success_counts(run_log: DataFrame) -> DataFrame:
    """One row: units, succeeded, failed."""
    u = unit_states(run_log)
    return u.agg(F.count("*").alias("units"),
                 F.count_if(F.col("failed_genomes") == 0).alias("succeeded"),
                 F.count_if(F.col("failed_genomes") > 0).alias("failed"))


def run_verdict_code(genomes: DataFrame, listing: DataFrame, run_log: DataFrame) -> DataFrame:
    """One row: failed units, incomplete, and the exit code (1 failed, 2 incomplete, 0)."""
    failed = unit_states(run_log).where(F.col("failed_genomes") > 0).agg(F.count("*").alias("n"))
    verdict = completeness_verdict(genomes, listing, run_log)
    f = failed.scalar()
    return verdict.select(
        f.alias("failed_units"), (~F.col("complete")).alias("incomplete"),
        F.when(f > 0, F.lit(1)).when(~F.col("complete"), F.lit(2)).otherwise(F.lit(0))
        .cast("int").alias("code"))


def processed_log_states(genomes: DataFrame, run_log: DataFrame) -> DataFrame:
    """Every expected genome's state: its last row by finished time, or ``not_run``."""
    last = run_log.groupBy("genome_name").agg(
        F.max_by(F.struct("status", "finished_at"), F.struct("finished_at", "attempt", "run_id")).alias("w"),
        F.count_distinct("run_id").alias("attempts"))
    return (genomes.select("genome_name").distinct().join(last, "genome_name", "left")
            .select("genome_name", F.coalesce("w.status", F.lit("not_run")).alias("state"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.col("w.finished_at").alias("last_finished_at")))


def resume_pending_files(genomes: DataFrame, run_log: DataFrame) -> DataFrame:
    """Genome files with genomes not yet done, so a restart runs only them."""
    done = (run_log.where(F.col("status").isin(*DONE_STATUSES))
            .select("genome_name", "file_path").distinct().withColumn("done", F.lit(True)))
    pairs = genomes.select("file_path", "genome_name").distinct().join(done, ["genome_name", "file_path"], "left")
    pending = F.col("done").isNull()
    agg = pairs.groupBy("file_path").agg(
        F.count("*").alias("total"), F.count_if(pending).alias("pending"),
        F.array_sort(F.collect_list(F.when(pending, F.col("genome_name")))).alias("pending_genomes"))
    return agg.where(F.col("pending") > 0)


def annotate_run_summary(run_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Run rollup per ``(file_path, chunk_id)`` group plus a whole-run row.

    Hit lines of a genome with final ``hits`` are the lines after the header
    of ``<species_dir>/amr_results/<genome>_amr_results.tsv``, the species
    folder being the top folder of the genome file's path.
    """
    counts = (lines.where(F.col("line_no") > 1).groupBy("file_path")
              .agg(F.count("*").alias("lines")).withColumnRenamed("file_path", "result_file"))

    def with_lines(states: DataFrame) -> DataFrame:
        return (states.withColumn("result_file", result_path(first_part("file_path"), "genome_name"))
                .join(counts, "result_file", "left"))

    hits = F.col("state") == STATUS_HITS
    ok = F.col("state").isin(*DONE_STATUSES)
    failed = F.col("state") == STATUS_FAILED

    def rollup(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias("genomes_in_scope"), F.count_if(ok).alias("genomes_ok"),
            F.count_if(failed).alias("genomes_failed"), F.count_if(hits).alias("genomes_with_hits"),
            F.sum(F.when(hits, F.col("lines"))).alias("hit_lines"))

    groups = with_lines(final_states(run_log, ["file_path", "chunk_id", "genome_name"]))
    per_group = rollup(groups, ["file_path", "chunk_id"])
    pairs = with_lines(final_states(run_log, ["file_path", "genome_name"]))
    whole = rollup(pairs, []).drop("hit_lines")
    whole_lines = (pairs.where(hits).select("result_file", "lines").distinct()
                   .agg(F.sum("lines").alias("hit_lines")))
    whole = whole.select(F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("int").alias("chunk_id"),
                         "genomes_in_scope", "genomes_ok", "genomes_failed", "genomes_with_hits",
                         whole_lines.scalar().alias("hit_lines"))
    out = per_group.unionByName(whole)
    return out.select("file_path", "chunk_id", "genomes_in_scope", "genomes_ok", "genomes_failed",
                      "genomes_with_hits", F.coalesce("hit_lines", F.lit(0)).cast("bigint").alias("hit_lines"),
                      F.try_divide(F.coalesce("hit_lines", F.lit(0)).cast("double"),
                                   F.nullif("genomes_with_hits", F.lit(0)).cast("double")).alias("hits_per_genome"))

