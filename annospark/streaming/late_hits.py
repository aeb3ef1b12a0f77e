"""Enrichment of genomes whose hit files may arrive before or after them.

Genome rows and hit files are two streams.  A genome is enriched in the run
in which both are there; until then it waits, and so do hits that come first.
Under the job's folder are

* ``hits``: a hit map for each genome with a hit file, each file parsed once;
* ``arrived``: the genome rows as they came;
* ``genomes``: a table in steps.  A step holds the genomes completed in a run
  and all that still wait after it, so both change at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annospark.functions.nested import downstream_flat_ids
from annospark.functions.paths import result_genome
from annospark.operators.enrich import with_hit_arrays
from annospark.operators.hits import hit_maps
from annospark.schemas import ENRICH_FIELDS
from annospark.streaming.steps import last_step, publish_step, read_steps, step_note
from annospark.streaming.upserts import batch_writer, batches_after, newest_rows, read_latest


def _timed_maps(texts: DataFrame) -> DataFrame:
    """Hit maps of whole hit files, with the time at which each genome's file arrived."""
    lines = texts.select("file_path", F.posexplode(F.split(F.regexp_replace("text", r"\n\z", ""), "\n", -1)).alias("at", "line"))
    times = texts.groupBy(result_genome("file_path").alias("genome_name")).agg(F.max("arrived_at").alias("hits_at"))
    return hit_maps(lines.select("file_path", (F.col("at") + 1).alias("line_no"), "line"), "last").join(times, "genome_name")


def _take(stream: DataFrame, table: str, checkpoint: str, change) -> None:
    """Add what has arrived in ``stream`` to an append-only table, each batch once and changed first."""
    write = batch_writer(table)
    query = (stream.writeStream.foreachBatch(lambda batch, number: write(change(batch), number))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def complete_genomes(spark: SparkSession, folder: str) -> bool:
    """Enrich the genomes whose hits are there by now; False if nothing has arrived since the last step.

    New genomes are joined with all hit maps, those that waited with new ones only.
    """
    table, last = f"{folder}/genomes", last_step(spark, f"{folder}/genomes")
    taken = {"arrived": -1, "hits": -1} if last is None else step_note(spark, table, last)
    arrived, n_arrived = batches_after(spark, f"{folder}/arrived", taken["arrived"])
    hits, n_hits = batches_after(spark, f"{folder}/hits", taken["hits"])
    if arrived is None and hits is None:
        return False

    def joined(genomes: DataFrame, maps: DataFrame) -> DataFrame:
        rows = with_hit_arrays(genomes.select("genome_name", "file_path", "protein_id_flattened", "arrived_at"), None,
                               maps=maps, carried=("hits_at",))
        known = lambda c: F.when(F.col("has_hit_file"), F.col(c)).alias(c)
        return rows.select("genome_name", "file_path", "arrived_at", "protein_id_flattened", *map(known, ENRICH_FIELDS), "hits_at",
                           (~F.col("has_hit_file")).cast("int").alias("waiting"))

    parts = []
    if arrived is not None:
        none = spark.createDataFrame([], "file_path string, text string, arrived_at timestamp_ntz")
        parts.append(joined(arrived, read_latest(spark, f"{folder}/hits", ["genome_name"]) if n_hits >= 0 else _timed_maps(none)))
    if last is not None:
        waiting = read_steps(spark, table, last).where((F.col("step") == last) & (F.col("waiting") == 1))
        parts.append(waiting.drop("step") if hits is None else joined(waiting, newest_rows(hits, ["genome_name"]).drop("batch_id")))
    if parts:
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        publish_step(rows, table, 0 if last is None else last + 1, by="waiting", note={"arrived": n_arrived, "hits": n_hits})
    return bool(parts)


def run_late_hits(spark: SparkSession, genomes: DataFrame, hit_files: DataFrame, folder: str) -> DataFrame:
    """Take in what both streams have by now, complete what can be, and return all genomes so far.

    ``genomes`` is a stream of downstream genome rows with the time
    ``arrived_at``; ``hit_files`` one of whole hit files (``file_path``,
    ``text``, ``arrived_at``), such as :func:`annospark.streaming.jobs.hit_text_stream`
    gives.  ``folder`` keeps everything between runs, checkpoints included.
    How arrivals are split into runs changes nothing in the end.
    """
    _take(hit_files, f"{folder}/hits", f"{folder}/_checkpoints/hits", _timed_maps)
    _take(genomes, f"{folder}/arrived", f"{folder}/_checkpoints/genomes", lambda rows: rows.select(
        "genome_name", "file_path", downstream_flat_ids(rows).alias("protein_id_flattened"), "arrived_at"))
    complete_genomes(spark, folder)
    return genomes_so_far(spark, folder)


def genomes_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genome: ``state`` (``enriched`` or ``waiting``), whether its hits came ``late``, and its hit arrays.

    ``ready_at`` is the later of both arrivals.  It and the arrays are null for waiting genomes.
    A hit file without a time was there from the start.
    """
    last = last_step(spark, f"{folder}/genomes")
    if last is None:
        raise FileNotFoundError(f"no genome has arrived in {folder}")
    rows = read_steps(spark, f"{folder}/genomes", last).where((F.col("waiting") == 0) | (F.col("step") == last))
    done = F.col("waiting") == 0
    return rows.select(
        "genome_name", "file_path", F.when(done, "enriched").otherwise("waiting").alias("state"),
        (done & F.coalesce(F.col("hits_at") > F.col("arrived_at"), F.lit(False))).alias("late"),
        F.when(done, F.greatest("arrived_at", "hits_at")).alias("ready_at"), "protein_id_flattened", *ENRICH_FIELDS)


def waiting_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """The genomes that still wait for their hit file, and since when."""
    last = last_step(spark, f"{folder}/genomes")
    return (read_steps(spark, f"{folder}/genomes", last).where((F.col("step") == last) & (F.col("waiting") == 1))
            .select("genome_name", "file_path", "arrived_at"))
