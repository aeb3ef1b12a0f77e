"""Work chunks and first-seen protein selection for gene-finder input.

A genome file is cut into ``k`` chunks by row position, the last chunk
taking the remainder.  Within a unit (one genome, or one chunk of a file) a
protein id is submitted only at its first occurrence.  The winner of each
id is found with a ``min(struct(order, ...))`` aggregation rather than a
window: partial aggregation combines a very common id (such as a
transposase present in every genome) map-side, so no task receives all of
its occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annospark.functions.nested import paired_proteins
from annospark.functions.paths import last_part
from annospark.operators.proteins import once_per_row
from annospark.operators.ranking import rank_by_position


def chunk_assignment(genomes: DataFrame, k: int = 5) -> DataFrame:
    """Chunk of every distinct ``(file_path, file_row, genome_name)`` row.

    Per file: ``n`` rows and 0-based rank ``r`` by ``file_row``.  With
    ``k == 1`` or ``n <= k`` the file is a single unnumbered chunk (null);
    otherwise ``size = n div k`` and ``chunk = least(r div size, k - 1) + 1``.
    Ranks come from :func:`rank_by_position`, so a file holding a large share of
    all rows is numbered by many tasks, not sorted in one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = genomes.select("file_path", "file_row", "genome_name")
    ranked = rank_by_position(rows, "file_path", "file_row", ["genome_name"])
    return ranked.select("file_path", F.col("file_row").cast("int"), "genome_name",
                         _chunk(F.col("r"), F.col("n"), k).alias("chunk"))


def _chunk(position: Column, rows: Column, k: int) -> Column:
    size = F.floor(rows / F.lit(k))
    return (F.when((F.lit(k) == 1) | (rows <= k), F.lit(None))
            .otherwise(F.least(F.floor(position / size), F.lit(k - 1)) + 1)).cast("int")


def chunks_of_files(genomes: DataFrame, footers: DataFrame, k: int = 5) -> DataFrame:
    """The chunk of every genome row from its position and its file's row count, without ranking any row.

    ``footers`` gives the ``rows`` of each ``file_path`` (see
    :func:`annospark.sources.footers.file_layouts`).  For files without copied
    rows the chunks are those of :func:`chunk_assignment`.  Adds the ``label``
    of the chunk: the file's name without its ending, and the chunk's number if it has one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = genomes.select("file_path", "file_row", "genome_name").join(footers.select("file_path", "rows"), "file_path")
    return rows.select("file_path", F.col("file_row").cast("int"), "genome_name",
                       _chunk(F.col("file_row"), F.col("rows"), k).alias("chunk")).withColumn("label", chunk_label("file_path", "chunk"))


def chunk_label(path: str, chunk: str) -> Column:
    """Name of a work unit: ``genomes_chunk_3_chunk2`` for the second chunk of ``sp/genomes_chunk_3.parquet``."""
    stem = F.regexp_replace(last_part(path), r"(?<=.)\.[^.]*$", "")
    return F.concat(stem, F.coalesce(F.concat(F.lit("_chunk"), F.col(chunk)), F.lit("")))


def _fasta(protein_id, sequence):
    return F.concat(F.lit(">"), protein_id, F.lit("\n"), sequence, F.lit("\n"))


def _number_within_genome(kept: DataFrame) -> DataFrame:
    """0-based rank of kept proteins within their genome, in contig-then-gene order."""
    w = Window.partitionBy("genome_name", "file_path").orderBy("contig", "idx", "file_row")
    return kept.withColumn("ord", (F.row_number().over(w) - 1).cast("int"))


def first_seen_genome_scope(genomes: DataFrame) -> DataFrame:
    """FASTA records per genome unit, each protein id at its first position only.

    Unit: distinct ``(genome_name, file_path)``.  A genome row already holds
    all its proteins, so the first-seen rule is applied inside the row: the
    paired proteins are sorted by (id, position), an entry is kept when its
    id differs from the one before it, and the kept entries are put back in
    position order.  Only genomes with several rows in a file are shuffled,
    to drop row copies.  Columns: ``genome_name,
    file_path, ord, protein_id, sequence, record``.
    """
    pairs = paired_proteins("protein_id", "protein_sequence")
    by_id = F.array_sort(F.transform(
        F.filter(pairs, lambda x: x["protein_id"].isNotNull()),
        lambda x: F.struct(x["protein_id"].alias("protein_id"), x["contig"].alias("contig"),
                           x["idx"].alias("idx"), x["sequence"].alias("sequence"))))
    firsts = F.expr(
        "array_sort(transform(filter(s, (x, i) -> CASE WHEN i = 0 THEN true "
        "ELSE element_at(s, i).protein_id != x.protein_id END), "
        "x -> named_struct('contig', x.contig, 'idx', x.idx, 'protein_id', x.protein_id, 'sequence', x.sequence)))")

    def kept(rows: DataFrame) -> DataFrame:
        return (rows.select("genome_name", "file_path", by_id.alias("s"))
                .select("genome_name", "file_path", F.posexplode(firsts).alias("ord", "r"))
                .select("genome_name", "file_path", F.col("ord").cast("int"), "r.protein_id", "r.sequence"))

    return (once_per_row(genomes, kept, ["genome_name", "file_path"])
            .withColumn("record", _fasta(F.col("protein_id"), F.col("sequence"))))


def chunk_winners(genomes: DataFrame, chunks: DataFrame) -> DataFrame:
    """First occurrence of every protein id per file chunk: ``file_path, chunk, protein_id`` and its place.

    The chunk is joined to whole genome rows that hold ids only; sequences
    stay behind.
    """
    places = F.transform(
        F.filter(paired_proteins("protein_id", "protein_sequence"), lambda x: x["protein_id"].isNotNull()),
        lambda x: F.struct(x["protein_id"].alias("protein_id"), x["contig"].alias("contig"), x["idx"].alias("idx")))
    rows = (genomes.select("file_path", "file_row", "genome_name", places.alias("places"))
            .join(chunks, ["file_path", "file_row", "genome_name"], "inner"))
    return (rows.select("file_path", "chunk", "file_row", "genome_name", F.inline("places"))
            .groupBy("file_path", "chunk", "protein_id")
            .agg(F.min(F.struct("file_row", "contig", "idx", "genome_name")).alias("w"))
            .select("file_path", "chunk", "protein_id", "w.*"))


def first_seen_chunk_scope(genomes: DataFrame, k: int = 5, chunks: DataFrame | None = None) -> DataFrame:
    """FASTA records where a protein seen in an earlier genome of the chunk is skipped.

    Chunks as :func:`chunk_assignment` (or the ``chunks`` given); a protein
    is kept only at its first occurrence in the chunk ordered by
    ``file_row`` then position.  Columns: ``genome_name, file_path, chunk,
    ord, protein_id, sequence, record``.

    The places of kept proteins are found without sequences, gathered per
    genome row and joined to it once; the sequences are then picked inside the row.
    """
    kept = _number_within_genome(chunk_winners(genomes, chunks if chunks is not None else chunk_assignment(genomes, k)))
    row = ["genome_name", "file_path", "file_row"]
    places = kept.groupBy(*row, "chunk").agg(F.collect_list(F.struct("ord", "protein_id", "contig", "idx")).alias("places"))
    sequences = once_per_row(genomes, lambda rows: rows.select(*row, "protein_sequence"))
    picked = F.expr("transform(places, p -> named_struct('ord', p.ord, 'protein_id', p.protein_id, 'sequence', "
                    "try_element_at(try_element_at(protein_sequence, p.contig + 1), p.idx + 1)))")
    return (sequences.join(places, row).select("genome_name", "file_path", "chunk", F.inline(picked))
            .withColumn("record", _fasta(F.col("protein_id"), F.col("sequence"))))


def chunk_scope_units(genomes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Distinct ``(genome_name, file_path)`` units keeping at least one protein under chunk scope.

    The same winners as :func:`first_seen_chunk_scope`, found without
    carrying sequences through the shuffle.
    """
    return chunk_winners(genomes, chunks).select("genome_name", "file_path").distinct()


def units_with_pairs(genomes: DataFrame) -> DataFrame:
    """Distinct ``(genome_name, file_path)`` units holding at least one paired, non-null protein id.

    Decided inside each genome row (no explode); under per-genome first-seen
    dedupe these are exactly the units that submit a protein.
    """
    has = F.exists(paired_proteins("protein_id", "protein_sequence"), lambda x: x["protein_id"].isNotNull())
    return (genomes.select("genome_name", "file_path", has.alias("p")).where("p")
            .select("genome_name", "file_path").distinct())


def skipped_units(genomes: DataFrame, kept: DataFrame, chunks: DataFrame | None = None) -> DataFrame:
    """Genome units that submit no protein, with the reason.

    ``no_proteins`` when the unit had no paired protein at all, else
    ``all_seen_before``.  ``kept`` holds the ``(genome_name, file_path)``
    units that submit a protein (the output of a first-seen job, or
    :func:`units_with_pairs` / :func:`chunk_scope_units`).
    """
    paired = units_with_pairs(genomes).withColumn("has_pairs", F.lit(True))
    units = genomes.select("genome_name", "file_path").distinct()
    if chunks is not None:
        units = units.join(chunks.select("genome_name", "file_path", "chunk").distinct(),
                           ["genome_name", "file_path"], "left")
    missing = units.join(kept.select("genome_name", "file_path").distinct(),
                         ["genome_name", "file_path"], "left_anti")
    out = missing.join(paired, ["genome_name", "file_path"], "left").withColumn(
        "reason", F.when(F.col("has_pairs"), F.lit("all_seen_before")).otherwise(F.lit("no_proteins")))
    cols = ["genome_name", "file_path"] + (["chunk"] if chunks is not None else []) + ["reason"]
    return out.select(*cols)
