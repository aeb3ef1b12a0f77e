"""What genomes share: hits found once for many genomes, sequences annotated before, and the batches of a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annospark.functions.nested import paired_proteins
from annospark.operators.dedup import chunk_assignment, chunk_label, chunk_winners, first_seen_chunk_scope
from annospark.operators.hits import keep_hit, parse_hits
from annospark.operators.lookup import sized_broadcast
from annospark.schemas import DONE_STATUSES, ENRICH_FIELDS, RESULT_SUFFIX

# Most genome names that are sent to every task.
MANY_GENOMES = 1_000_000


def shared_hits(genomes: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """Hits that later genomes of a chunk lack because the gene finder saw the protein in an earlier one only.

    One row per genome of a file and protein id: the ``donor``, the genome in
    which the protein comes first in the chunk, and the donor's last hit as a
    whole.  Genomes with a hit of their own for the protein, from a chunk in
    which they are the donor, keep that.

    Few proteins have hits, so donors are cut down to those before the many
    holders of a protein are joined to them.
    """
    chunks = chunk_assignment(genomes, k)
    hits = keep_hit(parse_hits(lines, fields=["protein_id", *ENRICH_FIELDS]), "last", ENRICH_FIELDS).drop("hit_ord")
    donors = (chunk_winners(genomes, chunks).select("file_path", F.coalesce("chunk", F.lit(0)).alias("chunk"), "protein_id", "genome_name")
              .join(hits, ["genome_name", "protein_id"]))
    ids = F.array_distinct(F.transform(paired_proteins("protein_id", "protein_sequence"), lambda x: x["protein_id"]))
    holders = (genomes.select("file_path", "file_row", "genome_name", ids.alias("ids"))
               .join(chunks, ["file_path", "file_row", "genome_name"])
               .select("genome_name", "file_path", F.coalesce("chunk", F.lit(0)).alias("chunk"), F.explode("ids").alias("protein_id")))
    found = holders.join(donors.withColumnRenamed("genome_name", "donor"), ["file_path", "chunk", "protein_id"])
    return (found.join(donors.select("genome_name", "protein_id"), ["genome_name", "protein_id"], "left_anti")
            .select("genome_name", "file_path", "protein_id", "donor", *ENRICH_FIELDS).distinct())


def completed_hits(genomes: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """The last hit of each genome and protein, with those of :func:`shared_hits` added and marked as ``shared``."""
    columns = ["genome_name", "protein_id", *ENRICH_FIELDS]
    own = keep_hit(parse_hits(lines, fields=["protein_id", *ENRICH_FIELDS]), "last", ENRICH_FIELDS).select(columns)
    extra = shared_hits(genomes, lines, k).select(columns).dropDuplicates(["genome_name", "protein_id"])
    extra = extra.join(own, ["genome_name", "protein_id"], "left_anti")
    return own.withColumn("shared", F.lit(False)).unionByName(extra.withColumn("shared", F.lit(True)))


def _sequences(genomes: DataFrame, log: DataFrame) -> DataFrame:
    """Every protein with a sequence, and whether its genome is ``known``, that is annotated in any run."""
    done = log.where(F.col("status").isin(*DONE_STATUSES)).select("genome_name", F.lit(True).alias("known")).distinct()
    rows = genomes.select("species_dir", "genome_name", paired_proteins("protein_id", "protein_sequence").alias("pairs"))
    return (rows.join(sized_broadcast(done, MANY_GENOMES), "genome_name", "left")
            .select("species_dir", "genome_name", F.coalesce("known", F.lit(False)).alias("known"), F.inline("pairs"))
            .where("protein_id IS NOT NULL AND sequence IS NOT NULL"))


def unseen_proteins(genomes: DataFrame, log: DataFrame) -> DataFrame:
    """Protein sequences of new genomes that no annotated genome of the species holds.

    One row per ``species_dir`` and ``sequence``, with its sorted
    ``protein_ids`` in new genomes and the number of such ``genomes``.
    """
    new = ~F.col("known")
    per_genome = (_sequences(genomes, log).groupBy("species_dir", "sequence", F.when(new, F.col("genome_name")).alias("genome"))
                  .agg(F.collect_set(F.when(new, F.col("protein_id"))).alias("ids")))
    return (per_genome.groupBy("species_dir", "sequence")
            .agg(F.count_if(F.col("genome").isNull()).alias("known"), F.count("genome").alias("genomes"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("protein_ids"))
            .where("known = 0").select("species_dir", "sequence", "protein_ids", "genomes"))


def record_name(sequence: str) -> Column:
    """A name for a sequence in gene-finder input, without white space, that leads back to it."""
    return F.concat(F.lit("seq_"), F.sha2(sequence, 256))


def known_hits_of_new_genomes(genomes: DataFrame, log: DataFrame, lines: DataFrame) -> DataFrame:
    """For proteins of new genomes whose sequence an annotated genome of the species has a hit for: that hit.

    Where several have one, the hit of the smallest genome name and protein id counts.
    """
    proteins = _sequences(genomes, log)
    hits = keep_hit(parse_hits(lines, fields=["protein_id", *ENRICH_FIELDS]), "last", ENRICH_FIELDS).drop("hit_ord")
    known = (proteins.where("known").join(hits, ["genome_name", "protein_id"]).groupBy("species_dir", "sequence")
             .agg(F.min_by(F.struct(F.col("genome_name").alias("donor"), *ENRICH_FIELDS), F.struct("genome_name", "protein_id")).alias("hit")))
    return (proteins.where("NOT known").select("species_dir", "sequence", "genome_name", "protein_id").distinct()
            .join(known, ["species_dir", "sequence"]).select("genome_name", "protein_id", "hit.*").distinct())


def finder_batches(genomes: DataFrame, organisms: DataFrame, batches: int = 76, k: int = 5) -> DataFrame:
    """Work units of a gene-finder run, dealt to ``batches`` of about equal size.

    One row per genome of a file with a protein to annotate: the names of its
    input and result files, the organism to tell the tool, its ``residues``
    and its ``batch``.  All units of a genome are in one batch.  Genomes lie
    side by side on a line as long as all residues; a batch is an equal
    stretch of it and gets the genomes that begin there, so none exceeds its
    share by more than one genome.
    """
    length = F.coalesce(F.sum(F.length("sequence")), F.lit(0)).cast("long")
    units = (first_seen_chunk_scope(genomes, k).groupBy("genome_name", "file_path")
             .agg(F.min("chunk").alias("chunk"), length.alias("residues")))
    # Begin of each genome: residues of earlier slots, then of earlier genomes in its slot.
    sizes = units.groupBy("genome_name").agg(F.sum("residues").alias("size")).withColumn("slot", F.pmod(F.xxhash64("genome_name"), F.lit(4096)))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = sizes.groupBy("slot").agg(F.sum("size").alias("size"))
    slots = slots.select("slot", before(Window.orderBy("slot")).alias("start"), F.sum("size").over(Window.partitionBy()).alias("total"))
    begin = F.col("start") + before(Window.partitionBy("slot").orderBy("genome_name"))
    batch = F.least(F.floor(begin * batches / F.greatest("total", F.lit(1))), F.lit(batches - 1)).cast("int")
    dealt = sizes.join(slots, "slot").select("genome_name", batch.alias("batch"))

    names = organisms.select("species_dir", "tool_organism")
    folders = genomes.select("file_path", "species_dir").distinct().join(sized_broadcast(names), "species_dir", "left")
    unknown = F.raise_error(F.concat(F.lit("no organism is known for species folder "), F.col("species_dir"))).cast("string")
    name = F.concat(chunk_label("file_path", "chunk"), F.lit("_"), F.col("genome_name"), F.lit("_proteins.fasta"))
    return units.join(dealt, "genome_name").join(folders, "file_path").select(
        "genome_name", "file_path", name.alias("fasta_file"), F.coalesce("tool_organism", unknown).alias("tool_organism"),
        F.concat("genome_name", F.lit(RESULT_SUFFIX)).alias("result_file"), "residues", "batch")
