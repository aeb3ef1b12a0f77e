"""Species labels: first label per genome and agreement with the folder's species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.operators.lookup import sized_broadcast
from annospark.schemas import NOT_FOUND


def first_labels(labels: DataFrame) -> DataFrame:
    """Per labelled genome: species of its smallest ``line_no`` row, rows, conflicting.

    Values are kept as stored (case and spaces).  ``conflicting`` is true
    when the genome's rows hold more than one distinct species text.
    A label table without a species column gives an empty result.
    """
    if "species" not in labels.columns:
        return labels.sparkSession.createDataFrame(
            [], "genome_name string, species string, rows bigint, conflicting boolean")
    return labels.groupBy("genome_name").agg(
        F.min_by("species", "line_no").alias("species"),
        F.count("*").alias("rows"),
        (F.min("species") != F.max("species")).alias("conflicting"))


def label_lookup(genomes: DataFrame, labels: DataFrame) -> DataFrame:
    """Species label of every expected genome, ``NOT_FOUND`` when unlabelled."""
    first = first_labels(labels)
    return (genomes.select("genome_name").distinct().join(first, "genome_name", "left")
            .select("genome_name", F.coalesce("species", F.lit(NOT_FOUND)).alias("species"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("label_rows")))


def species_check(genomes: DataFrame, labels: DataFrame, organisms: DataFrame) -> DataFrame:
    """Per distinct ``(genome_name, species_dir)``: label, expected label, verdict, files.

    The expected label is the organism map's spelling for the folder, or the
    folder name itself.  ``verdict`` is ``correct``, ``not_found`` or
    ``wrong`` (exact text comparison).  ``files`` are the sorted distinct
    genome files holding the genome under that folder.
    """
    first = first_labels(labels).select("genome_name", F.col("species").alias("label"))
    pairs = (genomes.groupBy("genome_name", "species_dir")
             .agg(F.array_sort(F.collect_set("file_path")).alias("files")))
    orgs = sized_broadcast(organisms.select("species_dir", "label_species"))
    j = pairs.join(first, "genome_name", "left").join(orgs, "species_dir", "left")
    label = F.coalesce("label", F.lit(NOT_FOUND))
    expected = F.coalesce("label_species", "species_dir")
    verdict = (F.when(label == expected, F.lit("correct"))
               .when(label == F.lit(NOT_FOUND), F.lit("not_found"))
               .otherwise(F.lit("wrong")))
    return j.select("genome_name", "species_dir", label.alias("label"),
                    expected.alias("expected_label"), verdict.alias("verdict"), "files")


def wrong_species_breakdown(checked: DataFrame) -> DataFrame:
    """Count of wrongly labelled genomes per ``(species_dir, label)``."""
    return (checked.where(F.col("verdict") == "wrong")
            .groupBy("species_dir", "label").agg(F.count("*").alias("genomes")))
