"""Coverage of an annotation run: expected genomes against hit result files.

Expected genomes are the distinct names of the genome table.  Result genomes
come from the result folder listing: files whose name ends in the result
suffix, the genome being the name with every suffix removed.  All reports
are anti/semi/outer joins on ``genome_name`` and small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annospark.functions.nested import paired_proteins
from annospark.functions.paths import is_result_name, last_part, parent_folder, result_genome
from annospark.operators.labels import first_labels
from annospark.operators.lookup import sized_broadcast
from annospark.schemas import DONE_STATUSES, NOT_FOUND, RESULT_SUFFIX


def result_manifest(listing: DataFrame) -> DataFrame:
    """Hit result files of a listing: ``file_path, folder, genome_name, size_bytes, empty``."""
    return (listing.where(is_result_name("file_path"))
            .select("file_path", parent_folder("file_path").alias("folder"),
                    result_genome("file_path").alias("genome_name"), "size_bytes",
                    (F.col("size_bytes") == 0).alias("empty")))


def expected_genomes(genomes: DataFrame) -> DataFrame:
    return genomes.select("genome_name").distinct()


def result_genomes(listing: DataFrame) -> DataFrame:
    """Per result genome: files, empty files, non-empty files."""
    return (result_manifest(listing).groupBy("genome_name")
            .agg(F.count("*").alias("files"),
                 F.count_if("empty").alias("empty_files"),
                 F.count_if(~F.col("empty")).alias("non_empty_files")))


def coverage_report(genomes: DataFrame, listing: DataFrame) -> DataFrame:
    """One row: expected, with_results, missing, unexpected, file counts, rates, complete."""
    e = expected_genomes(genomes).withColumn("in_e", F.lit(True))
    r = result_genomes(listing).withColumn("in_r", F.lit(True))
    j = e.join(r, "genome_name", "full_outer")
    in_e, in_r = F.col("in_e").isNotNull(), F.col("in_r").isNotNull()
    agg = j.agg(
        F.count_if(in_e).alias("expected"),
        F.count_if(in_r).alias("with_results"),
        F.count_if(in_e & ~in_r).alias("missing"),
        F.count_if(in_r & ~in_e).alias("unexpected"),
        F.coalesce(F.sum("empty_files"), F.lit(0)).cast("bigint").alias("empty_files"),
        F.coalesce(F.sum("non_empty_files"), F.lit(0)).cast("bigint").alias("non_empty_files"),
        F.count_if(in_e & (F.col("non_empty_files") > 0)).alias("covered"))
    exp = F.nullif(F.col("expected"), F.lit(0)).cast("double")
    return agg.select(
        "expected", "with_results", "missing", "unexpected", "empty_files", "non_empty_files",
        F.try_divide(100.0 * F.col("non_empty_files"), exp).alias("raw_rate"),
        F.try_divide(100.0 * F.col("covered"), exp).alias("rate"),
        (F.col("missing") == 0).alias("complete"))


def coverage_exit_code(report: DataFrame) -> int:
    """Exit code of a validation run: 0 when complete, else 2 (reads the one report row)."""
    row = report.select("complete").first()
    return 0 if row is not None and row["complete"] else 2


def missing_genomes(genomes: DataFrame, listing: DataFrame) -> DataFrame:
    """Expected genomes without a result, with their smallest species folder."""
    names = result_manifest(listing).select("genome_name").distinct()
    return (genomes.groupBy("genome_name").agg(F.min("species_dir").alias("species_dir"))
            .join(names, "genome_name", "left_anti"))


def unexpected_results(genomes: DataFrame, listing: DataFrame) -> DataFrame:
    """Result files whose genome is not expected."""
    return (result_manifest(listing)
            .join(expected_genomes(genomes), "genome_name", "left_anti")
            .select("file_path", "genome_name", "size_bytes"))


def processed_genomes(run_log: DataFrame) -> DataFrame:
    """Distinct genomes with a ``hits`` or ``no_hits`` row."""
    return run_log.where(F.col("status").isin(*DONE_STATUSES)).select("genome_name").distinct()


def processed_with_without_result(run_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Processed genomes split by whether a result file exists, with last status."""
    names = result_manifest(listing).select("genome_name").distinct().withColumn("has", F.lit(True))
    last = (run_log.groupBy("genome_name")
            .agg(F.max_by("status", F.struct("attempt", "run_id")).alias("last_status"),
                 F.count_if(F.col("status").isin(*DONE_STATUSES)).alias("done")))
    return (last.where(F.col("done") > 0).join(names, "genome_name", "left")
            .select("genome_name", F.col("has").isNotNull().alias("has_result"), "last_status"))


def completeness_verdict(genomes: DataFrame, listing: DataFrame, run_log: DataFrame) -> DataFrame:
    """One row: missing, processed_without_result, complete."""
    names = result_manifest(listing).select("genome_name").distinct()
    missing = expected_genomes(genomes).join(names, "genome_name", "left_anti").agg(F.count("*").alias("n"))
    unfiled = processed_genomes(run_log).join(names, "genome_name", "left_anti").agg(F.count("*").alias("n"))
    m, u = missing.scalar(), unfiled.scalar()
    return missing.select(m.alias("missing"), u.alias("processed_without_result"),
                          ((m == 0) & (u == 0)).alias("complete"))


def coverage_by_species(genomes: DataFrame, listing: DataFrame) -> DataFrame:
    """Per species folder: total, available (non-empty result), missing, empty only, percent."""
    r = result_genomes(listing)
    per = (genomes.select("species_dir", "genome_name").distinct()
           .join(r, "genome_name", "left"))
    agg = per.groupBy("species_dir").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("non_empty_files") > 0).alias("available"),
        F.count_if(F.col("files").isNull()).alias("missing"))
    return agg.select("species_dir", "total", "available", "missing",
                      (F.col("total") - F.col("available") - F.col("missing")).alias("empty_only"),
                      F.try_divide(100.0 * F.col("available"),
                                   F.nullif("total", F.lit(0)).cast("double")).alias("pct"))


def _top(df: DataFrame, name: str, k: int) -> DataFrame:
    """First ``k`` names in byte order, ranked, with how many more there are.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps k
    rows); the rank window then sees only those k rows.
    """
    names = df.select("genome_name").distinct()
    total = names.agg(F.count("*").alias("n"))
    top = names.orderBy(F.col("genome_name").cast("binary")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(name)).orderBy(F.col("genome_name").cast("binary"))))
    n_listed = F.count("*").over(Window.partitionBy(F.lit(name)))
    return ranked.select(F.lit(name).alias("list"), F.col("rank").cast("int"), "genome_name",
                         (total.scalar() - n_listed).alias("more"))


def missing_listing_top(genomes: DataFrame, listing: DataFrame, limits=(20, 10, 10)) -> DataFrame:
    """Report listing: first missing, unexpected and empty names, with how many more."""
    m = result_manifest(listing)
    names = m.select("genome_name").distinct()
    expected = expected_genomes(genomes)
    missing = expected.join(names, "genome_name", "left_anti")
    unexpected = names.join(expected, "genome_name", "left_anti")
    empty = m.where("empty").select("genome_name")
    return (_top(missing, "missing", limits[0])
            .unionByName(_top(unexpected, "unexpected", limits[1]))
            .unionByName(_top(empty, "empty", limits[2])))


def sample_result_files(listing: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` non-empty result files by name, then path, with size in KB."""
    m = (result_manifest(listing).where(~F.col("empty"))
         .select("file_path", last_part("file_path").alias("name"), "size_bytes"))
    order = [F.col("name").cast("binary"), F.col("file_path").cast("binary")]
    top = m.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int").alias("rank"),
                      "file_path", "name", (F.col("size_bytes") / 1024.0).alias("size_kb"))


def result_size_counts(listing: DataFrame) -> DataFrame:
    """One row: result files, empty, non-empty, total bytes."""
    m = result_manifest(listing)
    return m.agg(F.count("*").alias("files"), F.count_if("empty").alias("empty"),
                 F.count_if(~F.col("empty")).alias("non_empty"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def repair_targets(genomes: DataFrame, listing: DataFrame, organisms: DataFrame) -> DataFrame:
    """Per genome file holding missing genomes: folder, tool organism, sorted names.

    The organism table is a fixed species map (a dozen rows); it is
    broadcast after its size is checked.
    """
    names = result_manifest(listing).select("genome_name").distinct()
    missing = genomes.select("file_path", "species_dir", "genome_name").join(names, "genome_name", "left_anti")
    per_file = missing.groupBy("file_path").agg(
        F.min("species_dir").alias("species_dir"),
        F.array_sort(F.collect_set("genome_name")).alias("genomes"))
    orgs = sized_broadcast(organisms.select("species_dir", "tool_organism"))
    return (per_file.join(orgs, "species_dir", "left")
            .select("file_path", "species_dir", "tool_organism", "genomes",
                    F.size("genomes").alias("n")))


def repair_plan(genomes: DataFrame, listing: DataFrame, labels: DataFrame, organisms: DataFrame) -> DataFrame:
    """Genomes without a result file in each genome file: label verdict, organism and proteins to submit.

    Only genomes without results are checked, so labels of others change
    nothing.  Those with the ``correct`` label get their ``tool_organism`` and
    the number of distinct ``proteins`` that have a sequence; for ``wrong``
    and ``not_found`` ones they are null and 0.
    """
    done = listing.select(last_part("file_path").alias("_name")).distinct()
    name = F.concat("genome_name", F.lit(RESULT_SUFFIX))
    paired = F.filter(paired_proteins("protein_id", "protein_sequence"),
                      lambda x: x["protein_id"].isNotNull() & x["sequence"].isNotNull())
    ids = F.array_distinct(F.transform(paired, lambda x: x["protein_id"]))
    missing = (genomes.join(done, name == F.col("_name"), "left_anti")
               .select("genome_name", "file_path", "species_dir", ids.alias("ids"))
               .groupBy("genome_name", "file_path", "species_dir")
               .agg(F.size(F.array_distinct(F.flatten(F.collect_set("ids")))).cast("bigint").alias("n")))
    first = first_labels(labels).select("genome_name", F.col("species").alias("found"))
    verdict = (F.when(F.col("found").isNull(), "not_found")
               .when(F.col("found") == F.coalesce("label_species", "species_dir"), "correct").otherwise("wrong"))
    return (missing.join(first, "genome_name", "left").join(sized_broadcast(organisms), "species_dir", "left")
            .withColumn("verdict", verdict)
            .select("genome_name", "file_path", "species_dir", F.coalesce("found", F.lit(NOT_FOUND)).alias("label"), "verdict",
                    F.when(F.col("verdict") == "correct", F.col("tool_organism")).alias("tool_organism"),
                    F.when(F.col("verdict") == "correct", F.col("n")).otherwise(0).alias("proteins")))


def annotation_gaps(downstream: DataFrame, genomes: DataFrame, listing: DataFrame) -> DataFrame:
    """Per downstream file: its genomes that need the gene finder first, and the genome files holding them.

    Columns: ``file_path``, ``genomes`` (distinct names), ``to_annotate`` (those
    without a result file), ``source_files`` and ``unlocated`` (those of
    ``to_annotate`` in no genome file); all lists sorted, empty if nothing is left to do.
    """
    names = downstream.select("file_path", "genome_name").distinct()
    done = listing.select(last_part("file_path").alias("_name")).distinct()
    todo = names.join(done, F.concat("genome_name", F.lit(RESULT_SUFFIX)) == F.col("_name"), "left_anti")
    sources = genomes.select("genome_name", F.col("file_path").alias("source")).distinct()
    lists = {"to_annotate": F.col("genome_name"), "source_files": F.col("source"),
             "unlocated": F.when(F.col("source").isNull(), F.col("genome_name"))}
    gaps = (todo.join(sources, "genome_name", "left").groupBy("file_path")
            .agg(*[F.array_sort(F.collect_set(c)).alias(n) for n, c in lists.items()]))
    empty = F.array().cast("array<string>")
    return (names.groupBy("file_path").agg(F.count("*").alias("genomes")).join(gaps, "file_path", "left")
            .select("file_path", "genomes", *[F.coalesce(n, empty).alias(n) for n in lists]))


def genome_locations(genomes: DataFrame) -> DataFrame:
    """Per genome: sorted distinct files holding it and their number.

    One aggregation: ``collect_set`` drops row copies map-side, so a genome
    whose row is copied many times still sends each task's few file names.
    """
    return (genomes.groupBy("genome_name").agg(F.array_sort(F.collect_set("file_path")).alias("files"))
            .withColumn("n_files", F.size("files")))


def file_genome_counts(genomes: DataFrame) -> DataFrame:
    """Per file rows and distinct genomes, plus a whole-input row with null path."""
    per_file = genomes.groupBy("file_path").agg(
        F.count("*").alias("total_rows"), F.count_distinct("genome_name").alias("unique_genomes"))
    total = genomes.agg(F.lit(None).cast("string").alias("file_path"),
                        F.count("*").alias("total_rows"),
                        F.count_distinct("genome_name").alias("unique_genomes"))
    return per_file.unionByName(total)


def file_overlap(downstream: DataFrame, genomes: DataFrame) -> DataFrame:
    """Downstream file × genome file pairs sharing genomes, with counts and first match."""
    down = downstream.select(F.col("file_path").alias("down_file"), "genome_name").distinct()
    up = genomes.select(F.col("file_path").alias("up_file"), "genome_name").distinct()
    sizes = down.groupBy("down_file").agg(F.count("*").alias("down_genomes"))
    shared = (down.join(up, "genome_name", "inner")
              .groupBy("down_file", "up_file").agg(F.count("*").alias("shared")))
    first = shared.groupBy("down_file").agg(F.min("up_file").alias("first_up"))
    return (shared.join(sizes, "down_file", "inner").join(first, "down_file", "inner")
            .select("down_file", "up_file", "shared", "down_genomes",
                    (100.0 * F.col("shared") / F.col("down_genomes")).alias("pct"),
                    (F.col("up_file") == F.col("first_up")).alias("first_match")))


def genome_name_set(genomes: DataFrame, downstream: DataFrame) -> DataFrame:
    """Union of genome names of both tables with membership flags."""
    a = genomes.select("genome_name").distinct().withColumn("a", F.lit(True))
    b = downstream.select("genome_name").distinct().withColumn("b", F.lit(True))
    return (a.join(b, "genome_name", "full_outer")
            .select("genome_name", F.col("a").isNotNull().alias("in_assemblies"),
                    F.col("b").isNotNull().alias("in_annotated")))
