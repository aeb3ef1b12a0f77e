"""Hit attributes joined onto genome rows and onto the long protein table.

Positional enrichment keeps each downstream genome row whole: the genome's
winning hits are folded into one ``map<protein_id, struct>`` per genome
(bounded by the genome's own protein list) and joined on ``genome_name``;
the seven arrays are then built with a single ``transform`` over the flat
list.  The wide genome rows are never exploded, and AQE broadcasts the map
side when it is small at run time.

Row-level enrichment joins the long protein table with the winning hit of
each ``(genome_name, protein_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annospark.functions.nested import downstream_flat_ids, flat_id_count
from annospark.operators.hits import hit_file_genomes, hit_maps, keep_hit, parse_hits, result_lines
from annospark.schemas import EARLIER_ENRICH_COLUMNS, ENRICH_FIELDS, ROWWISE_NAMES


def _non_null(array_col: str) -> Column:
    """Number of non-null elements of an array column."""
    return F.expr(f"size(filter({array_col}, x -> x IS NOT NULL))")


def with_hit_arrays(genomes: DataFrame, lines: DataFrame | None, rule: str = "last",
                    keep_columns: bool = True, missing: str = "null",
                    maps: DataFrame | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Genome rows with the flat list, the seven hit arrays and helper columns.

    Earlier annotation columns are dropped first.  Adds
    ``protein_id_flattened`` (the flat list used), the seven arrays (null
    where no hit; all null for genomes without a hit file), ``has_hit_file``
    and ``hit_proteins``.  With ``keep_columns`` every other input column
    passes through unchanged.  ``missing`` decides what a genome without a
    hit file gets: ``null`` arrays, or ``error`` to fail the job naming it.
    ``maps`` are hit maps built before (see :func:`hit_maps`); without them
    they are built from ``lines``.  Columns of the maps named in ``carried``
    are added too.
    """
    if missing not in ("null", "error"):
        raise ValueError("missing must be 'null' or 'error'")
    base = genomes.drop(*[c for c in EARLIER_ENRICH_COLUMNS if c in genomes.columns])
    flat = downstream_flat_ids(base)
    if maps is None:
        maps = hit_maps(lines, rule)
    others = [c for c in base.columns if c != "protein_id_flattened"] if keep_columns \
        else ["genome_name", "file_path"]
    staged = (base.select(*others, flat.alias("protein_id_flattened"))
              .join(maps, "genome_name", "left")
              .withColumn("h", F.expr("transform(protein_id_flattened, p -> try_element_at(hit_map, p))")))
    if missing == "error":
        staged = staged.withColumn("h", F.when(F.col("hit_map").isNotNull(), F.col("h")).otherwise(
            F.raise_error(F.concat(F.lit("no hit file for genome "), F.col("genome_name")))))
    arrays = [F.col("h")[name].alias(name) for name in ENRICH_FIELDS]
    return staged.select(*others, "protein_id_flattened", *arrays,
                         F.col("hit_map").isNotNull().alias("has_hit_file"),
                         F.coalesce("hit_proteins", F.lit(0)).alias("hit_proteins"),
                         _non_null("h").alias("matched"), *carried)


def enrich_genomes(genomes: DataFrame, lines: DataFrame, rule: str = "last") -> DataFrame:
    """Positional enrichment, the output columns only."""
    out = with_hit_arrays(genomes, lines, rule, keep_columns=False)
    return out.select("genome_name", "file_path", "protein_id_flattened", *ENRICH_FIELDS)


def check_enriched_columns(df: DataFrame) -> list[str]:
    """Names of the seven hit array columns missing from an enriched table (empty when complete)."""
    return [c for c in ENRICH_FIELDS if c not in df.columns]


def match_counts(genomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per downstream genome: positions, matched positions, non-null symbols, hit file."""
    e = with_hit_arrays(genomes, lines, "last", keep_columns=False)
    return e.select("genome_name", F.size("protein_id_flattened").alias("positions"),
                    F.col("matched").cast("int"),
                    _non_null("element_symbol").alias("non_null_symbols"),
                    "has_hit_file")


def array_length_check(genomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per genome: flat length, nested id count and whether all seven arrays fit."""
    e = with_hit_arrays(genomes, lines, "last", keep_columns=True)
    flat_len = F.size("protein_id_flattened")
    ok = F.lit(True)
    for name in ENRICH_FIELDS:
        ok = ok & (F.coalesce(F.size(name), F.lit(-1)) == flat_len)
    nested = flat_id_count("protein_id") if "protein_id" in e.columns else F.lit(0)
    return e.select("genome_name", flat_len.alias("flat_length"),
                    nested.cast("int").alias("nested_count"), ok.alias("ok"))


def hit_count_check(genomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per genome with a hit file: non-null symbols against distinct hit proteins.

    ``status`` is ``ok`` when equal, ``over`` when symbols exceed the hit
    proteins (a repeated protein counts at each position), else ``under``.
    """
    e = with_hit_arrays(genomes, lines, "last", keep_columns=False).where("has_hit_file")
    symbols = _non_null("element_symbol")
    out = e.select("genome_name", "file_path", symbols.alias("symbols"),
                   F.col("hit_proteins").cast("int").alias("hit_proteins"))
    status = (F.when(F.col("symbols") == F.col("hit_proteins"), F.lit("ok"))
              .when(F.col("symbols") > F.col("hit_proteins"), F.lit("over"))
              .otherwise(F.lit("under")))
    return out.withColumn("status", status)


def file_status(genomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per downstream file: genomes, failing genomes, passed (no failing genome).

    A genome passes when it has a hit file and its hit count check is ``ok``.
    """
    e = with_hit_arrays(genomes, lines, "last", keep_columns=False)
    symbols = _non_null("element_symbol")
    passes = F.col("has_hit_file") & (symbols == F.col("hit_proteins"))
    return (e.groupBy("file_path")
            .agg(F.count("*").alias("genomes"), F.count_if(~passes).alias("failing"))
            .withColumn("passed", F.col("failing") == 0))


def quarantined_genomes(genomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Downstream genomes that fail the hit count check, each judged alone, with the first ``reason`` that fits.

    ``no_hit_file``; ``no_protein_column``, if the file's header has none;
    ``under`` or ``over``, if fewer or more positions have a symbol than proteins have a hit.
    """
    files = result_lines(lines).select("genome_name", F.lit(True).alias("has_lines")).distinct()
    e = with_hit_arrays(genomes, lines, "last", keep_columns=False).join(files, "genome_name", "left")
    symbols = F.when(F.col("has_hit_file"), _non_null("element_symbol")).otherwise(0)
    reason = (F.when(F.col("has_lines").isNull(), "no_hit_file").when(~F.col("has_hit_file"), "no_protein_column")
              .when(symbols < F.col("hit_proteins"), "under").when(symbols > F.col("hit_proteins"), "over"))
    return e.select("genome_name", "file_path", reason.alias("reason"), symbols.alias("symbols"),
                    F.col("hit_proteins").cast("int").alias("hit_proteins")).where("reason IS NOT NULL")


def resistance_islands(genomes: DataFrame, lines: DataFrame, gap: int = 5) -> DataFrame:
    """Stretches of a contig with two or more resistance genes and at most ``gap`` other genes between neighbours.

    A gene counts if its genome's last hit for it is of type ``AMR``.  One row
    per island: contig and 0-based positions of its outermost resistance genes,
    their number, their ``symbols`` in gene order and the sorted ``classes``.
    Everything is found within the genome's row.
    """
    contigs = genomes.select("genome_name", "protein_id").join(hit_maps(lines, "last"), "genome_name").select(
        "genome_name", "hit_map", F.posexplode("protein_id").alias("contig_index", "ids"))
    genes = contigs.select("genome_name", "contig_index", F.expr(
        "filter(transform(ids, (p, i) -> named_struct('at', i, 'hit', try_element_at(hit_map, p))), g -> g.hit.amr_type = 'AMR')").alias("genes"))
    starts = genes.where("size(genes) > 1").withColumn("starts", F.expr(
        f"transform(filter(genes, (g, i) -> CASE WHEN i = 0 THEN true ELSE g.at - element_at(genes, i).at > {gap + 1} END), g -> g.at)"))
    islands = starts.select("genome_name", "contig_index", F.explode(F.expr(
        "transform(starts, (s, i) -> filter(genes, g -> g.at >= s AND g.at < coalesce(get(starts, i + 1), 2147483647)))")).alias("g"))
    classes = F.array_sort(F.array_distinct(F.array_compact(F.col("g.hit.amr_class"))))
    return islands.where("size(g) > 1").select(
        "genome_name", "contig_index", F.expr("g[0].at").alias("first_gene"), F.element_at("g", -1)["at"].alias("last_gene"),
        F.size("g").alias("genes"), F.col("g.hit.element_symbol").alias("symbols"), classes.alias("classes"))


def first_hit_sample(genomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per genome: the first flat position with a non-null enriched symbol."""
    e = with_hit_arrays(genomes, lines, "last", keep_columns=False)
    first = F.expr("array_position(transform(element_symbol, x -> x IS NOT NULL), true)")
    hit = e.select("genome_name", "protein_id_flattened", "element_symbol", "amr_class",
                   first.cast("int").alias("p1")).where(F.col("p1") > 0)
    return hit.select("genome_name", (F.col("p1") - 1).alias("pos"),
                      F.element_at("protein_id_flattened", F.col("p1")).alias("protein_id"),
                      F.element_at("element_symbol", F.col("p1")).alias("element_symbol"),
                      F.element_at("amr_class", F.col("p1")).alias("amr_class"))


def enriched_hits_long(genomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Positional enrichment in long form: one row per genome and flat position."""
    base = genomes.select("genome_name", downstream_flat_ids(genomes).alias("flat"))
    maps = hit_maps(lines, "last")
    j = base.join(maps, "genome_name", "left")
    cells = F.expr("transform(flat, p -> named_struct('protein_id', p, 'hit', try_element_at(hit_map, p)))")
    return (j.select("genome_name", F.posexplode(cells).alias("pos", "c"))
            .select("genome_name", F.col("pos").cast("int"), "c.protein_id",
                    F.col("c.hit.element_symbol").alias("element_symbol"),
                    F.col("c.hit.amr_class").alias("amr_class"),
                    F.col("c.hit.pct_identity_to_reference").alias("pct_identity_to_reference")))


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail early, when the plan is built, if a required column is absent."""
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise ValueError(f"required column(s) missing: {', '.join(absent)}; "
                         f"available: {', '.join(df.columns)}")


def enrich_proteins(proteins: DataFrame, lines: DataFrame, rule: str = "first") -> DataFrame:
    """Row-level enrichment of the long protein table (first hit wins by default).

    One output row per input row, repeated rows kept; no match gives nulls.
    Output names follow the lower-case naming (``type``, ``class`` ...).
    """
    require_columns(proteins, "genome_name", "protein_id")
    fields = list(ROWWISE_NAMES)
    kept = keep_hit(parse_hits(lines, fields=["protein_id"] + fields), rule, fields)
    joined = proteins.join(kept, ["genome_name", "protein_id"], "left")
    extra = [c for c in ("protein_index",) if c in proteins.columns]
    return joined.select("genome_name", *extra, "protein_id",
                         *[F.col(src).alias(dst) for src, dst in ROWWISE_NAMES.items()])


def match_rate(proteins: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of protein rows matched by a hit, and genomes without a hit file."""
    require_columns(proteins, "genome_name", "protein_id")
    hit_pairs = (parse_hits(lines, fields=["protein_id"]).where(F.col("protein_id").isNotNull())
                 .select("genome_name", "protein_id").distinct().withColumn("m", F.lit(True)))
    files = hit_file_genomes(lines).withColumn("f", F.lit(True))
    rows = (proteins.select("genome_name", "protein_id")
            .join(hit_pairs, ["genome_name", "protein_id"], "left")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("m").isNotNull()).alias("matched")))
    without = (proteins.select("genome_name").distinct().join(files, "genome_name", "left_anti")
               .agg(F.count("*").alias("genomes_without_file")))
    return rows.select(
        "rows", "matched",
        F.try_divide(F.col("matched").cast("double"), F.nullif("rows", F.lit(0))).alias("match_rate"),
        without.scalar().alias("genomes_without_file"))


def unmatched_hit_pairs(proteins: DataFrame, lines: DataFrame) -> DataFrame:
    """Protein occurrences without a hit, for genomes that have a hit file.

    Occurrences are counted with partial aggregation before the joins, so the
    join sides are one row per distinct pair.
    """
    hit_pairs = (parse_hits(lines, fields=["protein_id"]).where(F.col("protein_id").isNotNull())
                 .select("genome_name", "protein_id").distinct())
    files = hit_file_genomes(lines)
    pairs = proteins.groupBy("genome_name", "protein_id").agg(F.count("*").alias("occurrences"))
    return (pairs.join(files, "genome_name", "left_semi")
            .join(hit_pairs, ["genome_name", "protein_id"], "left_anti"))


def long_table_consistency(proteins: DataFrame, genomes: DataFrame) -> DataFrame:
    """Long protein table against each downstream genome's flat list.

    Per distinct genome of the long table: flat length (0 if the genome is
    not downstream), rows, distinct positions, mismatched positions (id
    differs from the flat id there, or the position is outside the list),
    repeated rows and ``ok``.  Positions are first folded per
    ``(genome, position)``; both aggregations reuse the join's partitioning.
    """
    flat = genomes.select("genome_name", downstream_flat_ids(genomes).alias("flat"))
    j = proteins.select("genome_name", "protein_id", "protein_index").join(flat, "genome_name", "left")
    size = F.coalesce(F.size("flat"), F.lit(0))
    at = F.try_element_at(F.col("flat"), F.col("protein_index") + 1)
    inside = (F.col("protein_index") >= 0) & (F.col("protein_index") < size)
    bad = ~inside | ~F.col("protein_id").eqNullSafe(at)
    per_pos = (j.select("genome_name", "protein_index", size.alias("flat_len"), bad.alias("bad"))
               .groupBy("genome_name", "protein_index")
               .agg(F.count("*").alias("n"), F.max("bad").alias("bad"), F.max("flat_len").alias("flat_len")))
    out = per_pos.groupBy("genome_name").agg(
        F.max("flat_len").cast("int").alias("flat"),
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_positions"),
        F.count_if("bad").alias("mismatched"))
    return out.select("genome_name", "flat", "rows", "distinct_positions", "mismatched",
                      (F.col("rows") - F.col("distinct_positions")).alias("repeated"),
                      ((F.col("flat") == F.col("distinct_positions")) & (F.col("mismatched") == 0)).alias("ok"))
