"""Hit files: from text lines to the canonical typed hit table.

Input is a DataFrame of ``(file_path, line_no, line)``, one row per line of a
tab-separated hit file (see :func:`annospark.sources.files.read_hit_files`).
Line 1 of each file is its header, in either of two spellings; the header
decides which field of every later line holds which attribute.

Plan shape: the header rows (one per file) become a struct of field
positions, joined to the body lines on the file.  The header side is one
row per file; the planner broadcasts it when its size is known to be small
and otherwise sort-merge joins, with AQE splitting skewed partitions.
Expressions are written as SQL text, so building a plan takes a few calls
to the JVM instead of hundreds; Catalyst sees the same expression trees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annospark.functions.paths import in_result_folder, is_result_name, result_genome
from annospark.schemas import (
    ENRICH_FIELDS, HEADER_RENAMES, HIT_FIELDS, NA, RAW_HIT_HEADER, RERUN_FOLDER, RESULT_FOLDER,
)

HIT_COLUMNS = [name for name, _, _, _ in HIT_FIELDS]

_FIELDS_SQL = r"split(regexp_replace({line}, '\r$', ''), '\t', -1)"


def _fields(line: str) -> Column:
    """Tab-separated fields of column ``line`` without one trailing carriage return."""
    return F.expr(_FIELDS_SQL.format(line=line))


def _position_sql(header: str, raw: str, renamed: str) -> str:
    """1-based position of a column in the header (either spelling), else null."""
    return (f"coalesce(nullif(cast(array_position({header}, '{raw}') AS int), 0), "
            f"nullif(cast(array_position({header}, '{renamed}') AS int), 0))")


def _header_positions(header: str) -> Column:
    """Struct of the field position of every canonical attribute in ``header``."""
    parts = ", ".join(f"'{name}', {_position_sql(header, raw, ren)}" for name, raw, ren, _ in HIT_FIELDS)
    return F.expr(f"named_struct({parts})")


def _typed_values(wanted) -> list[Column]:
    """Attribute columns from fields ``f`` at positions ``ix``; ``NA``, empty or absent is null."""
    cols = []
    for name, _, _, dtype in wanted:
        v = f"nullif(nullif(try_element_at(f, ix.{name}), '{NA}'), '')"
        if dtype.typeName() != "string":
            v = f"try_cast({v} AS {dtype.simpleString()})"
        cols.append(F.expr(v).alias(name))
    return cols


def result_lines(lines: DataFrame, folder: str = RESULT_FOLDER) -> DataFrame:
    """Lines of hit files named ``<genome>_amr_results.tsv`` directly in ``folder``."""
    keep = is_result_name("file_path") & in_result_folder("file_path", folder)
    return lines.where(keep).withColumn("genome_name", result_genome("file_path"))


def hit_file_headers(lines: DataFrame, folder: str = RESULT_FOLDER) -> DataFrame:
    """One row per hit file: ``genome_name, source_path, header, ix, accepted``.

    ``ix`` is a struct with the 1-based field position of every canonical
    attribute (null when the header lacks it); ``accepted`` is false for
    files whose header has no protein id column.
    """
    keep = is_result_name("file_path") & in_result_folder("file_path", folder) & (F.col("line_no") == 1)
    header = _FIELDS_SQL.format(line="line")
    return lines.where(keep).select(
        result_genome("file_path").alias("genome_name"), F.col("file_path").alias("source_path"),
        F.expr(header).alias("header"), _header_positions(header).alias("ix"),
        F.expr(f"{_position_sql(header, 'Protein id', 'protein_id')} IS NOT NULL").alias("accepted"))


def _parse(lines: DataFrame, folder: str, fields: list[str] | None) -> tuple[DataFrame, DataFrame]:
    """(accepted headers, typed hits) from one set of lines."""
    wanted = [f for f in HIT_FIELDS if fields is None or f[0] in fields]
    heads = hit_file_headers(lines, folder).where("accepted").select("genome_name", "source_path", "ix")
    keep = is_result_name("file_path") & in_result_folder("file_path", folder) & (F.col("line_no") > 1)
    body = lines.where(keep).select(F.col("file_path").alias("source_path"),
                                    F.col("line_no").cast("int").alias("hit_ord"), _fields("line").alias("f"))
    joined = body.join(heads, "source_path", "inner")
    return heads, joined.select("genome_name", "source_path", "hit_ord", *_typed_values(wanted))


def parse_hits(lines: DataFrame, folder: str = RESULT_FOLDER,
               fields: list[str] | None = None) -> DataFrame:
    """The canonical hit table.

    One row per hit line of an accepted file: ``genome_name, source_path,
    hit_ord`` (the line number) and the canonical attributes (all, or the
    ``fields`` asked for).  Values keep their case and spaces; ``NA`` and
    empty fields are null; ``pct_identity_to_reference`` is a double (null
    when it does not parse).  Header-only files give no rows; files without
    a protein id column are rejected whole.
    """
    return _parse(lines, folder, fields)[1]


def parse_hit_texts(texts: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The canonical hit table from whole hit files ``(file_path, text)``.

    Each row holds one file, so the header is read in the same row as the
    hit lines and no join is needed (used for file streams).  The genome is
    the file name without the result suffix; rows and values follow
    :func:`parse_hits`.
    """
    wanted = [f for f in HIT_FIELDS if fields is None or f[0] in fields]
    staged = texts.select(
        result_genome("file_path").alias("genome_name"), F.col("file_path").alias("source_path"),
        F.expr(r"split(regexp_replace(text, '\n\\z', ''), '\n', -1)").alias("lines"))
    staged = staged.withColumn("ix", _header_positions(_FIELDS_SQL.format(line="lines[0]")))
    body = (staged.where(F.col("ix.protein_id").isNotNull())
            .select("genome_name", "source_path", "ix",
                    F.expr("posexplode(slice(lines, 2, greatest(size(lines) - 1, 0))) AS (pos, line)"))
            .select("genome_name", "source_path", "ix", (F.col("pos") + 2).cast("int").alias("hit_ord"),
                    _fields("line").alias("f")))
    return body.select("genome_name", "source_path", "hit_ord", *_typed_values(wanted))


def hit_file_genomes(lines: DataFrame, folder: str = RESULT_FOLDER) -> DataFrame:
    """Distinct genome names that have an accepted hit file."""
    return hit_file_headers(lines, folder).where("accepted").select("genome_name").distinct()


def keep_hit(hits: DataFrame, rule: str = "last", fields: list[str] | None = None) -> DataFrame:
    """One hit per ``(genome_name, protein_id)``.

    ``rule='last'`` keeps the hit with the largest hit order, ``'first'`` the
    smallest; the whole winning row is kept, nulls included.  Ties between
    two files of one genome are broken by the source path.  Hits without a
    protein id are left out.  This is a hash aggregation, so repeated
    proteins are combined before any shuffle.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be 'first' or 'last', not {rule!r}")
    attrs = [c for c in HIT_COLUMNS if c != "protein_id" and c in hits.columns
             and (fields is None or c in fields)]
    order = F.struct("hit_ord", "source_path")
    row = F.struct("hit_ord", *attrs)
    pick = F.max_by(row, order) if rule == "last" else F.min_by(row, order)
    return (hits.where(F.col("protein_id").isNotNull())
            .groupBy("genome_name", "protein_id").agg(pick.alias("w"))
            .select("genome_name", "protein_id", "w.*"))


def hit_maps(lines: DataFrame, rule: str = "last", folder: str = RESULT_FOLDER) -> DataFrame:
    """Per genome with an accepted hit file: its winning hits as a map.

    Returns ``genome_name, hit_map, hit_proteins`` where ``hit_map`` maps
    protein id to a struct of the seven enrichment attributes and
    ``hit_proteins`` is the number of distinct non-null hit protein ids.
    Header-only files give an empty map.

    Plan: the winner per ``(genome, protein)`` is picked first by a hash
    aggregation (largest hit order for ``last``, smallest for ``first``,
    ties by source path), which combines repeated hit lines map-side; only
    the winners are then gathered per genome, so a genome's map never holds
    more entries than it has distinct hit proteins.

    ``lines`` may also be a stored hit table (see :func:`parse_hits`), which
    saves the parsing.  It has no rows for files without hits, so their
    genomes count as having no hit file.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be 'first' or 'last', not {rule!r}")
    if "hit_ord" in lines.columns:
        heads, hits = lines.select("genome_name").distinct(), lines
    else:
        heads, hits = _parse(lines, folder, ["protein_id"] + ENRICH_FIELDS)
    winners = keep_hit(hits, rule, ENRICH_FIELDS).select(
        "genome_name", F.struct("protein_id", F.struct(*ENRICH_FIELDS).alias("hit")).alias("e"))
    # One null entry per accepted file keeps genomes whose files hold no hit line.
    files = heads.select("genome_name", F.lit(None).cast(winners.schema["e"].dataType).alias("e"))
    per_genome = (winners.unionByName(files).groupBy("genome_name")
                  .agg(F.map_from_entries(F.collect_list("e")).alias("hit_map")))
    return per_genome.withColumn("hit_proteins", F.size("hit_map").cast("bigint"))


def rerun_differences(lines: DataFrame, original: str = RESULT_FOLDER,
                      rerun: str = RERUN_FOLDER) -> DataFrame:
    """Per genome with an accepted hit file in both folders: how the rerun differs.

    Each folder's hits are reduced to the last hit per protein (as the
    positional enrichment does); the two winner sets are full-outer-joined
    on ``(genome, protein)``.  Columns: ``genome_name``, ``original_lines``,
    ``rerun_lines`` (hit lines after the header), ``only_original``,
    ``only_rerun`` (proteins hit in one folder only), ``symbol_changed``
    (proteins whose winning symbol differs, null-safe) and ``same``.
    """
    fields = ["protein_id", "element_symbol"]
    sides = {}
    for tag, folder in (("o", original), ("r", rerun)):
        heads, hits = _parse(lines, folder, fields)
        sides[tag] = (heads.select("genome_name").distinct(),
                      hits.groupBy("genome_name").agg(F.count("*").alias(f"{tag}_lines")),
                      keep_hit(hits, "last", ["element_symbol"]).select(
                          "genome_name", "protein_id", F.col("element_symbol").alias(f"{tag}_sym"),
                          F.lit(True).alias(tag)))
    both = sides["o"][0].join(sides["r"][0], "genome_name", "inner")
    pairs = (sides["o"][2].join(both, "genome_name", "left_semi")
             .join(sides["r"][2].join(both, "genome_name", "left_semi"), ["genome_name", "protein_id"], "full"))
    per = pairs.groupBy("genome_name").agg(
        F.count_if(F.col("o").isNotNull() & F.col("r").isNull()).alias("only_original"),
        F.count_if(F.col("r").isNotNull() & F.col("o").isNull()).alias("only_rerun"),
        F.count_if(F.col("o").isNotNull() & F.col("r").isNotNull()
                   & ~F.col("o_sym").eqNullSafe(F.col("r_sym"))).alias("symbol_changed"))
    zero = F.lit(0).cast("bigint")
    out = (both.join(sides["o"][1], "genome_name", "left").join(sides["r"][1], "genome_name", "left")
           .join(per, "genome_name", "left")
           .select("genome_name",
                   *[F.coalesce(c, zero).cast("bigint").alias(name) for c, name in (
                       ("o_lines", "original_lines"), ("r_lines", "rerun_lines"),
                       ("only_original", "only_original"), ("only_rerun", "only_rerun"),
                       ("symbol_changed", "symbol_changed"))]))
    return out.withColumn("same", (F.col("only_original") + F.col("only_rerun") + F.col("symbol_changed")) == 0)


def hit_file_choice(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per genome: which of its hit files, original or rerun, counts.

    The file written last wins as a whole; unlisted files are the oldest,
    and ties go to the rerun folder, then to the larger path.  A file without
    a protein id column can't win.  Columns: ``genome_name``, ``winner``
    (path, or null), ``rerun_wins``, ``hits`` (its lines after the header),
    ``others`` (sorted paths) and ``rerun`` (whether a rerun file exists).
    """
    rerun = in_result_folder("file_path", RERUN_FOLDER)
    header = _FIELDS_SQL.format(line="line")
    accepted = F.expr(f"line_no = 1 AND {_position_sql(header, 'Protein id', 'protein_id')} IS NOT NULL")
    files = (lines.where(is_result_name("file_path") & (in_result_folder("file_path") | rerun))
             .groupBy("file_path").agg(F.max(accepted).alias("accepted"), F.count_if(F.col("line_no") > 1).alias("hits")))
    times = listing.groupBy("file_path").agg(F.max("modified_at").alias("at"))
    rank = F.struct(F.col("at").isNotNull().alias("listed"), "at", "rerun", "file_path", "hits")
    return (files.join(times, "file_path", "left").withColumn("rerun", rerun)
            .groupBy(result_genome("file_path").alias("genome_name"))
            .agg(F.max(F.when(F.col("accepted"), rank)).alias("w"), F.collect_set("file_path").alias("files"),
                 F.max("rerun").alias("rerun"))
            .select("genome_name", F.col("w.file_path").alias("winner"),
                    F.coalesce("w.rerun", F.lit(False)).alias("rerun_wins"),
                    F.coalesce("w.hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.array_sort(F.array_except("files", F.array("w.file_path"))).alias("others"), "rerun"))


def preferred_hits(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """The canonical hit table of all genomes, from each genome's winning file only (see :func:`hit_file_choice`)."""
    won = hit_file_choice(lines, listing).select(F.col("winner").alias("file_path"))
    kept = lines.join(won, "file_path", "left_semi")
    return parse_hits(kept).unionByName(parse_hits(kept, RERUN_FOLDER))


def validate_hit_files(lines: DataFrame) -> DataFrame:
    """Per hit file (any folder): header kind, column count, bad lines, missing names.

    ``header_kind`` is ``raw`` (has ``Protein id``), ``renamed`` (has
    ``protein_id``) or ``unknown``; ``bad_lines`` are later lines whose field
    count differs from the header's; ``missing`` lists the expected column
    names (in either spelling) absent from the header, sorted; ``status`` is
    ``rejected`` for an unknown header, ``header_only`` without hit lines,
    else ``ok``.  A header line that is missing counts as unknown.
    """
    per_line = (lines.select("file_path", "line_no", _fields("line").alias("f"))
                .withColumn("w", F.size("f")))
    heads = per_line.where(F.col("line_no") == 1).select("file_path", F.col("f").alias("header"))
    body = (per_line.where(F.col("line_no") > 1).join(heads.select("file_path", F.size("header").alias("hw")),
                                                     "file_path", "left")
            .groupBy("file_path").agg(
                F.count("*").alias("hit_lines"),
                F.count_if(F.col("hw").isNull() | (F.col("w") != F.col("hw"))).alias("bad_lines")))
    files = lines.select("file_path").distinct()
    expected = F.array(*[F.array(F.lit(raw), F.lit(HEADER_RENAMES.get(raw, raw))) for raw in RAW_HIT_HEADER])
    kind = (F.when(F.array_contains("header", "Protein id"), F.lit("raw"))
            .when(F.array_contains("header", "protein_id"), F.lit("renamed"))
            .otherwise(F.lit("unknown")))
    missing = F.array_sort(F.transform(
        F.filter(expected, lambda pair: ~F.arrays_overlap(pair, F.coalesce(F.col("header"), F.array().cast("array<string>")))),
        lambda pair: pair[0]))
    out = (files.join(heads, "file_path", "left").join(body, "file_path", "left")
           .select("file_path",
                   F.coalesce(kind, F.lit("unknown")).alias("header_kind"),
                   F.coalesce(F.size("header"), F.lit(0)).alias("columns"),
                   F.coalesce("hit_lines", F.lit(0)).cast("bigint").alias("hit_lines"),
                   F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
                   missing.alias("missing")))
    status = (F.when(F.col("header_kind") == "unknown", F.lit("rejected"))
              .when(F.col("hit_lines") == 0, F.lit("header_only"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines to keep out of the hit table: all lines of rejected files and bad lines."""
    report = validate_hit_files(lines).select("file_path", "status", "columns")
    per_line = lines.join(report, "file_path", "inner")
    bad = ((F.col("status") == "rejected")
           | ((F.col("line_no") > 1) & (F.size(_fields("line")) != F.col("columns"))))
    return (per_line.where(bad)
            .select("file_path", "line_no", "line",
                    F.when(F.col("status") == "rejected", F.lit("rejected_file"))
                    .otherwise(F.lit("field_count")).alias("reason")))
