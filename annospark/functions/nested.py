"""Expressions over nested ``array<array<string>>`` protein lists.

A genome row holds one list per contig, each a list of protein ids (and the
same shape for sequences).  The flat order is contig order then gene order;
null contigs are skipped and a null list is empty.  Everything here is a
higher-order array function evaluated inside one row, so no shuffle is
involved.  Expressions are built as SQL text over column names (one call to
the JVM per expression).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def flat_ids_sql(nested: str) -> str:
    return (f"coalesce(flatten(filter({_name(nested)}, c -> c IS NOT NULL)), "
            f"cast(array() AS array<string>))")


def flat_ids(nested: str) -> Column:
    """Contigs concatenated in order, null contigs skipped, null list empty."""
    return F.expr(flat_ids_sql(nested))


def flat_id_count(nested: str) -> Column:
    """Number of ids over non-null contigs (0 for a null list)."""
    return F.expr(f"size({flat_ids_sql(nested)})")


def contig_count(nested: str) -> Column:
    """Entries of the nested list, empty and null contigs included; 0 if null."""
    return F.expr(f"coalesce(size({_name(nested)}), 0)")


def null_contig_count(nested: str) -> Column:
    """Null entries of the nested list."""
    return F.expr(f"coalesce(size(filter({_name(nested)}, c -> c IS NULL)), 0)")


def downstream_flat_ids(df: DataFrame) -> Column:
    """Flat list of a downstream genome row.

    The stored ``protein_id_flattened`` is used when the file has it and the
    row's value is not null; otherwise the nested ``protein_id`` is flattened.
    The column test happens when the plan is built, so files without the
    column need no special reader.
    """
    own = flat_ids_sql("protein_id") if "protein_id" in df.columns else "cast(array() AS array<string>)"
    if "protein_id_flattened" in df.columns:
        return F.expr(f"coalesce(protein_id_flattened, {own})")
    return F.expr(own)


def flat_positions(nested: str) -> Column:
    """``array<struct<contig:int, protein_id:string>>`` in flat order.

    ``contig`` is the 0-based index in the nested list (null contigs are
    counted); the array index is the flat position.
    """
    n = _name(nested)
    return F.expr(
        f"coalesce(flatten(filter(transform({n}, (c, i) -> "
        f"transform(c, p -> named_struct('contig', i, 'protein_id', p))), x -> x IS NOT NULL)), "
        f"cast(array() AS array<struct<contig:int,protein_id:string>>))")


def paired_proteins(ids: str, seqs: str) -> Column:
    """Ids paired with sequences contig by contig, position by position.

    Returns ``array<struct<contig:int, idx:int, protein_id:string,
    sequence:string>>`` in contig-then-gene order.  Contig ``c`` pairs id
    ``j`` with sequence ``j`` for ``j < least(ids, sequences)``; contigs
    that are null in either list (or missing from the sequence list) are
    skipped, and a null list is empty.
    """
    i, s = _name(ids), _name(seqs)
    sc = f"try_element_at({s}, ci + 1)"
    per_contig = (
        f"transform({i}, (c, ci) -> CASE WHEN c IS NULL OR {sc} IS NULL THEN NULL ELSE "
        f"transform(slice(c, 1, least(size(c), size({sc}))), (p, j) -> named_struct("
        f"'contig', ci, 'idx', j, 'protein_id', p, 'sequence', try_element_at({sc}, j + 1))) END)")
    return F.expr(
        f"coalesce(flatten(filter({per_contig}, x -> x IS NOT NULL)), "
        f"cast(array() AS array<struct<contig:int,idx:int,protein_id:string,sequence:string>>))")
