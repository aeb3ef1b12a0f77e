"""Index of the reference SQL statements, by report name.

Each statement is DuckDB SQL over the plain tables registered as views
under their names; it states what the Spark job of the same name returns.
"""

from __future__ import annotations

from annospark.plans import annotate, coverage, enrich, genomes, hits


def statements() -> dict[str, str]:
    """Report name -> reference SQL, for every report that has one."""
    out: dict[str, str] = {}
    for module in (annotate, coverage, enrich, genomes, hits):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[:-4].lower()] = getattr(module, attr)
    return out
