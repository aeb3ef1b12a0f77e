"""annospark: genome annotation table jobs written for Apache Spark.

The package reads genome tables with nested contig/protein lists, the text of
per-genome resistance-hit files, result folder listings, run logs and species
labels, and expresses every step of an annotation workflow as Spark
DataFrame plans:

* ``functions``  column expressions (nested lists, paths, hit fields)
* ``sources``    readers for tables, genome files, hit files, listings, labels
* ``operators``  reusable DataFrame transformations (hits, proteins, dedupe,
                 enrichment, coverage, labels, run log, statistics, checks)
* ``plans``      whole jobs over a folder of tables, one function per report
* ``sinks``      writers (FASTA text, hit table, mirrored parquet, staged replace)
* ``streaming``  Structured Streaming jobs for files and log rows that arrive
"""

__version__ = "0.1.0"
