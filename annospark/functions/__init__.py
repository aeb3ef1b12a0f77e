"""Column expressions used across the jobs; all are built-in Spark functions."""

from annospark.functions.nested import (
    contig_count, downstream_flat_ids, flat_id_count, flat_ids, flat_positions,
    null_contig_count, paired_proteins,
)
from annospark.functions.paths import (
    first_part, in_result_folder, is_result_name, last_part, parent_folder,
    result_genome, result_path,
)

__all__ = [
    "contig_count", "downstream_flat_ids", "flat_id_count", "flat_ids", "flat_positions",
    "null_contig_count", "paired_proteins", "first_part", "in_result_folder",
    "is_result_name", "last_part", "parent_folder", "result_genome", "result_path",
]
