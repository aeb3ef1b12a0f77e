"""Expressions over ``/``-separated relative file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from annospark.schemas import RESULT_FOLDER, RESULT_SUFFIX


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_part(path: str | Column) -> Column:
    """File name: the text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def first_part(path: str | Column) -> Column:
    """Top folder: the text before the first ``/``."""
    return F.substring_index(_col(path), "/", 1)


def parent_folder(path: str | Column) -> Column:
    """The path without its last part ('' for a bare name)."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def is_result_name(path: str | Column) -> Column:
    """True when the file name ends in the hit result suffix (case counts)."""
    return last_part(path).endswith(F.lit(RESULT_SUFFIX))


def result_genome(path: str | Column) -> Column:
    """Genome name of a result file: its name with every suffix removed."""
    return F.replace(last_part(path), F.lit(RESULT_SUFFIX), F.lit(""))


def in_result_folder(path: str | Column, folder: str = RESULT_FOLDER) -> Column:
    """True when the file sits directly in a folder named ``folder``."""
    p = _col(path)
    return (parent_folder(p) == F.lit(folder)) | parent_folder(p).endswith(F.lit("/" + folder))


def result_path(species_dir: str | Column, genome: str | Column,
                folder: str = RESULT_FOLDER) -> Column:
    """Where the hit file of a genome of a species lives."""
    return F.concat(_col(species_dir), F.lit(f"/{folder}/"), _col(genome), F.lit(RESULT_SUFFIX))
