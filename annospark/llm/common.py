"""Helpers shared by the text operators: column selection and saved intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.session import run_folder


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the whole text (null: empty), as ``doc_id`` and ``text``.

    Taking just these two columns keeps further columns of the input, whatever
    their names, from clashing with an operator's own.
    """
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    The rows are computed once, survive the loss of an executor, and the
    planner knows the size of the files when it picks a join.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
