"""What the footers of Parquet files say, and reading folders whose files differ in their columns.

Footers and damaged files are read by tasks through ``pyarrow``; data goes
through Spark's own reader.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from annospark.session import run_folder
from annospark.sources.files import excluded_filter, file_uri, list_files, relative_path


def _parquet_files(spark: SparkSession, root: str, excluded: list[str] | None = None) -> DataFrame:
    """Paths of all Parquet files under ``root``, spread over tasks."""
    files = list_files(spark, root).where(F.col("file_path").endswith(".parquet") & excluded_filter(F.col("file_path"), excluded))
    return files.select("file_path").repartition(4 * spark.sparkContext.defaultParallelism)


def _readable(kind: T.DataType) -> T.DataType:
    """``kind`` with integers in place of a type that is not known, as files without any value have it."""
    if isinstance(kind, T.NullType):
        return T.IntegerType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_readable(kind.elementType))
    return kind


def file_layouts(spark: SparkSession, root: str, columns: list[str], excluded: list[str] | None = None) -> DataFrame:
    """Per Parquet file under ``root``: its ``rows``, and the types of those of ``columns`` that it has, as a JSON ``layout``."""
    uri = file_uri(root)

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            rows, layouts = [], []
            for path in batch.column("file_path").to_pylist():
                meta = pq.read_metadata(f"{base}/{path}", filesystem=fs)
                schema = meta.schema.to_arrow_schema()
                found = from_arrow_schema(pa.schema([schema.field(c) for c in columns if c in schema.names]))
                rows.append(meta.num_rows)
                layouts.append(T.StructType([T.StructField(f.name, _readable(f.dataType)) for f in found]).json())
            yield pa.RecordBatch.from_arrays([batch.column("file_path"), pa.array(rows, pa.int64()), pa.array(layouts, pa.string())],
                                             ["file_path", "rows", "layout"])

    return _parquet_files(spark, root, excluded).mapInArrow(footers, "file_path string, rows long, layout string")


def read_mixed_files(spark: SparkSession, root: str, schema: T.StructType, excluded: list[str] | None = None) -> DataFrame:
    """The columns of ``schema`` from every Parquet file under ``root``, whatever types each file gives them.

    Files are grouped by the types in their footers; each group is read with
    its own and then cast, so neither the order of the files nor the number of
    different ones matters.  A column that a file lacks is null.  Adds
    ``file_path`` (relative to ``root``) and ``present``, the columns that the file has.
    """
    layouts = file_layouts(spark, root, schema.names, excluded).groupBy("layout").agg(F.collect_list("file_path").alias("files"))
    parts = []
    for row in layouts.toLocalIterator():
        layout = T.StructType.fromJson(json.loads(row["layout"]))
        files = spark.read.schema(layout).parquet(*[f"{root.rstrip('/')}/{p}" for p in row["files"]])
        parts.append(files.select(
            *[(F.col(f.name) if f.name in layout.names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema],
            relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
            F.array(*map(F.lit, layout.names)).cast("array<string>").alias("present")))
    empty = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("file_path", T.StringType()),
                                                    T.StructField("present", T.ArrayType(T.StringType()))]))
    return reduce(DataFrame.unionByName, parts, empty)


def audit_files(spark: SparkSession, root: str, excluded: list[str] | None = None) -> DataFrame:
    """Read every Parquet file under ``root`` to its end and say which are damaged.

    One row per file: ``file_path``, ``state`` (``no_footer``, ``bad_data`` if
    the footer can be read but some column's data can't, else ``ok``),
    ``rows``, ``row_groups`` and the sorted ``columns`` of the footer, and the
    ``error`` that reading gave.  A damaged file changes nothing for the others,
    and all files stay as they are.  The report is written once and read back.
    """
    uri, out = file_uri(root), run_folder(spark, "file-audit")

    def check(fs: pafs.FileSystem, path: str) -> dict:
        row = {"state": "no_footer"}
        try:
            with fs.open_input_file(path) as source:
                file = pq.ParquetFile(source, page_checksum_verification=True)
                meta = file.metadata
                row = {"state": "bad_data", "rows": meta.num_rows, "row_groups": meta.num_row_groups,
                       "columns": sorted(file.schema_arrow.names, key=str.encode)}
                read = sum(batch.num_rows for batch in file.iter_batches(batch_size=1024))
                if read != meta.num_rows:
                    raise ValueError(f"{read} rows instead of {meta.num_rows}")
            return row | {"state": "ok"}
        except (OSError, ValueError, pa.ArrowException) as error:
            return row | {"error": f"{type(error).__name__}: {error}"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(uri)
        kinds = pa.schema([("file_path", pa.string()), ("state", pa.string()), ("rows", pa.int64()), ("row_groups", pa.int32()),
                           ("columns", pa.list_(pa.string())), ("error", pa.string())])
        for batch in batches:
            rows = [{"file_path": p} | check(fs, f"{base}/{p}") for p in batch.column("file_path").to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    schema = "file_path string, state string, rows long, row_groups int, columns array<string>, error string"
    _parquet_files(spark, root, excluded).mapInArrow(run, schema).write.parquet(out)
    return spark.read.schema(schema).parquet(out)


def column_profile(spark: SparkSession, root: str, excluded: list[str] | None = None) -> DataFrame:
    """Rows, row groups and nulls of each column of the Parquet files under ``root``, without reading their data.

    One row per file and top-level column: ``file_path``, ``column``, ``rows``,
    ``row_groups`` and ``nulls``; the last is null for nested columns and where
    the footer has no statistics.
    """
    uri = file_uri(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch.column("file_path").to_pylist():
                meta, nulls = pq.read_metadata(f"{base}/{path}", filesystem=fs), {}
                for c in range(meta.num_columns):
                    name, _, nested = meta.schema.column(c).path.partition(".")
                    groups = [meta.row_group(g).column(c).statistics for g in range(meta.num_row_groups)]
                    known = not nested and all(s is not None and s.has_null_count for s in groups)
                    nulls[name] = sum(s.null_count for s in groups) if known else None
                n = len(nulls)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n, pa.string()), pa.array(nulls, pa.string()), pa.array([meta.num_rows] * n, pa.int64()),
                     pa.array([meta.num_row_groups] * n, pa.int32()), pa.array(nulls.values(), pa.int64())],
                    ["file_path", "column", "rows", "row_groups", "nulls"])

    return _parquet_files(spark, root, excluded).mapInArrow(
        run, "file_path string, column string, rows long, row_groups int, nulls long")
