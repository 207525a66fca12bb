"""Raw CSV files and stored tables.

Raw files are read with every cell as text so that cleaning decides what a
cell means; nothing is inferred by the reader.
"""

from __future__ import annotations

import csv
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.executors import share_library
from railyard.functions.arrays import runs

# Options that read back what a double-quote-escaping CSV writer wrote:
# doubled quotes inside quoted cells, quoted commas and line breaks.  A quoted
# empty cell stays an empty string; an unquoted empty cell is null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "nullValue": "",
    "emptyValue": "",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
                     "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def with_source_position(df: DataFrame) -> DataFrame:
    """Add ``source_file``, ``source_version``, ``source_split`` and ``source_row`` to a Parquet table's rows.

    File and row identify a source row across reruns; the version changes with the
    file.  The split says which stretch of the file was read in one go.
    For CSV files see :func:`csv_rows`.
    """
    return df.withColumns({**_file_columns(), "source_split": F.col("_metadata.file_block_start"), "source_row": F.col("_metadata.row_index")})


def _file_columns() -> dict[str, Column]:
    """A file's path and its version: modification time and size, later versions sorting last."""
    changed = F.unix_micros(F.col("_metadata.file_modification_time")).cast("string")
    return {"source_file": F.col("_metadata.file_path"),
            "source_version": F.concat_ws("-", F.lpad(changed, 17, "0"), F.col("_metadata.file_size").cast("string"))}


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """``source_file`` and ``source_version`` of every file in a folder, without reading them."""
    return spark.read.format("binaryFile").load(path).select(*[c.alias(n) for n, c in _file_columns().items()])


def csv_rows(spark: SparkSession, path: str, columns: list[str], renames: dict[str, str] | None = None,
             modified_after: str | None = None) -> DataFrame:
    """Rows of headed CSV files with every cell as text, matched to ``columns`` by each file's own header.

    ``renames`` maps header names to column names.  Columns that a file lacks
    are null, others are left out.  Adds the source columns of
    :func:`with_source_position`.  Cells may hold line breaks, so one task
    reads a file from its start; large inputs should be many files.
    ``modified_after`` (``yyyy-MM-ddTHH:mm:ss``) passes over older files.
    """
    reader = spark.read.options(**({"modifiedAfter": modified_after} if modified_after else {}))
    return _matched(spark, reader, path, columns, renames or {})


def csv_stream(spark: SparkSession, path: str, columns: list[str], renames: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of :func:`csv_rows` as a stream of arriving files, a bounded number of them per batch."""
    reader = spark.readStream.options(**({"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}))
    return _matched(spark, reader, path, columns, renames or {})


def _matched(spark: SparkSession, reader, path: str, columns: list[str], renames: dict[str, str]) -> DataFrame:
    share_library(spark)
    # As many cells as wanted columns are read as such.  Of records with more or fewer, Spark also keeps the text.
    cells = text_schema([*(f"_c{i}" for i in range(len(columns))), "_record"])
    options = {**CSV_OPTIONS, "header": "false", "columnNameOfCorruptRecord": "_record"}
    rows = reader.options(**options).schema(cells).csv(path)
    source = ["source_file", "source_version"]
    schema = T.StructType([*text_schema([*columns, *source]).fields, T.StructField("source_row", T.LongType())])

    def match(batches):
        file, places, row = None, {}, 0
        for batch in batches:
            for start, end in runs(batch.column(0)):
                part = batch.slice(start, end - start)
                if part.column(0)[0].as_py() != file:
                    file, row = part.column(0)[0].as_py(), 0
                    record = part.column(len(part.columns) - 1)[0].as_py()
                    names = split_record(record) if record is not None else [c[0].as_py() for c in part.columns[2:-1]]
                    places = {renames.get(n, n): i for i, n in enumerate(names)}
                    part = part.slice(1)
                found = _cells(part.columns[2:-1], part.column(len(part.columns) - 1), [places.get(c) for c in columns])
                yield pa.RecordBatch.from_arrays([*found, part.column(0), part.column(1), pa.array(np.arange(row, row + len(part)))],
                                                 names=schema.names)
                row += len(part)

    return rows.select(*[c.alias(n) for n, c in _file_columns().items()], *cells.names).mapInArrow(match, schema).withColumn("source_split", F.lit(0).cast("bigint"))


def split_record(record: str) -> list[str | None]:
    """The cells of one CSV record, null where empty."""
    csv.field_size_limit(2 ** 31 - 1)
    return [c or None for c in next(csv.reader(io.StringIO(record, newline="")), [])]


def _cells(read: list[pa.Array], records: pa.Array, places: list[int | None]) -> list[pa.Array]:
    """The columns at the given places of a file: null for None, from the records' text beyond those that were read."""
    wide = [split_record(r) if r is not None else [] for r in records.to_pylist()] if any(p is not None and p >= len(read) for p in places) else []
    return [pa.nulls(len(records), pa.string()) if p is None else read[p] if p < len(read)
            else pa.array([r[p] if p < len(r) else None for r in wide], pa.string()) for p in places]


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table (a file or a folder of files)."""
    return spark.read.parquet(path)


def split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name) for a single-file table, (path, None) for a folder.

    File streams read folders; a single-file table is streamed from its folder
    with a glob filter on its name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def parquet_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream: new files in its folder become new rows."""
    folder, name = split_file_path(spark, path)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if name:
        r = r.option("pathGlobFilter", name)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)
