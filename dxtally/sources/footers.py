"""The columns that each part file of a Parquet table holds.

One footer speaks for its own file alone. If other part files of a folder lack a
column, a scan reads it as null there and a report silently counts less. So all
footers are read first, in a Spark job that opens no data. Its result is one row for
each different set of columns, however many files there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from multiprocessing.pool import ThreadPool
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Footers that one task reads.
FILES_PER_TASK = 64

_PARTITION = re.compile(r"([^/=]+)=[^/]*/")


class Layout(NamedTuple):
    """A set of columns, how many files have exactly these, and the first of them by name."""

    columns: frozenset[str]
    files: int
    first_file: str


def _columns_of(uri: str) -> list[str] | None:
    """Column names in a file's footer; None if its store can't be opened from Python."""
    parts = urlsplit(uri)
    try:
        store, path = (fs.LocalFileSystem(), unquote(parts.path)) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return None
    with store.open_input_file(path) as file:
        return pq.read_schema(file).names


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [_columns_of(uri) for uri in batch.column("file").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(names, pa.list_(pa.string()))], ["file", "columns"])


def _by_spark(spark: SparkSession, files: Iterable[str]) -> list[tuple[str, list[str]]]:
    """The same through Spark's own reader, for stores that only it can open."""
    # Read alone, a file of a partition folder must not take on the folder's column.
    reader = lambda: spark.read.option("recursiveFileLookup", True)
    with ThreadPool(16) as pool:
        return pool.map(lambda file: (file, reader().parquet(unquote(file)).schema.fieldNames()), files)


def file_layouts(spark: SparkSession, path: str) -> list[Layout]:
    """The different column sets among the part files of a table; ``path`` may be a pattern.

    The columns of partition folders (``name=value``) count as columns of the files in them.
    """
    files = spark.read.schema("_ int").parquet(path).inputFiles()
    if not files:
        return []
    listed = spark.createDataFrame([(file,) for file in files], "file string")
    footers = listed.repartition(-(-len(files) // FILES_PER_TASK)).mapInArrow(_read_footers, "file string, columns array<string>")
    groups = _grouped(footers)
    if any(r.columns is None for r in groups):
        groups = _grouped(spark.createDataFrame(_by_spark(spark, files), "file string, columns array<string>"))
    return [Layout(frozenset(r.columns) | set(r.folders), r.files, unquote(r.first_file)) for r in groups]


def _grouped(footers: DataFrame) -> list:
    folders = F.regexp_extract_all("file", F.lit(_PARTITION.pattern), 1).alias("folders")
    return footers.groupBy(F.array_sort("columns").alias("columns"), folders).agg(F.count("*").alias("files"), F.min("file").alias("first_file")).collect()


def require_in_every_file(layouts: Sequence[Layout], needed: Sequence[str], table: str) -> None:
    """Raise ``ValueError`` naming each needed column that some part file lacks, and such a file."""
    problems = []
    for layout in sorted(layouts, key=lambda x: x.first_file):
        lacking = [c for c in needed if c not in layout.columns]
        if lacking:
            others = f" and {layout.files - 1} other file(s) lack" if layout.files > 1 else " lacks"
            problems.append(f"{layout.first_file}{others} column(s): {', '.join(lacking)}")
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
