"""Saved tables: the clean catalogue, per-service results and stage snapshots.

Per-service results are kept in versions. A run writes its rows to a folder of its
own, ``result_version=<id>/service=<name>``, which no reader looks at yet. Then a new entry of the
table's log, ``_log/<number>``, says which version holds each service, and appears
under its name in one step. So readers see the old result or the new one, each whole; a run
that fails changes nothing; and results read earlier stay readable, as no file is replaced.
Two runs that end together both count, as each entry builds on the one before.

Versions are never deleted here. ``superseded_folders`` lists those that the newest
entry no longer names, for whoever clears them once their readers are done.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxtally.functions.columns import quoted


def save_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    df.write.mode("overwrite").format(fmt).save(path)


def load_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``save_table``."""
    return spark.read.format(fmt).load(path)


def store_catalogue(clean: DataFrame, path: str) -> None:
    """Save the clean catalogue, replacing the previous one; ``source_row`` keeps file order."""
    save_table(clean, path)


def load_catalogue(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The saved clean catalogue and its row count.

    The count of a Parquet table is answered from file footers, and bounds the
    size of anything derived from the catalogue, such as the lookup table.
    """
    clean = load_table(spark, path)
    return clean, clean.count()


def _folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def _stored_services(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` that have a partition folder under ``path`` (a listing, no job)."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    prefix = f"{utils.escapePathName(column)}="
    return {utils.unescapePathName(n[len(prefix):]) for n in _folder_names(spark, path) if n.startswith(prefix)}


def partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """Folder name Spark gives the partition ``column=value``."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{utils.escapePathName(column)}={utils.escapePathName(value)}"


OUTPUT_FORMAT_KEY = "dxtally.output.format"
OUTPUT_FORMATS = ("parquet", "csv")


def output_format(spark: SparkSession) -> str:
    """Format of per-service result tables: ``parquet`` (default) or ``csv``."""
    fmt = spark.conf.get(OUTPUT_FORMAT_KEY, "parquet")
    if fmt not in OUTPUT_FORMATS:
        raise ValueError(f"{OUTPUT_FORMAT_KEY} must be one of {', '.join(OUTPUT_FORMATS)}, not {fmt!r}")
    return fmt


def _writer(df: DataFrame, fmt: str):
    # Explicit, because a session may make dynamic overwrites its default.
    writer = df.write.format(fmt).option("partitionOverwriteMode", "static")
    if fmt == "csv":
        # A header row, doubled quotes, and spaces kept as they are.
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    return writer


VERSION = "result_version"


def _log_entries(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name) for name in _folder_names(spark, f"{path}/_log") if name.isdigit())


def _log_entry(spark: SparkSession, path: str, number: int) -> dict:
    """An entry: the ``schema`` of the results and the version that holds each service."""
    jvm = spark.sparkContext._jvm
    entry = jvm.org.apache.hadoop.fs.Path(f"{path}/_log/{number:012d}")
    stream = entry.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(entry)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _add_log_entry(spark: SparkSession, path: str, number: int, entry: dict) -> bool:
    """Write an entry so that it appears whole under its name; False if another run was first."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    unfinished, final = hadoop.Path(f"{path}/_log/.{uuid.uuid4().hex}"), hadoop.Path(f"{path}/_log/{number:012d}")
    fs = final.getFileSystem(conf)
    out = fs.create(unfinished)
    out.write(json.dumps(entry).encode())
    out.close()
    # Unlike a file system's plain rename, this one never replaces a file.
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(fs.makeQualified(final).toUri(), conf).rename(unfinished, final, no_options)
        return True
    except Py4JJavaError as error:
        if not fs.exists(final):
            raise error
        fs.delete(unfinished, False)
        return False


def write_service_results(
    df: DataFrame,
    path: str,
    services: Sequence[str],
    fmt: str | None = None,
    column: str = "service",
) -> None:
    """Store per-service results, replacing only those of ``services``.

    ``df`` holds the new rows of exactly those services; one without rows is left
    empty. Other services keep theirs. ``fmt`` defaults to the session's
    ``dxtally.output.format``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    fmt = fmt or output_format(spark)
    version = uuid.uuid4().hex
    folder = f"{path}/{VERSION}={version}"
    if len(services) == 1:
        rows = df.where(F.col(column) == F.lit(services[0])).drop(column)
        _writer(rows, fmt).save(f"{folder}/{partition_folder(spark, column, services[0])}")
    else:
        _writer(df, fmt).partitionBy(column).save(folder)
    written = _stored_services(spark, folder, column)
    while True:
        entries = _log_entries(spark, path)
        held = _log_entry(spark, path, entries[-1])["services"] if entries else {}
        held = {name: v for name, v in held.items() if name not in services} | {name: version for name in services if name in written}
        entry = {"schema": df.schema.jsonValue(), "services": held}
        if _add_log_entry(spark, path, entries[-1] + 1 if entries else 0, entry):
            return


def has_results(spark: SparkSession, path: str) -> bool:
    """Whether any run has stored results in the table at ``path``."""
    return bool(_log_entries(spark, path.rstrip("/")))


def read_service_results(
    spark: SparkSession, path: str, fmt: str | None = None, schema: T.StructType | None = None, column: str = "service"
) -> DataFrame:
    """The newest result of every service, ``service`` restored from the folders.

    The rows stay readable, and the same, when later runs replace results. ``schema`` defaults to that
    of the last run that wrote to the table.
    """
    path, fmt = path.rstrip("/"), fmt or output_format(spark)
    entries = _log_entries(spark, path)
    if not entries:
        raise ValueError(f"no results are stored in {path}")
    entry = _log_entry(spark, path, entries[-1])
    schema = schema or T.StructType.fromJson(entry["schema"])
    folders = [f"{path}/{VERSION}={version}/{partition_folder(spark, column, name)}" for name, version in sorted(entry["services"].items())]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).option("basePath", path)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    # A known schema spares reading footers or headers; the partition columns come last.
    data = [f for f in schema.fields if f.name != column]
    folder_columns = [T.StructField(VERSION, T.StringType()), schema[column]]
    return reader.schema(T.StructType(data + folder_columns)).load(folders).select(*map(quoted, schema.fieldNames()))


def superseded_folders(spark: SparkSession, path: str, column: str = "service") -> list[str]:
    """Folders of results that later runs have replaced; readers that began before may still use them."""
    path = path.rstrip("/")
    entries = _log_entries(spark, path)
    held = _log_entry(spark, path, entries[-1])["services"] if entries else {}
    return sorted(
        f"{path}/{VERSION}={version}/{partition_folder(spark, column, name)}"
        for version in _stored_services(spark, path, VERSION)
        for name in _stored_services(spark, f"{path}/{VERSION}={version}", column)
        if held.get(name) != version
    )
