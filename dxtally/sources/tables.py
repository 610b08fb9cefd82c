"""Named scans of the stored extracts and the raw catalogue.

Input tables are Parquet by default, or CSV with a header row when the
session setting ``dxtally.input.format`` is ``csv``. Extracts are read with a
declared schema of just the needed columns, so a Parquet scan reads three
columns and the flag filter is pushed into it.
Needed columns are checked in the footer of every part file first, naming each
missing one and its file before any data is read; a declared schema alone would
turn a missing column into silent nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxtally.functions.columns import quoted
from dxtally.operators.prepare import require_columns, valid_rows
from dxtally.profiles import CATALOGUE, SERVICE_NAMES, SERVICES, ServiceProfile, service_profile
from dxtally.sources.footers import Layout, file_layouts, require_in_every_file

ENCOUNTER_COLUMNS = ("service", "flag", "code", "label")
SERVICE_NAMES_SET = frozenset(SERVICE_NAMES)


INPUT_FORMAT_KEY = "dxtally.input.format"
INPUT_FORMATS = ("parquet", "csv")


def input_format(spark: SparkSession) -> str:
    """Format of the stored input tables: ``parquet`` (default) or ``csv``."""
    fmt = spark.conf.get(INPUT_FORMAT_KEY, "parquet")
    if fmt not in INPUT_FORMATS:
        raise ValueError(f"{INPUT_FORMAT_KEY} must be one of {', '.join(INPUT_FORMATS)}, not {fmt!r}")
    return fmt


def table_location(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def stored_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Path of a stored input table in the session's input format."""
    return table_location(data_dir, table, input_format(spark))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored input table, every column.

    CSV files are read with a header row and every column as text (an empty
    field is null; quotes are doubled inside quoted fields).
    """
    if path.endswith(".csv"):
        return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return spark.read.parquet(path)


# Schemas already read in this process, by path, modification time and size.
_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def table_signature(spark: SparkSession, path: str, deep: bool = False) -> tuple[int, int]:
    """Modification time and size of a stored table, from the file system.

    By default only the path's own status is read (one call, whatever the
    number of files). ``deep`` sums the sizes of every file below it, for
    small tables whose rewrites must always be noticed.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength() if deep else status.getLen()
    return (status.getModificationTime(), size)


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a stored table, from Parquet footers or a CSV header.

    Remembered per path while the path's modification time and size stay the
    same, so repeated jobs do not read the footers again.
    """
    key = (path, *table_signature(spark, path))
    if key not in _SCHEMAS:
        _SCHEMAS[key] = read_stored(spark, path).schema
    return _SCHEMAS[key]


# Column sets already found in this process, by path, modification time and size of all files.
_LAYOUTS: dict[tuple[str, int, int], list[Layout]] = {}


def table_layouts(spark: SparkSession, path: str) -> list[Layout]:
    """The different column sets among the files of a stored table.

    Footers of many files are read in one Spark job, and again only once a file was added or replaced.
    """
    key = (path, *table_signature(spark, path, deep=True))
    if key not in _LAYOUTS:
        if path.endswith(".csv") or _is_file(spark, path):
            _LAYOUTS[key] = [Layout(frozenset(file_schema(spark, path).fieldNames()), 1, path)]
        else:
            _LAYOUTS[key] = file_layouts(spark, path)
    return _LAYOUTS[key]


def _is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isFile()


def read_columns(
    spark: SparkSession, path: str, columns: Sequence[str], table: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read exactly ``columns`` of a stored table by a declared schema; with ``files``, of these part files alone.

    Columns that are missing, if only in one of many part files, are named before any data is read. Parquet columns keep
    their stored types and only they are read; CSV columns are text and the
    parser materialises only the selected ones.
    """
    layouts = table_layouts(spark, path)
    stored = file_schema(spark, path)
    if len(layouts) > 1:
        require_in_every_file(layouts, columns, table)
    require_columns(stored.fieldNames(), columns, table)
    if path.endswith(".csv"):
        return read_stored(spark, path).select(*[quoted(c) for c in columns])
    fields = {f.name: f for f in stored.fields}
    declared = T.StructType([T.StructField(c, fields[c].dataType, True) for c in columns])
    reader = spark.read.schema(declared)
    if files is None:
        return reader.parquet(path)
    return (reader if _is_file(spark, path) else reader.option("basePath", path)).parquet(*files)


def read_extract(spark: SparkSession, data_dir: str, profile: ServiceProfile, files: Sequence[str] | None = None) -> DataFrame:
    """The service's flag, code and label columns under their stored names."""
    return read_columns(spark, stored_table(spark, data_dir, profile.table), profile.columns, profile.table, files)


def normalise(df: DataFrame, profile: ServiceProfile, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of one extract as ``service, flag, code, label`` (values as text, unchanged), behind columns to ``keep``."""
    return df.select(
        *keep,
        F.lit(profile.name).alias("service"),
        quoted(profile.flag_column).cast("string").alias("flag"),
        quoted(profile.code_column).cast("string").alias("code"),
        quoted(profile.label_column).cast("string").alias("label"),
    )


def normalized_extract(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Resolve a service name to its extract; every row, under shared names.

    An unknown name raises ``ValueError`` before anything is read.
    """
    profile = service_profile(service)
    return normalise(read_extract(spark, data_dir, profile), profile)


def valid_encounters(spark: SparkSession, data_dir: str, profile: ServiceProfile) -> DataFrame:
    """Rows the service counts, normalised; the flag test reaches the Parquet scan."""
    raw = read_extract(spark, data_dir, profile)
    return normalise(valid_rows(raw, profile.flag_column, profile.keep_value), profile)


def all_valid_encounters(
    spark: SparkSession, data_dir: str, services: Sequence[str] | None = None
) -> DataFrame:
    """Valid rows of several services in one normalised table.

    Every name is resolved first, so an unknown one fails before any read.
    """
    profiles = [service_profile(s) for s in services] if services is not None else list(SERVICES)
    parts = [valid_encounters(spark, data_dir, p) for p in profiles]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_extracts(spark: SparkSession, data_dir: str, services: Sequence[str] | None = None) -> DataFrame:
    """Every row of several services' extracts, normalised, with no filtering."""
    profiles = [service_profile(s) for s in services] if services is not None else list(SERVICES)
    parts = [normalise(read_extract(spark, data_dir, p), p) for p in profiles]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CATALOGUE_COLUMNS = (
    CATALOGUE.order,
    CATALOGUE.code,
    CATALOGUE.category,
    CATALOGUE.subcategory,
    CATALOGUE.grouping,
)


def read_raw_catalogue(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The raw grouped catalogue, with the given (default: all needed) columns."""
    path = stored_table(spark, data_dir, CATALOGUE.table)
    wanted = list(columns) if columns is not None else list(CATALOGUE_COLUMNS)
    return read_columns(spark, path, wanted, CATALOGUE.table)


CLEAN_CATALOGUE_NAME = "clean_catalogue"


def named_scan(spark: SparkSession, data_dir: str, name: str, clean_catalogue_path: str | None = None) -> DataFrame:
    """Resolve a dataset name to its table and read it whole.

    Names: the four service names (their stored extracts), ``diagnosis_catalogue``
    (the raw catalogue) and ``clean_catalogue`` (the saved clean catalogue at
    ``clean_catalogue_path``). Any other name raises ``ValueError`` before a read.
    """
    if name in SERVICE_NAMES_SET:
        return read_stored(spark, stored_table(spark, data_dir, service_profile(name).table))
    if name == CATALOGUE.table:
        return read_stored(spark, stored_table(spark, data_dir, CATALOGUE.table))
    if name == CLEAN_CATALOGUE_NAME:
        if clean_catalogue_path is None:
            raise ValueError("the clean catalogue needs the path it was saved to")
        return spark.read.parquet(clean_catalogue_path)
    known = ", ".join([*sorted(SERVICE_NAMES_SET), CATALOGUE.table, CLEAN_CATALOGUE_NAME])
    raise ValueError(f"unknown dataset {name!r}; expected one of {known}")
