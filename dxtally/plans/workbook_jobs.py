"""Jobs from raw extract workbooks, each ``(spark, data_dir)``.

The workbooks arrive as a binary-file listing (the ``extract_workbooks``
table, or ``spark.read.format("binaryFile")`` over a landing folder). They
are decoded once into a Parquet table, and reports read that table.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxtally.functions.services import keep_value_of
from dxtally.operators.catalogue import catalogue_lookup, lookup_table
from dxtally.operators.frequency import code_frequency
from dxtally.plans.catalogue_jobs import catalogue_lookup_table
from dxtally.plans.reports import REPORT_FIELDS, category_report
from dxtally.profiles import SERVICE_NAMES
from dxtally.sources.storage import (
    load_catalogue,
    load_table,
    read_service_results,
    save_table,
    store_catalogue,
    write_service_results,
)
from dxtally.sources.tables import all_valid_encounters, table_location
from dxtally.sources.workbooks import (
    CATALOGUE_FILE,
    DECODED_SCHEMA,
    decode_workbooks,
    identify_workbooks,
    ingest_workbooks,
    one_file_per_batch,
    rejected_files,
    validate_workbooks,
)
from dxtally.workspace import run_path, table_path

WORKBOOK_TABLE = "extract_workbooks"
FOLDER_TABLE = "monthly_workbooks"
SAVED_CATALOGUE = "catalogue_from_workbook"
INGEST_COLUMNS = ("source_file", "source_row", "service", "flag", "code", "label")


def read_listing(spark: SparkSession, data_dir: str, table: str = WORKBOOK_TABLE) -> DataFrame:
    """A stored binary-file listing of workbooks."""
    return spark.read.parquet(table_location(data_dir, table))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A binary-file listing of the ``.xlsx`` files in a landing folder."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
    return reader.option("recursiveFileLookup", "true").load(folder)


def ingested_table(spark: SparkSession, listing: DataFrame, name: str = "ingested_workbooks") -> DataFrame:
    """Decode every workbook once into a Parquet table and read it back."""
    path = table_path(spark, name)
    with one_file_per_batch(spark):
        save_table(ingest_workbooks(listing), path)
    return load_table(spark, path).select(*INGEST_COLUMNS)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All workbooks' first-sheet data rows as ``source_file, source_row, service, flag, code, label``."""
    return ingested_table(spark, read_listing(spark, data_dir))


def landing_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``.xlsx`` workbook under the folder ``data_dir`` (searched recursively), ingested.

    The same rows as ``workbook_ingest``, read straight from the files with
    Spark's binary-file source instead of from a stored listing.
    """
    return ingested_table(spark, read_landing_folder(spark, data_dir), name="ingested_landing_folder")


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: the service layout found, its data rows and any missing needed headers."""
    path = table_path(spark, "workbook_validation")
    with one_file_per_batch(spark):
        save_table(validate_workbooks(read_listing(spark, data_dir)), path)
    return load_table(spark, path)


def workbook_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-service category reports from the workbooks, stored partitioned by service.

    Workbooks with an unknown layout or missing code or label headers are
    left out before reporting: they are stored in a ``rejected_workbooks``
    table and named in a warning. Rows of all files of a service pool
    together.
    """
    decoded = decoded_table(spark, read_listing(spark, data_dir))
    files = decoded.where("kind = 'file'").select("source_file", "service", "data_rows", "missing_columns")
    rejected_path = table_path(spark, "rejected_workbooks")
    save_table(rejected_files(files), rejected_path)
    rejected = load_table(spark, rejected_path)
    count = rejected.count()
    if count:
        names = ", ".join(r.source_file for r in rejected.select("source_file").limit(20).collect())
        warnings.warn(
            f"{count} workbook(s) left out (unknown layout or missing headers), all listed in {rejected_path}; the first are {names}",
            stacklevel=2,
        )
    valid = valid_extracts(decoded)
    report = category_report(valid, catalogue_lookup_table(spark, data_dir), by=("service",))
    path = table_path(spark, "workbook_category_report")
    write_service_results(report, path, list(SERVICE_NAMES))
    return read_service_results(spark, path, schema=report.schema).select("service", "pos", *REPORT_FIELDS)


def decoded_table(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Every workbook decoded once into a table of this run, by kind of row (see ``decode_workbooks``)."""
    path = run_path(spark, "decoded_workbooks")
    with one_file_per_batch(spark):
        decode_workbooks(listing).write.partitionBy("kind").parquet(path)
    return spark.read.schema(DECODED_SCHEMA).parquet(path)


def valid_extracts(decoded: DataFrame) -> DataFrame:
    """The valid encounters of all whole extract workbooks."""
    rows = decoded.where("kind = 'extract'").select(*INGEST_COLUMNS)
    return rows.where(F.col("flag") == keep_value_of(F.col("service")))


def _warn_left_out(decoded: DataFrame) -> None:
    """Name every file that gives no rows, with the reason."""
    left_out = decoded.where("kind = 'file'").where(F.col("reason").isNotNull()).orderBy("source_file").toLocalIterator()
    lines = [f"{r.source_file}: {r.reason}" for r in left_out]
    if lines:
        warnings.warn("workbooks left out:\n" + "\n".join(lines), stacklevel=3)


def _the_catalogue(files: DataFrame) -> str | None:
    """The one catalogue workbook among the files, if any; ``ValueError`` if there are several."""
    names = [r.source_file for r in files.where(F.col("holds") == CATALOGUE_FILE).toLocalIterator()]
    if len(names) > 1:
        raise ValueError(f"more than one catalogue workbook: {', '.join(sorted(names))}")
    return names[0] if names else None


def save_workbook_catalogue(spark: SparkSession, listing: DataFrame) -> None:
    """Save the clean catalogue from the catalogue workbook of a folder, replacing the one saved before.

    Of the other files only the header row is read. A folder without a whole catalogue workbook
    leaves the saved one as it is. With several, nothing is saved and a ``ValueError`` names
    them, because which one is current can't be told.
    """
    headers = run_path(spark, "workbook_headers")
    with one_file_per_batch(spark):
        save_table(identify_workbooks(listing), headers)
    name = _the_catalogue(load_table(spark, headers))
    if name is not None:
        save_decoded_catalogue(spark, decoded_table(spark, listing.where(F.col("path") == name)))


def save_decoded_catalogue(spark: SparkSession, decoded: DataFrame) -> None:
    """Save the clean catalogue among decoded workbooks, if there is one, for later runs."""
    if _the_catalogue(decoded.where("kind = 'file'")) is not None:
        rows = decoded.where(F.col("kind") == CATALOGUE_FILE)
        store_catalogue(rows.select("source_row", "code", "category", "subcategory"), table_path(spark, SAVED_CATALOGUE))


def load_workbook_catalogue(spark: SparkSession) -> DataFrame:
    """The clean catalogue that this or an earlier application saved; no workbook is read."""
    return load_catalogue(spark, table_path(spark, SAVED_CATALOGUE))[0]


def catalogue_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalogue of a folder of workbooks for later runs, and load it as they do."""
    save_workbook_catalogue(spark, read_listing(spark, data_dir, FOLDER_TABLE))
    return load_workbook_catalogue(spark)


def folder_reports(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Every service's category report from one folder of workbooks, the catalogue among them.

    Each file is opened and decoded once, and told apart by its header row. Those that are damaged, lack a
    needed header or hold something else are named in a warning. The catalogue
    is saved for later runs, and a folder without one uses the saved one. Each
    service's report replaces its previous one in ``workbook_folder_reports``.
    """
    decoded = decoded_table(spark, listing)
    _warn_left_out(decoded)
    save_decoded_catalogue(spark, decoded)
    clean, rows = load_catalogue(spark, table_path(spark, SAVED_CATALOGUE))
    report = category_report(valid_extracts(decoded), lookup_table(clean, rows), by=("service",))
    write_service_results(report, table_path(spark, "workbook_folder_reports"), list(SERVICE_NAMES))
    return report.select("service", "pos", *REPORT_FIELDS)


def workbook_folder_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """``folder_reports`` over the stored listing ``monthly_workbooks``."""
    return folder_reports(spark, read_listing(spark, data_dir, FOLDER_TABLE))


def workbook_vs_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the frequency table that differ between the workbooks and the stored extracts.

    One row per service, code and label that only one side has or whose count
    differs: ``workbook_n``, ``stored_n`` (null where the row is missing), their
    ``difference`` and the code's ``category`` in the stored catalogue.
    """
    listing = read_listing(spark, data_dir, FOLDER_TABLE)
    decoded = decoded_table(spark, listing)
    _warn_left_out(decoded)
    by = ("service",)
    workbooks = code_frequency(valid_extracts(decoded), by).withColumnRenamed("n", "workbook_n")
    stored = code_frequency(all_valid_encounters(spark, data_dir), by).withColumnRenamed("n", "stored_n")
    # Grouping, unlike a join, takes null labels as equal, and each side has a row at most once.
    both = workbooks.unionByName(stored, allowMissingColumns=True).groupBy("service", "code", "label")
    sides = both.agg(F.max("workbook_n").alias("workbook_n"), F.max("stored_n").alias("stored_n"))
    differing = sides.where(~F.col("workbook_n").eqNullSafe(F.col("stored_n")))
    difference = F.coalesce("workbook_n", F.lit(0)) - F.coalesce("stored_n", F.lit(0))
    return catalogue_lookup(differing, catalogue_lookup_table(spark, data_dir)).select(
        "service", "code", "label", "category", "workbook_n", "stored_n", difference.alias("difference")
    )
