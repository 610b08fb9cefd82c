"""Reports that grow with each delivery of files, each job ``(spark, data_dir)``.

Files are counted once, when they are new (see ``dxtally.sources.count_store``). The stored
counts lie under the session's output folder, apart for each ``data_dir``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxtally.functions.shares import percent_of
from dxtally.operators.catalogue import catalogue_lookup, lookup_table
from dxtally.operators.frequency import frequency_from_label_counts, label_counts
from dxtally.operators.layout import count_order, rank_rows
from dxtally.operators.prepare import valid_rows
from dxtally.plans.workbook_jobs import (
    FOLDER_TABLE,
    SAVED_CATALOGUE,
    decoded_table,
    read_listing,
    save_decoded_catalogue,
    valid_extracts,
)
from dxtally.profiles import SERVICE_NAMES, SERVICES, ServiceProfile
from dxtally.sources.count_store import add_counts, counts_of, file_stamps, uncounted
from dxtally.sources.storage import load_catalogue, save_table
from dxtally.sources.tables import normalise, read_extract, stored_table
from dxtally.workspace import run_path, table_path

BY = ("service",)


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    return table_path(spark, f"{name}/{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


def _kept(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a table of this run, so that what is new is decided once."""
    path = run_path(spark, name)
    save_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def _count_new_part_files(spark: SparkSession, data_dir: str, profile: ServiceProfile, store: str) -> DataFrame:
    """Count the part files of an extract that the store lacks; all files of the extract as ``source, stamp``."""
    listing = spark.read.format("binaryFile").load(stored_table(spark, data_dir, profile.table))
    files = file_stamps(listing.where(F.col("path").endswith(".parquet")))
    new = _kept(spark, uncounted(spark, store, files), "new_part_files")
    paths = [r.source for r in new.select("source").toLocalIterator()]
    if paths:
        valid = valid_rows(read_extract(spark, data_dir, profile, paths), profile.flag_column, profile.keep_value)
        # The listing has plain paths, the metadata column escapes some characters.
        source = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        sourced = valid.withColumn("source", source)
        counts = label_counts(normalise(sourced, profile, keep=("source",)), ("source", "service"))
        add_counts(store, counts, new)
    return files


def incremental_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked frequency table of all services, reading only part files that came since the last run.

    The same rows as ``all_services_code_frequency``: ``service, pos, code, n, label``.
    """
    store, files = _store(spark, data_dir, "extract_counts"), None
    for profile in SERVICES:
        own = _count_new_part_files(spark, data_dir, profile, store)
        files = own if files is None else files.unionByName(own)
    totals = counts_of(spark, store, files).groupBy("service", "code", "label").agg(F.sum("label_n").alias("label_n"))
    return rank_rows(frequency_from_label_counts(totals, BY), count_order(), BY).select("service", "pos", "code", "n", "label")


def add_delivery(spark: SparkSession, listing: DataFrame, store: str) -> DataFrame:
    """Count the workbooks of a listing that the store lacks; all its files as ``source, stamp``.

    Only new files are opened. A catalogue among them is saved for this and later runs. A new
    extract file is remembered with its service even if it has no valid rows.
    """
    files = file_stamps(listing)
    new = _kept(spark, uncounted(spark, store, files), "new_workbooks")
    if not new.isEmpty():
        decoded = decoded_table(spark, listing.join(new.select(F.col("source").alias("path")), "path", "left_semi"))
        save_decoded_catalogue(spark, decoded)
        by = ("source_file", "service")
        extracts = decoded.where((F.col("kind") == "file") & F.col("holds").isin(*SERVICE_NAMES)).select("source_file", F.col("holds").alias("service"))
        counts = label_counts(valid_extracts(decoded), by).unionByName(extracts, allowMissingColumns=True)
        add_counts(store, counts.withColumnRenamed("source_file", "source"), new)
    return files


def category_sums_by_month(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """``month, service, category, sum_count`` of the report over each month and all before it.

    ``counts`` has ``month, service, code, label, label_n``; a month's extract files without any
    coded row are told by a null code. A code adds n times its labels to its category, with
    both counted up to the month. So each code's change is taken in the months in which it occurs,
    and the changes are summed up by category; no code is repeated for every month.
    """
    first = counts.where("code is not null").groupBy("service", "code", "label").agg(F.min("month").alias("month"))
    labels = first.groupBy("service", "code", "month").agg(F.count("*").alias("labels"))
    changes = counts.where("code is not null").groupBy("service", "code", "month").agg(F.sum("label_n").alias("n")).join(labels, ["service", "code", "month"], "left")
    so_far = Window.partitionBy("service", "code").orderBy("month")
    reached = F.sum("n").over(so_far) * F.sum(F.coalesce("labels", F.lit(0))).over(so_far)
    changes = changes.withColumn("reached", reached)
    changes = changes.withColumn("change", F.col("reached") - F.coalesce(F.lag("reached").over(so_far), F.lit(0)))
    by_category = catalogue_lookup(changes, lookup).groupBy("service", "category", "month").agg(F.sum("change").alias("change"))

    # At most a row for each month and category from here on; months are as many as deliveries.
    months = F.array(*[F.lit(r.month) for r in counts.select("month").distinct().toLocalIterator()]).cast("array<string>")
    began = by_category.groupBy("service", "category").agg(F.min("month").alias("began"))
    every = began.select("service", "category", F.explode(F.filter(months, lambda m: m >= F.col("began"))).alias("month"))
    rows = every.withColumn("change", F.lit(0)).unionByName(by_category).groupBy("month", "service", "category").agg(F.sum("change").alias("change"))
    up_to = Window.partitionBy("service", "category").orderBy("month")
    return rows.select("month", "service", "category", F.sum("change").over(up_to).cast("bigint").alias("sum_count"))


def delivery_report(spark: SparkSession, listing: DataFrame, store: str) -> DataFrame:
    """How each service's category totals and shares move from delivery to delivery.

    A file's month is its last folder. Per month, service and category (null is one): ``sum_count`` and
    ``share`` (percent of the service's total) over all files up to that month, and the ``previous_share``.
    """
    files = add_delivery(spark, listing, store)
    month = F.regexp_extract("source", "([^/]+)/[^/]*$", 1)
    clean, rows = load_catalogue(spark, table_path(spark, SAVED_CATALOGUE))
    sums = category_sums_by_month(counts_of(spark, store, files).withColumn("month", month), lookup_table(clean, rows))
    total = F.sum("sum_count").over(Window.partitionBy("month", "service"))
    before = Window.partitionBy("service", "category").orderBy("month")
    shares = sums.withColumn("share", percent_of("sum_count", total))
    return shares.withColumn("previous_share", F.lag("share").over(before))


def monthly_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``delivery_report`` over the stored listing ``monthly_workbooks``."""
    return delivery_report(spark, read_listing(spark, data_dir, FOLDER_TABLE), _store(spark, data_dir, "delivery_counts"))
