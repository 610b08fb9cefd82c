"""Counts of valid encounters for each input file, kept so that a file is read only once.

The store holds, for every file already counted, how many of its valid rows carry each code
and label. Such counts add up over files, so a report over all files needs a scan
of the new ones alone. A file that has changed, by its ``stamp`` (length and modification
time), is counted anew, and one that is gone no longer counts.

Each run adds its counts in one step (see ``dxtally.sources.storage``). Should two runs
have counted the same file, the counts of the later one hold.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxtally.sources.storage import has_results, read_service_results, write_service_results

_RUN = "run"
STORE_SCHEMA = "source string, stamp string, service string, code string, label string, label_n bigint, run string"


def file_stamps(listing: DataFrame) -> DataFrame:
    """``source, stamp`` of each file of a binary-file listing; no contents are read."""
    return listing.select(F.col("path").alias("source"), F.concat_ws("/", F.col("length"), F.unix_micros("modificationTime")).alias("stamp"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType.fromDDL(STORE_SCHEMA)
    if not has_results(spark, path):
        return spark.createDataFrame([], schema)
    return read_service_results(spark, path, "parquet", schema, _RUN)


def _counted(stored: DataFrame) -> DataFrame:
    """The newest run that counted each file, and the stamp that it had then."""
    files = stored.where(F.col("service").isNull()).groupBy("source").agg(F.max(F.struct(_RUN, "stamp")).alias("last"))
    return files.select("source", "last.run", "last.stamp")


def uncounted(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """Those of ``files`` (``source, stamp``) that the store lacks or knows by another stamp."""
    return files.join(_counted(_stored(spark, path)), ["source", "stamp"], "left_anti")


def add_counts(path: str, counts: DataFrame, files: DataFrame) -> None:
    """Add counts ``source, service, code, label, label_n`` of newly counted ``files`` (``source, stamp``).

    A file without valid rows is remembered too, by a row without a service.
    """
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows = files.select("source", "stamp").unionByName(counts, allowMissingColumns=True)
    names = T.StructType.fromDDL(STORE_SCHEMA).fieldNames()
    write_service_results(rows.withColumn(_RUN, F.lit(run)).select(names), path, [run], "parquet", _RUN)


def counts_of(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """The stored counts of ``files`` (``source, stamp``), once for each file."""
    stored = _stored(spark, path)
    current = _counted(stored).join(files, ["source", "stamp"], "left_semi").select("source", _RUN)
    return stored.where(F.col("service").isNotNull()).join(current, ["source", _RUN]).drop("stamp", _RUN)
