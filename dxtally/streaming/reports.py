"""Structured Streaming: keep frequencies, reports and ingested workbooks current.

Encounter rows stream in from the four extracts (Parquet files landing in
folders). The stream's state is one count per (service, code, label), kept in
the checkpoint folder with the source offsets. A micro-batch hands only the counts that
it changed to ``foreachBatch``. They are merged into the stored counts of their
services, from which those services' results are built anew; the others are
neither read nor written. Counts are totals that only grow, so merging keeps the
largest, and a batch that is replayed after a stop changes nothing.

Results are stored in versions (see ``dxtally.sources.storage``): read them with
``read_service_results``. The merged counts lie beside them in ``_label_counts``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dxtally.operators.catalogue import catalogue_lookup
from dxtally.operators.frequency import frequency_from_label_counts, label_counts
from dxtally.plans.catalogue_jobs import catalogue_lookup_table
from dxtally.plans.reports import shares_table
from dxtally.profiles import SERVICES, ServiceProfile
from dxtally.sources.footers import require_in_every_file
from dxtally.sources.storage import has_results, read_service_results, write_service_results
from dxtally.sources.tables import file_schema, normalise, table_layouts, table_location
from dxtally.workspace import run_path

BY = ("service",)
COUNTS_SCHEMA = "service string, code string, label string, label_n bigint"
FREQUENCY_SCHEMA = "service string, code string, label string, n bigint"
REPORT_SCHEMA = (
    "service string, code string, n bigint, label string, category string, subcategory string, "
    "sum_count bigint, percentage_group double, total_count bigint, group_percentage double"
)


def extract_stream(
    spark: SparkSession,
    folder: str,
    profile: ServiceProfile,
    file_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Valid rows of one service's extract files as they land in ``folder``, normalised.

    The schema is declared from the service's three columns; ``file_glob``
    picks the service's files when several extracts share a folder. Files that are there at
    the start must all have the three columns; else a ``ValueError`` names what is missing where.
    """
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob is None:
        path = table_location(folder, profile.table)
        require_in_every_file(table_layouts(spark, path), profile.columns, profile.table)
        stored = {f.name: f.dataType for f in file_schema(spark, path).fields}
    else:
        stored = {}
    declared = T.StructType([T.StructField(c, stored.get(c, T.StringType()), True) for c in profile.columns])
    # The pattern is part of the path, so it finds single files and folders of part files alike.
    raw = reader.schema(declared).parquet(f"{folder.rstrip('/')}/{file_glob or f'{profile.table}*.parquet'}")
    return normalise(raw.where(F.col(f"`{profile.flag_column}`") == F.lit(profile.keep_value)), profile)


def encounter_streams(
    spark: SparkSession,
    folder: str,
    profiles: Sequence[ServiceProfile] = SERVICES,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Valid rows of several services' extract streams in one normalised stream."""
    streams = [extract_stream(spark, folder, p, files_per_trigger=files_per_trigger) for p in profiles]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _read_result(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest results (empty when no rows were ever written)."""
    declared = T.StructType.fromDDL(schema)
    if not has_results(spark, output):
        return spark.createDataFrame([], declared)
    return read_service_results(spark, output, "parquet", declared)


def _merged_counts(changed: DataFrame, services: list[str], path: str) -> DataFrame:
    """Store the changed counts with the others of the given services; all their counts as stored."""
    spark = changed.sparkSession
    stored = _read_result(spark, path, COUNTS_SCHEMA).where(F.col("service").isin(services))
    both = stored.unionByName(changed).groupBy("service", "code", "label").agg(F.max("label_n").alias("label_n"))
    write_service_results(both, path, services, "parquet")
    return _read_result(spark, path, COUNTS_SCHEMA).where(F.col("service").isin(services))


def _run(
    counts: DataFrame, build: Callable[[DataFrame], DataFrame], output: str, checkpoint: str, once: bool
) -> StreamingQuery:
    """Keep the results that ``build`` makes of label counts current at ``output``, service by service."""

    def refresh(changed: DataFrame, epoch_id: int) -> None:
        changed.persist()
        try:
            services = sorted(r.service for r in changed.select("service").distinct().collect())
            if services:
                merged = _merged_counts(changed.select("service", "code", "label", "label_n"), services, f"{output}/_label_counts")
                write_service_results(build(merged), output, services, "parquet")
        finally:
            changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def frequencies(pairs: DataFrame) -> DataFrame:
    """The frequency table from label counts."""
    return frequency_from_label_counts(pairs, BY).select("service", "code", "label", "n")


def start_code_frequency(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the per-service frequency table at ``output`` current."""
    counts = label_counts(encounter_streams(spark, folder, files_per_trigger=files_per_trigger), BY)
    return _run(counts, frequencies, output, checkpoint, once)


def start_category_report(
    spark: SparkSession,
    folder: str,
    lookup: DataFrame,
    output: str,
    checkpoint: str,
    once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the per-service category report at ``output`` current against a static lookup."""
    counts = label_counts(encounter_streams(spark, folder, files_per_trigger=files_per_trigger), BY)
    build = lambda pairs: shares_table(catalogue_lookup(frequency_from_label_counts(pairs, BY), lookup), BY)  # no ``pos``
    return _run(counts, build, output, checkpoint, once)


def streaming_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four extracts to completion and return the frequency table it keeps."""
    run = run_path(spark, "streaming_code_frequency")
    output = f"{run}/table"
    query = start_code_frequency(spark, data_dir, output, f"{run}/checkpoint")
    query.awaitTermination()
    return _read_result(spark, output, FREQUENCY_SCHEMA)


def streaming_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four extracts to completion and return the category report it keeps."""
    lookup = catalogue_lookup_table(spark, data_dir)
    run = run_path(spark, "streaming_category_report")
    output = f"{run}/table"
    query = start_category_report(
        spark, data_dir, lookup, output, f"{run}/checkpoint"
    )
    query.awaitTermination()
    return _read_result(spark, output, REPORT_SCHEMA)
