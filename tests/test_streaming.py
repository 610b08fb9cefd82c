"""Streaming jobs: batches in any split, and a restart from saved progress."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dxtally.operators.frequency import code_frequency
from dxtally.plans.catalogue_jobs import catalogue_lookup_table
from dxtally.plans.reports import shares_table, categorised_frequency
from dxtally.profiles import SERVICES
from dxtally.sources.storage import _log_entries, _log_entry, read_service_results
from dxtally.sources.tables import all_valid_encounters, table_location
from dxtally.streaming.reports import start_category_report, start_code_frequency
from dxtally.streaming.workbooks import listing_stream, start_ingest
from dxtally.plans.workbook_jobs import read_listing
from dxtally.sources.workbooks import ingest_workbooks

from helpers import normalised


def _split_extracts(spark, source: str, target: str, pieces: int, first_only: bool) -> None:
    """Copy each extract into ``pieces`` files; with ``first_only`` only the first half lands."""
    for p in SERVICES:
        df = spark.read.parquet(table_location(source, p.table)).withColumn("_piece", F.abs(F.hash("*")) % pieces)
        for i in range(pieces):
            if first_only and i >= pieces // 2:
                continue
            part = df.where(F.col("_piece") == i).drop("_piece")
            part.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, f"_stage_{p.table}_{i}"))
            staged = [f for f in os.listdir(os.path.join(target, f"_stage_{p.table}_{i}")) if f.endswith(".parquet")]
            os.replace(os.path.join(target, f"_stage_{p.table}_{i}", staged[0]), os.path.join(target, f"{p.table}_{i:03d}.parquet"))


def test_code_frequency_survives_restart(spark, sf001):
    landing = tempfile.mkdtemp(prefix="dxtally-stream-")
    work = tempfile.mkdtemp(prefix="dxtally-stream-out-")
    output, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    # The streams read declared schemas from a table of the same name in the folder.
    for p in SERVICES:
        spark.read.parquet(table_location(sf001, p.table)).limit(0).write.parquet(table_location(landing, p.table))
    _split_extracts(spark, sf001, landing, 4, first_only=True)
    start_code_frequency(spark, landing, output, checkpoint, files_per_trigger=2).awaitTermination()
    _split_extracts(spark, sf001, landing, 4, first_only=False)
    start_code_frequency(spark, landing, output, checkpoint, files_per_trigger=3).awaitTermination()
    expected = code_frequency(all_valid_encounters(spark, sf001), ("service",)).select("service", "code", "label", "n")
    assert normalised(read_service_results(spark, output, "parquet").select("service", "code", "label", "n").collect()) == normalised(
        expected.collect()
    )


def test_category_report_stream_equals_batch(spark, sf001):
    landing = tempfile.mkdtemp(prefix="dxtally-stream-")
    work = tempfile.mkdtemp(prefix="dxtally-stream-out-")
    for p in SERVICES:
        spark.read.parquet(table_location(sf001, p.table)).limit(0).write.parquet(table_location(landing, p.table))
    _split_extracts(spark, sf001, landing, 3, first_only=False)
    lookup = catalogue_lookup_table(spark, sf001)
    start_category_report(spark, landing, lookup, os.path.join(work, "t"), os.path.join(work, "c"), files_per_trigger=1).awaitTermination()
    expected = shares_table(categorised_frequency(all_valid_encounters(spark, sf001), lookup, ("service",)), ("service",))
    cols = expected.columns
    got = read_service_results(spark, os.path.join(work, "t"), "parquet").select(*cols)
    assert normalised(got.collect()) == normalised(expected.collect())


def test_workbook_stream_ingests_each_file_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="dxtally-wb-stream-")
    landing = os.path.join(work, "landing")
    listing = read_listing(spark, sf001)
    listing.limit(0).write.parquet(os.path.join(landing, "extract_workbooks.parquet"))
    paths = sorted(r.path for r in listing.select("path").collect())
    output, checkpoint = os.path.join(work, "t"), os.path.join(work, "c")
    for i, path in enumerate(paths + paths[:1]):
        one = listing.where(F.col("path") == path)
        one.coalesce(1).write.parquet(os.path.join(work, f"_stage{i}"))
        staged = [f for f in os.listdir(os.path.join(work, f"_stage{i}")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(work, f"_stage{i}", staged), os.path.join(landing, f"extract_workbooks_{i:03d}.parquet"))
        start_ingest(listing_stream(spark, landing), output, checkpoint).awaitTermination()
    got = spark.read.parquet(output)
    expected = ingest_workbooks(listing)
    assert normalised(got.select(*expected.columns).collect()) == normalised(expected.collect())


def test_category_report_stream_survives_restart(spark, sf001):
    landing = tempfile.mkdtemp(prefix="dxtally-stream-")
    work = tempfile.mkdtemp(prefix="dxtally-stream-out-")
    output, checkpoint = os.path.join(work, "t"), os.path.join(work, "c")
    for p in SERVICES:
        spark.read.parquet(table_location(sf001, p.table)).limit(0).write.parquet(table_location(landing, p.table))
    lookup = catalogue_lookup_table(spark, sf001)
    _split_extracts(spark, sf001, landing, 4, first_only=True)
    start_category_report(spark, landing, lookup, output, checkpoint, files_per_trigger=2).awaitTermination()
    _split_extracts(spark, sf001, landing, 4, first_only=False)
    start_category_report(spark, landing, lookup, output, checkpoint, files_per_trigger=2).awaitTermination()
    expected = shares_table(categorised_frequency(all_valid_encounters(spark, sf001), lookup, ("service",)), ("service",))
    got = read_service_results(spark, output, "parquet").select(*expected.columns)
    assert normalised(got.collect()) == normalised(expected.collect())


def test_a_batch_rewrites_only_its_own_services(spark, sf0001):
    landing, work = tempfile.mkdtemp(prefix="dxtally-stream-"), tempfile.mkdtemp(prefix="dxtally-stream-out-")
    output, checkpoint = os.path.join(work, "t"), os.path.join(work, "c")
    for p in SERVICES:
        spark.read.parquet(table_location(sf0001, p.table)).write.parquet(table_location(landing, p.table))
    versions = lambda: _log_entry(spark, output, _log_entries(spark, output)[-1])["services"]
    start_code_frequency(spark, landing, output, checkpoint).awaitTermination()
    before = versions()
    late = table_location(landing, "surgery_extract")
    spark.read.parquet(table_location(sf0001, "surgery_extract")).where("codigo_dx_principal is not null").limit(50).write.mode("append").parquet(late)
    start_code_frequency(spark, landing, output, checkpoint).awaitTermination()
    after = versions()
    assert len(before) == 4 and {name for name in before if before[name] != after[name]} == {"Cirugia"}
    expected = code_frequency(all_valid_encounters(spark, landing), ("service",)).select("service", "code", "label", "n")
    got = read_service_results(spark, output, "parquet").select("service", "code", "label", "n")
    assert normalised(got.collect()) == normalised(expected.collect())
