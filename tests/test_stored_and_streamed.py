"""Folder tables in streams, codes and labels kept whole, damaged workbooks, and results without rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dxtally.plans import audit_jobs, hospital_jobs, service_jobs
from dxtally.profiles import SERVICES
from dxtally.sources.storage import read_service_results, write_service_results
from dxtally.sources.workbooks import _number_text, ingest_workbooks, spread_files, validate_workbooks
from dxtally.streaming.reports import streaming_code_frequency
from dxtally.streaming.workbooks import landing_stream


@pytest.fixture
def folder_tables(spark, sf001, tmp_path):
    """The extracts, one as a single file and the others as folders of part files."""
    for k, profile in enumerate(SERVICES):
        extract = spark.read.parquet(f"{sf001}/{profile.table}.parquet")
        if k:
            extract.repartition(3).write.parquet(f"{tmp_path}/{profile.table}.parquet")
        else:
            extract.toPandas().to_parquet(f"{tmp_path}/{profile.table}.parquet", coerce_timestamps="us")
    return str(tmp_path)


def test_stream_reads_folders_and_single_files(spark, sf001, folder_tables):
    columns = ["service", "code", "label", "n"]
    streamed = streaming_code_frequency(spark, folder_tables).select(columns)
    stored = hospital_jobs.all_services_code_frequency(spark, sf001).select(columns)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, stored.collect()))


def test_nothing_rejected_gives_an_empty_table(spark, sf001, tmp_path):
    for profile in SERVICES:
        extract = spark.read.parquet(f"{sf001}/{profile.table}.parquet").limit(5)
        good = extract.withColumn(profile.flag_column, F.lit(profile.keep_value)).withColumn(profile.code_column, F.lit("J069"))
        good.write.parquet(f"{tmp_path}/{profile.table}.parquet")
    assert audit_jobs.rejected_rows(spark, str(tmp_path)).count() == 0


def test_emptied_service_has_no_rows_with_dynamic_overwrites(spark, tmp_path):
    rows = spark.createDataFrame([("a", "line\nbreak"), ("b", "x")], "service string, label string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for kind in ("parquet", "csv"):
            path = f"{tmp_path}/{kind}"
            write_service_results(rows, path, ["a", "b"], kind)
            write_service_results(rows.where("service = 'a'"), path, ["a", "b"], kind)
            found = read_service_results(spark, path, kind, rows.schema).collect()
            assert [tuple(r) for r in found] == [("a", "line\nbreak")]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_whole_numbers_are_written_in_full():
    assert _number_text("1E+17") == "100000000000000000"
    assert _number_text("2.50") == "2.5"


def test_each_workbook_has_a_task_and_damaged_ones_no_rows(spark):
    # Made-up contents: none is a workbook, as after an upload that was cut off.
    listing = spark.createDataFrame([(f"{k}.xlsx", bytearray(b"PK cut off")) for k in range(12)], "path string, content binary")
    placed = spread_files(listing).groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in placed] == [1] * 12
    assert ingest_workbooks(listing).count() == 0
    found = validate_workbooks(listing).collect()
    assert len(found) == 12 and {r.service for r in found} == {None}


def test_landing_stream_starts(spark, tmp_path):
    assert landing_stream(spark, str(tmp_path)).isStreaming


@pytest.mark.parametrize("job", [
    service_jobs.attach_labels, service_jobs.catalogue_lookup, service_jobs.category_totals, service_jobs.attach_total, service_jobs.stage_snapshots,
])
def test_single_steps_scan_the_extract_once(spark, sf001, job):
    rows = job(spark, sf001)
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet .*emergency_extract", plan)) == 1
