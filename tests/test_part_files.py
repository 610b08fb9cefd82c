"""Tables whose part files don't all have the same columns."""

from __future__ import annotations

import shutil

import pytest

from dxtally.plans import audit_jobs, service_jobs
from dxtally.profiles import SERVICES
from dxtally.sources.footers import _by_spark, file_layouts
from dxtally.sources.tables import read_columns
from dxtally.streaming.reports import streaming_code_frequency


@pytest.fixture
def mixed_folder(spark, sf0001, tmp_path):
    """All tables, with half of the emergency extract in part files that lack the label column."""
    for name in [*(p.table for p in SERVICES), "diagnosis_catalogue"]:
        if name != "emergency_extract":
            shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    extract = spark.read.parquet(f"{sf0001}/emergency_extract.parquet")
    path = f"{tmp_path}/emergency_extract.parquet"
    extract.where("nro_atencion % 2 = 0").repartition(3).write.parquet(path)
    extract.where("nro_atencion % 2 = 1").drop("diag_princ").repartition(2).write.mode("append").parquet(path)
    return str(tmp_path)


def test_a_column_missing_in_some_files_stops_reports_and_streams(spark, mixed_folder):
    for job in (service_jobs.count_by_code, service_jobs.category_report, streaming_code_frequency):
        with pytest.raises(ValueError, match=r"emergency_extract: .*part-.* and 1 other file\(s\) lack column\(s\): diag_princ"):
            job(spark, mixed_folder)
    present = {(r.table_name, r.column_name): r.present for r in audit_jobs.require_columns(spark, mixed_folder).collect()}
    assert [key for key, found in present.items() if not found] == [("emergency_extract", "diag_princ")]


def test_columns_that_no_report_needs_may_differ(spark, mixed_folder):
    path = f"{mixed_folder}/emergency_extract.parquet"
    assert read_columns(spark, path, ["cod_diag_princl"], "emergency_extract").count() == spark.read.parquet(path).count()


def test_a_replaced_file_is_noticed(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    spark.createDataFrame([(1, 2)], "a int, b int").write.parquet(path)
    assert read_columns(spark, path, ["a", "b"], "t").collect() == [(1, 2)]
    spark.createDataFrame([(3,)], "a int").write.mode("append").parquet(path)
    with pytest.raises(ValueError, match=r"lacks? column.*: b"):
        read_columns(spark, path, ["a", "b"], "t")


def test_partition_folders_count_as_columns_and_both_readers_agree(spark, tmp_path):
    path = f"{tmp_path}/some table.parquet"
    spark.createDataFrame([(1, "x", 2), (2, "y z", 3)], "a int, b string, `c.d` int").write.partitionBy("b").parquet(path)
    assert [x.columns for x in file_layouts(spark, path)] == [{"a", "b", "c.d"}] * len(file_layouts(spark, path))
    assert read_columns(spark, path, ["a", "b"], "t").count() == 2
    files = spark.read.parquet(path).inputFiles()
    assert sorted(_by_spark(spark, files)) == sorted((f, ["a", "c.d"]) for f in files)
