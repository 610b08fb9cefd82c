"""Stored per-service results: readers, failed runs and runs that end together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from dxtally.sources import storage
from dxtally.sources.storage import read_service_results, superseded_folders, write_service_results

SCHEMA = "service string, v int"


def _rows(found) -> list[tuple]:
    return sorted(tuple(r) for r in found.collect())


def test_results_read_before_a_run_stay_whole(spark, tmp_path):
    path = f"{tmp_path}/results"
    write_service_results(spark.createDataFrame([("A", 1), ("B", 2)], SCHEMA), path, ["A", "B"])
    before = read_service_results(spark, path)
    write_service_results(spark.createDataFrame([("A", 9)], SCHEMA), path, ["A"])
    write_service_results(spark.createDataFrame([], SCHEMA), path, ["A", "B"])
    assert _rows(before) == [("A", 1), ("B", 2)]
    assert _rows(read_service_results(spark, path)) == []
    assert len(superseded_folders(spark, path)) == 3


def test_nobody_sees_a_run_before_it_is_complete(spark, tmp_path, monkeypatch):
    path, seen, add = f"{tmp_path}/results", [], storage._add_log_entry
    write_service_results(spark.createDataFrame([("A", 1), ("B", 2)], SCHEMA), path, ["A", "B"])

    def look_first(*args):
        seen.append(_rows(read_service_results(spark, path)))  # all new rows are written, none is announced
        return add(*args)

    monkeypatch.setattr(storage, "_add_log_entry", look_first)
    write_service_results(spark.createDataFrame([("A", 8), ("B", 9)], SCHEMA), path, ["A", "B"])
    assert seen == [[("A", 1), ("B", 2)]] and _rows(read_service_results(spark, path)) == [("A", 8), ("B", 9)]
    failing = spark.createDataFrame([("A", 5)], SCHEMA).withColumn("v", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        write_service_results(failing, path, ["A"])
    assert _rows(read_service_results(spark, path)) == [("A", 8), ("B", 9)]


def test_runs_that_end_together_both_count(spark, tmp_path):
    path, names = f"{tmp_path}/results", [f"s{k}" for k in range(8)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda name: write_service_results(spark.createDataFrame([(name, 1)], SCHEMA), path, [name]), names))
    assert _rows(read_service_results(spark, path)) == [(name, 1) for name in names]
