"""Plan checks: pruned and filtered scans, broadcast lookups, no Python in the reports."""

from __future__ import annotations

import re

from dxtally.plans.catalogue_jobs import catalogue_lookup_table
from dxtally.plans.reports import category_report
from dxtally.plans.workbook_jobs import read_listing
from dxtally.profiles import EMERGENCY
from dxtally.sources.tables import all_valid_encounters, valid_encounters
from dxtally.sources.workbooks import ingest_workbooks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _executed(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _report(spark, data_dir, services=False):
    enc = all_valid_encounters(spark, data_dir) if services else valid_encounters(spark, data_dir, EMERGENCY)
    return category_report(enc, catalogue_lookup_table(spark, data_dir), with_position=False)


def test_scan_is_pruned_and_filtered(spark, sf001):
    plan = _report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "emergency_extract" in line]
    assert scans, plan
    for line in scans:
        assert "EqualTo(clase_de_consulta,Urgencias)" in line
        read = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert sorted(f.split(":")[0] for f in read.split(",")) == ["clase_de_consulta", "cod_diag_princl", "diag_princ"]


def test_encounters_are_scanned_once(spark, sf001):
    plan = _executed(_report(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len([line for line in scans if "emergency_extract" in line]) == 1, plan
    assert "ReusedExchange" in plan


def test_each_extract_is_scanned_once_for_all_services(spark, sf001):
    plan = _executed(_report(spark, sf001, services=True))
    for table in ("surgery_extract", "outpatient_extract", "inpatient_extract", "emergency_extract"):
        assert sum(1 for line in plan.splitlines() if "FileScan parquet" in line and table in line) == 1, table


def test_lookup_and_totals_are_broadcast_without_nested_loops(spark, sf001):
    for services in (False, True):
        plan = _executed(_report(spark, sf001, services))
        assert "BroadcastHashJoin" in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_in_reports(spark, sf001):
    plan = _executed(_report(spark, sf001, services=True))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_ingest_decodes_in_arrow_batches(spark, sf001):
    plan = ingest_workbooks(read_listing(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan
