"""Per-service result storage, unknown services and missing columns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dxtally.operators.prepare import keep_columns, require_columns
from dxtally.plans import audit_jobs, hospital_jobs, service_jobs
from dxtally.sources.storage import read_service_results, write_service_results
from dxtally.sources.tables import normalized_extract, read_columns

from helpers import normalised


def test_rewrite_replaces_only_own_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dxtally-sink-"), "results")
    first = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "service string, v int")
    write_service_results(first, path, ["A", "B"])
    write_service_results(spark.createDataFrame([("A", 9)], "service string, v int"), path, ["A"])
    got = sorted(tuple(r) for r in read_service_results(spark, path).select("service", "v").collect())
    assert got == [("A", 9), ("B", 3)]


def test_empty_result_clears_own_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dxtally-sink-"), "results")
    write_service_results(spark.createDataFrame([("A", 1), ("B", 3)], "service string, v int"), path, ["A", "B"])
    empty = spark.createDataFrame([], "service string, v int")
    write_service_results(empty, path, ["A"])
    got = sorted(tuple(r) for r in read_service_results(spark, path).select("service", "v").collect())
    assert got == [("B", 3)]


def test_accented_service_name_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dxtally-sink-"), "results")
    df = spark.createDataFrame([("Consulta externa", 1), ("Internación/2", 2)], "service string, v int")
    write_service_results(df, path, ["Consulta externa", "Internación/2"])
    write_service_results(spark.createDataFrame([], "service string, v int"), path, ["Internación/2"])
    got = sorted(tuple(r) for r in read_service_results(spark, path).select("service", "v").collect())
    assert got == [("Consulta externa", 1)]


def test_unknown_service_fails_before_reading(spark):
    with pytest.raises(ValueError, match="unknown service"):
        normalized_extract(spark, "/nonexistent/folder", "Pediatria")
    with pytest.raises(ValueError, match="unknown service"):
        service_jobs.category_report(spark, "/nonexistent/folder", "Pediatria")
    with pytest.raises(ValueError, match="unknown service"):
        hospital_jobs.all_services_report(spark, "/nonexistent/folder", ["Urgencias", "Pediatria"])


def test_missing_columns_are_named(spark):
    folder = tempfile.mkdtemp(prefix="dxtally-extract-")
    path = os.path.join(folder, "emergency_extract.parquet")
    spark.createDataFrame([("Urgencias", "J069")], "clase_de_consulta string, COD_DIAG_PRINCL string").write.parquet(path)
    with pytest.raises(ValueError, match="cod_diag_princl, diag_princ"):
        read_columns(spark, path, ["clase_de_consulta", "cod_diag_princl", "diag_princ"], "emergency_extract")
    with pytest.raises(ValueError, match="lacks column"):
        service_jobs.category_report(spark, folder)


def test_require_columns_is_exact():
    with pytest.raises(ValueError, match="Diag.Princ"):
        require_columns(["Clase de consulta", "Cod Diag Princl", "diag.princ"], ["Cod Diag Princl", "Diag.Princ"])
    with pytest.raises(ValueError, match="not a table"):
        require_columns(None, ["x"])


def test_keep_columns_tolerates_absent_and_dotted_names(spark):
    df = spark.createDataFrame([("u", "J069", "IRA", 1)], "`Clase de consulta` string, `Cod Diag Princl` string, `Diag.Princ` string, extra int")
    kept = keep_columns(df, ["Diag.Princ", "missing", "Clase de consulta"])
    assert kept.columns == ["Diag.Princ", "Clase de consulta"]
    assert kept.collect()[0][0] == "IRA"
    with pytest.warns(UserWarning):
        unchanged = keep_columns(df, ["nothing"])
    assert unchanged.columns == df.columns


def test_valid_rows_is_exact(spark):
    df = spark.createDataFrame(
        [("Urgencias",), ("urgencias",), ("Urgencias ",), (" Urgencias",), ("URGENCIAS",), (None,)], "f string"
    )
    from dxtally.operators.prepare import valid_rows

    assert [r.f for r in valid_rows(df, "f", "Urgencias").collect()] == ["Urgencias"]
    assert valid_rows(df, "f", "Urgencias").where(F.col("f").isNull()).count() == 0


def test_named_scan_resolves_every_dataset(spark, sf001):
    assert service_jobs.named_scan(spark, sf001, "Cirugia").columns[0] == "nro_cirugia"
    assert "cod_4" in service_jobs.named_scan(spark, sf001, "diagnosis_catalogue").columns
    assert service_jobs.named_scan(spark, sf001, "clean_catalogue").columns == ["source_row", "code", "category", "subcategory"]
    with pytest.raises(ValueError, match="unknown dataset"):
        service_jobs.named_scan(spark, sf001, "Pediatria")


def test_report_under_workbook_headers(spark, sf001):
    cols = service_jobs.report_with_workbook_headers(spark, sf001).columns
    assert cols == [
        "pos", "Codigo_Diagnostico", "Count", "Diagnostico", "CATEGORÍA", "SUBCATEGORÍA",
        "SUM_COUNT", "PERCENTAGE_GROUP", "TOTAL_COUNT", "GROUP_PERCENTAGE",
    ]


def test_empty_service_gives_empty_stored_report(spark, sf001):
    folder = tempfile.mkdtemp(prefix="dxtally-empty-")
    for name in os.listdir(sf001):
        if name.endswith(".parquet") and name != "emergency_extract.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    # Made-up emergency rows whose flags never pass.
    spark.read.parquet(os.path.join(sf001, "emergency_extract.parquet")).withColumn(
        "clase_de_consulta", F.lit("urgencias")
    ).write.parquet(os.path.join(folder, "emergency_extract.parquet"))
    report = service_jobs.category_report(spark, folder)
    assert report.count() == 0
    assert report.columns == [
        "pos", "code", "n", "label", "category", "subcategory",
        "sum_count", "percentage_group", "total_count", "group_percentage",
    ]
    every = hospital_jobs.all_services_report(spark, folder)
    assert every.where(F.col("service") == "Urgencias").count() == 0
    assert every.where(F.col("service") == "Cirugia").count() > 0


def test_csv_inputs_give_the_same_reports(spark, sf001):
    folder = tempfile.mkdtemp(prefix="dxtally-csv-")
    tables = [
        "surgery_extract", "outpatient_extract", "inpatient_extract", "emergency_extract", "diagnosis_catalogue",
    ]
    for table in tables:
        (
            spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(folder, f"{table}.csv"))
        )
    expected = {
        "report": normalised(hospital_jobs.all_services_report(spark, sf001).collect()),
        "rejected": normalised(audit_jobs.rejected_rows(spark, sf001).collect()),
        "coverage": normalised(audit_jobs.catalogue_coverage(spark, sf001).collect()),
    }
    spark.conf.set("dxtally.input.format", "csv")
    try:
        got = {
            "report": normalised(hospital_jobs.all_services_report(spark, folder).collect()),
            "rejected": normalised(audit_jobs.rejected_rows(spark, folder).collect()),
            "coverage": normalised(audit_jobs.catalogue_coverage(spark, folder).collect()),
        }
    finally:
        spark.conf.unset("dxtally.input.format")
    assert got == expected


def test_csv_results_read_back_with_their_types(spark, sf001):
    expected = normalised(hospital_jobs.all_services_report(spark, sf001).collect())
    one = normalised(service_jobs.category_report(spark, sf001).collect())
    before = spark.conf.get("dxtally.output.dir", None)
    spark.conf.set("dxtally.output.dir", tempfile.mkdtemp(prefix="dxtally-csv-out-"))
    spark.conf.set("dxtally.output.format", "csv")
    try:
        report = hospital_jobs.all_services_report(spark, sf001)
        assert dict(report.dtypes)["pos"] == "int" and dict(report.dtypes)["percentage_group"] == "double"
        assert normalised(report.collect()) == expected
        assert normalised(service_jobs.category_report(spark, sf001).collect()) == one
    finally:
        spark.conf.unset("dxtally.output.format")
        if before is None:
            spark.conf.unset("dxtally.output.dir")
        else:
            spark.conf.set("dxtally.output.dir", before)


def test_several_services_keep_others_untouched(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dxtally-sink-"), "results")
    schema = "service string, v int"
    write_service_results(spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], schema), path, ["A", "B", "C"])
    write_service_results(spark.createDataFrame([("A", 7)], schema), path, ["A", "B"])
    got = sorted(tuple(r) for r in read_service_results(spark, path).select("service", "v").collect())
    assert got == [("A", 7), ("C", 3)]
    write_service_results(spark.createDataFrame([("B", 5), ("C", 6)], schema), path, ["A", "B", "C"])
    got = sorted(tuple(r) for r in read_service_results(spark, path).select("service", "v").collect())
    assert got == [("B", 5), ("C", 6)]


def test_command_line_runs_a_job(spark, sf001):
    from dxtally import cli

    assert {"category_report", "all_services_report", "workbook_ingest", "rejected_rows"} <= set(cli.available_jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="dxtally-cli-"), "report")
    cli.main(["category_report", sf001, "--service", "Cirugia", "--output", out])
    stored = spark.read.parquet(out)
    assert normalised(stored.collect()) == normalised(service_jobs.category_report(spark, sf001, "Cirugia").collect())
    with pytest.raises(ValueError, match="unknown job"):
        cli.run(spark, "no_such_job", sf001)
    with pytest.raises(ValueError, match="takes no --service"):
        cli.run(spark, "all_services_report", sf001, "Cirugia")
