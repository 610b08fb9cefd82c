"""Queries without reference SQL, checked against exact or brute-force results."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from dxtally.plans import audit_jobs, service_jobs, workbook_jobs
from dxtally.plans.service_sql import CATEGORY_REPORT_SQL
from dxtally.sources.workbooks import decode_file

from helpers import duck, ingested_rows, normalised


def _exact_code_counts(sf001):
    return duck(sf001).execute(
        """
        WITH v AS (
          SELECT 'Cirugia' AS service, codigo_dx_principal AS code, diagnostico_principal AS label
          FROM surgery_extract WHERE validar_repetidos = 'NO REPETIDO'
          UNION ALL SELECT 'Consulta externa', cod_diag_princl, diag_princ FROM outpatient_extract
          WHERE validacion_junta_directiva_y_produccion_ambulatorio = 'TENER EN CUENTA J. DIRECTIVA'
          UNION ALL SELECT 'Internacion', codigo_diagnostico_alta, texto_diagnostico_alta FROM inpatient_extract
          WHERE validacion_internacion = 'INTERNACION'
          UNION ALL SELECT 'Urgencias', cod_diag_princl, diag_princ FROM emergency_extract
          WHERE clase_de_consulta = 'Urgencias'
        )
        SELECT service, code, count(label) AS n, count(*) AS rows FROM v GROUP BY service, code
        """
    ).fetchdf()


def test_approx_distinct_codes_within_five_percent(spark, sf001):
    exact = _exact_code_counts(sf001)
    distinct = exact[exact.code.notna()].groupby("service").code.nunique()
    rows = exact.groupby("service")["rows"].sum()
    for r in audit_jobs.approx_distinct_codes(spark, sf001).collect():
        assert abs(r.approx_codes - distinct[r.service]) <= 0.05 * distinct[r.service]
        assert r.valid_rows == rows[r.service]


def test_approx_top_codes_within_bounds(spark, sf001):
    exact = _exact_code_counts(sf001)
    exact = exact[exact.code.notna()]
    got = audit_jobs.approx_top_codes(spark, sf001).collect()
    for service, group in exact.groupby("service"):
        counts = dict(zip(group.code, group.n))
        total = sum(counts.values())
        m = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        listed = [r for r in got if r.service == service]
        assert len(listed) == min(10, len(counts))
        assert sorted(r.rank for r in listed) == list(range(1, len(listed) + 1))
        for r in listed:
            assert abs(r.est_n - counts[r.code]) <= 0.001 * total
            assert counts[r.code] >= m - 0.002 * total
        names = {r.code for r in listed}
        assert all(c in names for c, n in counts.items() if n > m + 0.002 * total)


def test_stage_snapshots_are_the_report_stages(spark, sf001):
    stages = service_jobs.stage_snapshots(spark, sf001)
    report = duck(sf001).execute(CATEGORY_REPORT_SQL).fetchall()
    cols = ["code", "n", "label", "category", "subcategory", "sum_count", "percentage_group", "total_count"]
    expect = {
        "frequency": [(r[1], r[2], r[3], None, None, None, None, None) for r in report],
        "categorised": [(r[1], r[2], r[3], r[4], r[5], None, None, None) for r in report],
        "ordered": [(r[1], r[2], r[3], r[4], r[5], r[6], None, None) for r in report],
        "totalled": [(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in report],
    }
    for stage, rows in expect.items():
        got = stages.where(F.col("stage") == stage).select(*cols).collect()
        assert normalised(got) == normalised(rows), stage


def test_stage_snapshots_write_only_when_asked(spark, sf001):
    before = spark.conf.get("dxtally.output.dir", None)
    folder = tempfile.mkdtemp(prefix="dxtally-stages-")
    spark.conf.set("dxtally.output.dir", folder)
    try:
        service_jobs.stage_snapshots(spark, sf001, write=False).count()
        assert not any("stage_" in d for _, dirs, _ in os.walk(folder) for d in dirs)
        service_jobs.stage_snapshots(spark, sf001, write=True).count()
        assert any("stage_totalled" in d for _, dirs, _ in os.walk(folder) for d in dirs)
    finally:
        if before is None:
            spark.conf.unset("dxtally.output.dir")
        else:
            spark.conf.set("dxtally.output.dir", before)


def test_require_columns(spark, sf001):
    rows = audit_jobs.require_columns(spark, sf001).collect()
    assert len(rows) == 17 and all(r.present for r in rows)
    folder = tempfile.mkdtemp(prefix="dxtally-columns-")
    for name in os.listdir(sf001):
        if name.endswith(".parquet") and name[:-8] in (
            "surgery_extract", "outpatient_extract", "inpatient_extract", "diagnosis_catalogue"
        ):
            os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    spark.read.parquet(os.path.join(sf001, "emergency_extract.parquet")).drop("diag_princ").write.parquet(
        os.path.join(folder, "emergency_extract.parquet")
    )
    missing = [(r.table_name, r.role) for r in audit_jobs.require_columns(spark, folder).collect() if not r.present]
    assert missing == [("emergency_extract", "label")]


def test_workbook_jobs_match_a_decoder_run_without_spark(spark, sf001):
    listing = duckdb.connect().execute(f"SELECT path, content FROM '{sf001}/extract_workbooks.parquet'").fetchall()
    rows = [r for path, content in listing for r in ingested_rows(path, content)]
    got = workbook_jobs.workbook_ingest(spark, sf001).collect()
    assert normalised(got) == normalised(rows)
    files = [decode_file(path, content)[0] for path, content in listing]
    checks = [(f.source_file, f.service, f.data_rows, f.missing_columns) for f in files]
    assert normalised(workbook_jobs.workbook_validation(spark, sf001).collect()) == normalised(checks)

    con = duck(sf001)
    con.register("ingested", pd.DataFrame(rows, columns=["source_file", "source_row", "service", "flag", "code", "label"]))
    expected = con.execute(
        """
        WITH keep AS (SELECT * FROM (VALUES ('Cirugia', 'NO REPETIDO'), ('Consulta externa', 'TENER EN CUENTA J. DIRECTIVA'),
                      ('Internacion', 'INTERNACION'), ('Urgencias', 'Urgencias')) t(service, keep_value)),
        kept AS (SELECT service, code, label FROM ingested JOIN keep USING (service) WHERE flag = keep_value AND code IS NOT NULL),
        counts AS (SELECT service, code, count(label) AS n FROM kept GROUP BY service, code),
        freq AS (SELECT service, code, n, label FROM counts JOIN (SELECT DISTINCT service, code, label FROM kept) USING (service, code)),
        firsts AS (SELECT cod_4 AS code, categoria AS category, subcategoria AS subcategory FROM diagnosis_catalogue
                   QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1),
        t AS (SELECT service, freq.code, n, label, category, subcategory,
                     CASE WHEN category IS NOT NULL THEN CAST(sum(n) OVER (PARTITION BY service, category) AS BIGINT) END AS sum_count,
                     CAST(sum(n) OVER (PARTITION BY service) AS BIGINT) AS total_count
              FROM freq LEFT JOIN firsts ON freq.code = firsts.code)
        SELECT service, CAST(row_number() OVER (PARTITION BY service ORDER BY sum_count DESC NULLS LAST,
               category ASC NULLS LAST, n DESC, code, label ASC NULLS LAST) AS INTEGER) AS pos,
               code, n, label, category, subcategory, sum_count,
               (CAST(n AS DOUBLE) / nullif(sum_count, 0)) * 100, total_count,
               (CAST(sum_count AS DOUBLE) / nullif(total_count, 0)) * 100
        FROM t
        """
    ).fetchall()
    assert normalised(workbook_jobs.workbook_category_report(spark, sf001).collect()) == normalised(expected)
