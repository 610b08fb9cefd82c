"""Workbook ingest and validation on small generated workbooks.

All workbook contents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dxtally.plans.reports import category_report
from dxtally.operators.catalogue import first_per_code
from dxtally.functions.services import keep_value_of
from dxtally.sources.workbooks import NULL_TOKENS, ingest_workbooks, validate_workbooks
from dxtally.plans import workbook_jobs

from helpers import ingested_rows
from xlsx_builder import build_xlsx

def S(text):
    return ("s", text)

def I(text):
    return ("inline", text)


EMERGENCY_HEADER = [S("Nro Atencion"), S("Observaciones"), S("Diag.Princ"), S("Clase de consulta"), S("Cod Diag Princl")]
EMERGENCY_ROWS = [
    [("n", "100"), None, S("IRA"), S("Urgencias"), S("J069")],
    [("n", "101"), S("nota"), ("rich", ["Neumo", "nía"]), I("Urgencias"), S("J189")],
    [("n", "102"), None, S("NA"), ("f", ('TRIM("Urgencias")', "Urgencias")), ("e", "#N/A")],
    [("n", "103"), None, I(" con espacio "), S("Urgencias "), ("n", "123")],
    [("n", "104.0"), None, None, None, None],
]
SURGERY_HEADER = [S("Codigo DX Principal"), S("VALIDAR REPETIDOS"), S("Diagnostico Principal")]
SURGERY_ROWS = [[S("A090"), S("NO REPETIDO"), S("Diarrea")], [S("A090"), S("REPETIDO"), S("NULL")]]
SUMMARY_SHEET = ("Resumen", [[S("Total filas"), ("n", "5")]])


def _listing(spark, files: dict[str, bytes]):
    rows = [(path, content) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, content binary")


@pytest.fixture(scope="module")
def files():
    return {
        "file:/landing/Extracto Urgencias ñandú (1).xlsx": build_xlsx(
            [("Datos", [EMERGENCY_HEADER, *EMERGENCY_ROWS]), SUMMARY_SHEET], first_part="sheet2.xml"
        ),
        "file:/landing/Extracto Cirugía.xlsx": build_xlsx(
            [("Datos", [SURGERY_HEADER, *SURGERY_ROWS]), SUMMARY_SHEET], first_part="sheet1.xml"
        ),
        "file:/landing/Consulta vacía.xlsx": build_xlsx(
            [("Datos", [[S("VALIDACIÓN JUNTA DIRECTIVA Y PRODUCCIÓN AMBULATORIO"), S("Cod Diag Princl")]])]
        ),
        "file:/landing/otro.xlsx": build_xlsx([("Datos", [[S("Columna"), S("Otra")], [S("x"), S("y")]])]),
    }


def test_ingest_rows(spark, files):
    rows = {(r.source_file, r.source_row): r for r in ingest_workbooks(_listing(spark, files)).collect()}
    u = "file:/landing/Extracto Urgencias ñandú (1).xlsx"
    c = "file:/landing/Extracto Cirugía.xlsx"
    assert len(rows) == 7
    assert tuple(rows[(u, 2)])[2:] == ("Urgencias", "Urgencias", "J069", "IRA")
    assert tuple(rows[(u, 3)])[2:] == ("Urgencias", "Urgencias", "J189", "Neumonía")
    assert tuple(rows[(u, 4)])[2:] == ("Urgencias", "Urgencias", None, None)
    assert tuple(rows[(u, 5)])[2:] == ("Urgencias", "Urgencias ", "123", " con espacio ")
    assert tuple(rows[(u, 6)])[2:] == ("Urgencias", None, None, None)
    assert tuple(rows[(c, 2)])[2:] == ("Cirugia", "NO REPETIDO", "A090", "Diarrea")
    assert tuple(rows[(c, 3)])[2:] == ("Cirugia", "REPETIDO", "A090", None)


def test_null_tokens(spark):
    header = [S("Clase de consulta"), S("Cod Diag Princl"), S("Diag.Princ")]
    tokens = sorted(NULL_TOKENS)
    data = [[S("Urgencias"), S("J069"), S(t)] for t in tokens] + [[S("Urgencias"), S("J069"), S("n.a.")]]
    listing = _listing(spark, {"file:/t.xlsx": build_xlsx([("Datos", [header, *data])])})
    labels = [r.label for r in ingest_workbooks(listing).orderBy("source_row").collect()]
    assert labels == [None] * len(tokens) + ["n.a."]


def test_validation(spark, files):
    result = {r.source_file: tuple(r)[1:] for r in validate_workbooks(_listing(spark, files)).collect()}
    assert result["file:/landing/Extracto Urgencias ñandú (1).xlsx"] == ("Urgencias", 5, [])
    assert result["file:/landing/Extracto Cirugía.xlsx"] == ("Cirugia", 2, [])
    assert result["file:/landing/Consulta vacía.xlsx"] == ("Consulta externa", 0, ["Diag.Princ"])
    assert result["file:/landing/otro.xlsx"] == (None, 1, None)


def test_landing_folder_matches_table_listing(spark, files):
    folder = tempfile.mkdtemp(prefix="dxtally-landing-")
    for path, content in files.items():
        with open(os.path.join(folder, os.path.basename(path)), "wb") as fh:
            fh.write(content)
    from_folder = workbook_jobs.landing_folder_ingest(spark, folder)
    strip = F.regexp_extract("source_file", r"([^/]+)$", 1)
    got = sorted(tuple(r) for r in from_folder.select(strip.alias("f"), "source_row", "service", "flag", "code", "label").collect())
    expected = sorted(
        tuple(r)
        for r in ingest_workbooks(_listing(spark, files)).select(strip.alias("f"), "source_row", "service", "flag", "code", "label").collect()
    )
    assert got == expected


def test_workbook_report_equals_parquet_report(spark, files):
    ingested = ingest_workbooks(_listing(spark, files))
    valid = ingested.where(F.col("flag") == keep_value_of(F.col("service")))
    lookup = first_per_code(spark.createDataFrame([(1, "J069", "Resp", "Alta")], "source_row bigint, code string, category string, subcategory string"))
    report = {(r.service, r.code, r.label): r for r in category_report(valid, lookup, by=("service",)).collect()}
    assert report[("Urgencias", "J069", "IRA")].n == 1
    assert report[("Urgencias", "J069", "IRA")].category == "Resp"
    assert report[("Cirugia", "A090", "Diarrea")].total_count == 1
    assert ("Urgencias", "123", " con espacio ") not in report


def test_workbook_report_leaves_out_rejected_files(spark, files, sf001):
    folder = tempfile.mkdtemp(prefix="dxtally-wb-report-")
    _listing(spark, files).write.parquet(os.path.join(folder, "extract_workbooks.parquet"))
    os.symlink(os.path.join(sf001, "diagnosis_catalogue.parquet"), os.path.join(folder, "diagnosis_catalogue.parquet"))
    with pytest.warns(UserWarning, match="2 workbook"):
        report = workbook_jobs.workbook_category_report(spark, folder).collect()
    assert {r.service for r in report} == {"Urgencias", "Cirugia"}
    assert sorted((r.code, r.label) for r in report if r.service == "Urgencias") == [("J069", "IRA"), ("J189", "Neumonía")]


def test_one_file_per_arrow_batch(spark):
    import pyarrow as pa

    from dxtally.sources.workbooks import one_file_per_batch

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": [b.num_rows]})

    out = spark.range(6).coalesce(1).mapInArrow(sizes, "n long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with one_file_per_batch(spark):
        assert [r.n for r in out.collect()] == [1] * 6
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_odd_cells():
    from dxtally.sources.workbooks import cell_text

    shared = ["a", "NA"]
    assert cell_text("s", "0", None, shared) == "a"
    assert cell_text("s", "1", None, shared) is None
    assert cell_text("s", "", None, shared) is None
    assert cell_text("s", "7", None, shared) is None
    assert cell_text(None, "12.0", None, shared) == "12"
    assert cell_text(None, "1.5E3", None, shared) == "1500"
    assert cell_text(None, "0.25", None, shared) == "0.25"
    assert cell_text(None, "n/a?", None, shared) == "n/a?"
    assert cell_text("b", "1", None, shared) == "True"
    assert cell_text("e", "#DIV/0!", None, shared) is None
    assert cell_text("str", "", None, shared) is None
    assert cell_text("inlineStr", None, " x ", shared) == " x "


cell_values = st.one_of(
    st.none(),
    st.text(alphabet="aZ ñÁ.-#/", max_size=6),
    st.sampled_from(sorted(NULL_TOKENS)),
    st.integers(-10**12, 10**12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cell_values, cell_values, st.booleans()), min_size=1, max_size=12))
def test_decoder_round_trip(rows):
    # Made-up cell contents; each text goes in as a shared or an inline string.
    header = [S("Clase de consulta"), S("Cod Diag Princl"), S("Diag.Princ")]
    def cell(v, inline):
        if v is None:
            return None
        if isinstance(v, int):
            return ("n", str(v))
        return I(v) if inline else S(v)
    data = [[S("Urgencias"), cell(code, inline), cell(label, not inline)] for code, label, inline in rows]
    decoded = [r[4:] for r in ingested_rows("file:/t.xlsx", build_xlsx([("Datos", [header, *data])]))]

    def expect(v):
        if v is None:
            return None
        if isinstance(v, int):
            return str(v)
        return None if v in NULL_TOKENS else v

    assert decoded == [(expect(code), expect(label)) for code, label, _ in rows]
