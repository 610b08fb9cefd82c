"""From a folder of workbooks, the catalogue among them, to reports; and results that stay readable.

All workbooks, codes and labels here are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

import pytest

from dxtally.plans import catalogue_jobs, hospital_jobs, service_jobs, workbook_jobs
from dxtally.sources import workbooks
from dxtally.sources.workbooks import identify_workbook
from dxtally.streaming.workbooks import streaming_workbook_ingest

from helpers import normalised
from xlsx_builder import build_xlsx


def _sheet(*rows: tuple) -> bytes:
    return build_xlsx([("Hoja1", [[None if v is None else ("s", v) for v in row] for row in rows])])


SURGERY_HEADER = ("Diagnostico Principal", "VALIDAR REPETIDOS", "Codigo DX Principal")
FIRST = _sheet(SURGERY_HEADER, ("gripe", "NO REPETIDO", "J111"), ("gripe", "REPETIDO", "J111"), ("asma", "NO REPETIDO", "J459"))
SECOND = _sheet(SURGERY_HEADER, ("gripe", "NO REPETIDO", "J111"), (None, "NO REPETIDO", "Z000"))
CATALOGUE = _sheet(
    ("SUBCATEGORÍA", "COD_4", "CATEGORÍA"), ("virus", "J111", "Respiratorio"), ("otro", "J111", "Tarde"), (None, "J459", None)
)


@pytest.fixture
def own_output(spark, tmp_path):
    """A separate place for stored tables, so that each test starts without any."""
    before = spark.conf.get("dxtally.output.dir", None)
    spark.conf.set("dxtally.output.dir", str(tmp_path / "output"))
    yield
    if before is None:
        spark.conf.unset("dxtally.output.dir")
    else:
        spark.conf.set("dxtally.output.dir", before)


def _folder(tmp_path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "landing")


def test_reports_from_a_mixed_folder(spark, tmp_path, own_output):
    folder = _folder(
        tmp_path,
        {
            "enero/cirugia.xlsx": FIRST,
            "febrero/cirugia.xlsx": SECOND,
            "febrero/cortado.xlsx": FIRST[:400],
            "~$cirugia.xlsx": b"user",
            "otro.xlsx": _sheet(("Nombre",), ("x",)),
            "sin código.xlsx": _sheet(("VALIDAR REPETIDOS",), ("NO REPETIDO",)),
            "catálogo.xlsx": CATALOGUE,
        },
    )
    with pytest.warns(UserWarning, match="left out") as caught:
        report = workbook_jobs.folder_reports(spark, workbook_jobs.read_landing_folder(spark, folder)).collect()
    message = next(str(w.message) for w in caught if w.category is UserWarning)
    assert message.count("not a whole workbook") == 2 and "neither an extract nor a catalogue" in message
    assert "Cirugia without Codigo DX Principal, Diagnostico Principal" in message
    rows = {r.code: (r.service, r.n, r.label, r.category, r.subcategory, r.sum_count, r.total_count) for r in report}
    assert rows == {
        "J111": ("Cirugia", 2, "gripe", "Respiratorio", "virus", 2, 3),
        "J459": ("Cirugia", 1, "asma", None, None, None, 3),
        "Z000": ("Cirugia", 0, None, None, None, None, 3),
    }
    saved = workbook_jobs.load_workbook_catalogue(spark).orderBy("source_row").collect()
    assert [tuple(r) for r in saved] == [
        (1, "J111", "Respiratorio", "virus"), (2, "J111", "Tarde", "otro"), (3, "J459", None, None),
    ]  # every data row, in sheet order

    # A later folder without a catalogue uses the saved one.
    later = _folder(tmp_path / "later", {"cirugia.xlsx": SECOND})
    report = workbook_jobs.folder_reports(spark, workbook_jobs.read_landing_folder(spark, later)).collect()
    assert {(r.code, r.category) for r in report} == {("J111", "Respiratorio"), ("Z000", None)}


def test_two_catalogues_are_refused(spark, tmp_path, own_output):
    folder = _folder(tmp_path, {"a.xlsx": CATALOGUE, "b.xlsx": CATALOGUE})
    with pytest.raises(ValueError, match="more than one catalogue"):
        workbook_jobs.save_workbook_catalogue(spark, workbook_jobs.read_landing_folder(spark, folder))


def test_damaged_contents_are_recognised():
    at = len(FIRST) // 3
    damaged = FIRST[:at] + bytes(b ^ 255 for b in FIRST[at : at + 40]) + FIRST[at + 40 :]  # deliberately corrupted
    assert identify_workbook("x", damaged)[1:] == (None, "not a whole workbook")
    assert identify_workbook("x", FIRST)[1:] == ("Cirugia", None)


def _with_part_cut_off(content: bytes, part: str) -> bytes:
    """The workbook with the end of one part missing, in an archive that is sound; made up for the tests."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as before, zipfile.ZipFile(out, "w") as after:
        for name in before.namelist():
            data = before.read(name)
            after.writestr(name, data[: len(data) * 2 // 3] if name.endswith(part) else data)
    return out.getvalue()


def test_a_damaged_file_gives_no_rows_and_stops_no_job(spark, tmp_path, own_output):
    many = _sheet(SURGERY_HEADER, *[("gripe", "NO REPETIDO", f"J{k:03d}") for k in range(10_000)])
    files = {
        "whole.xlsx": FIRST, "catalogue.xlsx": CATALOGUE, "sheet.xlsx": _with_part_cut_off(many, "sheet2.xml"),
        "strings.xlsx": _with_part_cut_off(SECOND, "sharedStrings.xml"), "empty.xlsx": b"",
    }
    damaged = {"sheet.xlsx", "strings.xlsx", "empty.xlsx"}
    listing = spark.createDataFrame([(name, bytearray(content)) for name, content in files.items()], "path string, content binary")
    with pytest.warns(UserWarning, match="left out") as caught:
        report = workbook_jobs.folder_reports(spark, listing).collect()
    message = next(str(w.message) for w in caught if w.category is UserWarning)
    assert {name for name in files if f"{name}: not a whole workbook" in message} == damaged
    assert {(r.code, r.n, r.category) for r in report} == {("J111", 1, "Respiratorio"), ("J459", 1, None)}

    listing.write.parquet(f"{tmp_path}/data/extract_workbooks.parquet")
    data_dir = f"{tmp_path}/data"
    assert {r.source_file for r in workbook_jobs.workbook_ingest(spark, data_dir).collect()} == {"whole.xlsx"}
    assert {r.source_file for r in streaming_workbook_ingest(spark, data_dir).collect()} == {"whole.xlsx"}
    checked = {r.source_file: (r.service, r.data_rows, r.missing_columns) for r in workbook_jobs.workbook_validation(spark, data_dir).collect()}
    assert checked == {"whole.xlsx": ("Cirugia", 3, []), "catalogue.xlsx": (None, 3, None)} | dict.fromkeys(damaged, (None, 0, None))


def test_a_damaged_catalogue_leaves_the_saved_one(spark, own_output):
    listing = lambda content: spark.createDataFrame([("catalogue.xlsx", bytearray(content))], "path string, content binary")
    workbook_jobs.save_workbook_catalogue(spark, listing(CATALOGUE))
    long = _sheet(("SUBCATEGORÍA", "COD_4", "CATEGORÍA"), *[("a", f"{k}", "b") for k in range(9000)])
    workbook_jobs.save_workbook_catalogue(spark, listing(_with_part_cut_off(long, "sheet2.xml")))
    assert workbook_jobs.load_workbook_catalogue(spark).count() == 3


def test_each_file_is_decoded_once(spark, own_output, monkeypatch):
    """Counted by an accumulator in the function that opens a file."""
    opened, decode = spark.sparkContext.accumulator(0), workbooks.decode_file

    def counting(*args):
        opened.add(1)
        return decode(*args)

    monkeypatch.setattr(workbooks, "decode_file", counting)
    listing = spark.createDataFrame([("a.xlsx", bytearray(FIRST)), ("b.xlsx", bytearray(SECOND)), ("c.xlsx", bytearray(CATALOGUE))], "path string, content binary")
    assert workbook_jobs.folder_reports(spark, listing).count() == 3
    assert opened.value == 3


def test_differences_add_up_to_the_gap_between_reports(spark, sf0001):
    differences = workbook_jobs.workbook_vs_table_reconciliation(spark, sf0001).collect()
    assert differences and all(r.difference != 0 or r.workbook_n is None or r.stored_n is None for r in differences)
    from_workbooks = {r.service: r.total_count for r in workbook_jobs.workbook_folder_reports(spark, sf0001).collect()}
    stored = {r.service: r.total_count for r in hospital_jobs.all_services_report(spark, sf0001).collect()}
    for service, total in stored.items():
        assert sum(r.difference for r in differences if r.service == service) == from_workbooks[service] - total


def test_results_stay_readable_after_later_runs(spark, sf0001, sf001, own_output):
    report = service_jobs.category_report(spark, sf0001)
    everything = hospital_jobs.all_services_report(spark, sf0001)
    catalogue = catalogue_jobs.prepare_catalogue(spark, sf0001)
    lookup = catalogue_jobs.catalogue_lookup_table(spark, sf0001)
    before = [normalised(df.collect()) for df in (report, everything, catalogue, lookup)]
    service_jobs.category_report(spark, sf001)
    service_jobs.merged_layout_report(spark, sf001)
    hospital_jobs.all_services_report(spark, sf001)
    catalogue_jobs.prepare_catalogue(spark, sf001)
    assert [normalised(df.collect()) for df in (report, everything, catalogue, lookup)] == before
