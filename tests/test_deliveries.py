"""Counts kept for each input file: reports that read new files alone and equal full runs.

All workbooks, codes and labels here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dxtally.plans import delivery_jobs, hospital_jobs, workbook_jobs
from dxtally.profiles import SERVICES
from dxtally.sources import workbooks

from helpers import normalised
from xlsx_builder import build_xlsx


@pytest.fixture(autouse=True)
def own_output(spark, tmp_path):
    """A separate place for stored tables, so that each test starts without any."""
    before = spark.conf.get("dxtally.output.dir", None)
    spark.conf.set("dxtally.output.dir", str(tmp_path / "output"))
    yield
    if before is None:
        spark.conf.unset("dxtally.output.dir")
    else:
        spark.conf.set("dxtally.output.dir", before)


def _put(folder, name: str, *rows: tuple) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(build_xlsx([("Hoja1", [[None if v is None else ("s", v) for v in row] for row in rows])]))


SURGERY = ("VALIDAR REPETIDOS", "Codigo DX Principal", "Diagnostico Principal")
EMERGENCY = ("Clase de consulta", "Cod Diag Princl", "Diag.Princ")
CATALOGUE = ("COD_4", "CATEGORÍA", "SUBCATEGORÍA")


def _expected(spark, folder, months: list[str]) -> list[tuple]:
    """The report by running the folder job over each month and all before it."""
    listing, out, before = workbook_jobs.read_landing_folder(spark, str(folder)), [], {}
    for k, month in enumerate(months):
        parts = listing.where(F.col("path").rlike("/(" + "|".join([*months[: k + 1], "otros"]) + ")/"))
        now = {}
        for r in workbook_jobs.folder_reports(spark, parts).collect():
            total = 100 * r.sum_count / r.total_count if r.sum_count is not None and r.total_count else None
            now[r.service, r.category] = [now.get((r.service, r.category), [0])[0] + r.n, total, r.total_count]
        for key, (n, _, total) in now.items():
            now[key] = (n, 100 * n / total if total else None)
            out.append((month, *key, *now[key], before.get(key, (0, None))[1]))
        before = now
    return out


def test_each_delivery_adds_to_the_report_and_is_read_once(spark, tmp_path, monkeypatch):
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    _put(landing, "otros/catalogo.xlsx", CATALOGUE, ("J111", "Resp", "a"), ("A090", "Dig", "b"), ("Z000", None, "c"), ("K000", "Nunca", None))
    ok = "NO REPETIDO"
    _put(landing, "2025-01/cirugia.xlsx", SURGERY, (ok, "J111", "gripe"), (ok, "J111", "gripe"), (ok, "A090", None), ("REPETIDO", "A090", "x"), (ok, None, "y"))
    _put(landing, "2025-01/vacio.xlsx", EMERGENCY)
    _put(landing, "2025-02/urgencias.xlsx", EMERGENCY, ("Urgencias", "J111", "gripe"), ("Urgencias", "Z000", "control"), ("otra", "J111", "gripe"))
    opened, decode = spark.sparkContext.accumulator(0), workbooks.decode_file

    def counting(*args):
        opened.add(1)
        return decode(*args)

    monkeypatch.setattr(workbooks, "decode_file", counting)
    report = lambda: delivery_jobs.delivery_report(spark, workbook_jobs.read_landing_folder(spark, str(landing)), store)
    first = report()
    early = normalised(first.collect())
    assert opened.value == 4
    # The third month brings new labels for old codes, a code seen before under the same label, and a damaged file.
    _put(landing, "2025-03/cirugia.xlsx", SURGERY, (ok, "J111", "influenza"), (ok, "A090", "diarrea"), (ok, "J111", "gripe"), (ok, "J11", "corta"))
    (landing / "2025-03" / "cortado.xlsx").write_bytes(b"PK")
    late = normalised(report().collect())
    assert opened.value == 6
    assert normalised(report().collect()) == late and opened.value == 6
    monkeypatch.undo()
    spark.conf.set("dxtally.output.dir", str(tmp_path / "output2"))
    with pytest.warns(UserWarning, match="cortado"):
        assert late == normalised(_expected(spark, landing, ["2025-01", "2025-02", "2025-03"]))
    assert early == [r for r in late if r[0] < "2025-03"] and normalised(first.collect()) == early


def _damage_data(path: str) -> None:
    """Overwrite a Parquet file's data but not its footer, keeping its length and time; reading it then fails."""
    status = os.stat(path)
    with open(path, "r+b") as file:
        file.seek(-8, os.SEEK_END)
        footer = int.from_bytes(file.read(4), "little") + 8
        file.seek(4)
        file.write(b"\xff" * (status.st_size - footer - 4))
    os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    os.utime(path, ns=(status.st_atime_ns, status.st_mtime_ns))


def test_only_new_part_files_are_scanned(spark, sf0001, tmp_path):
    data_dir = str(tmp_path / "my data+1")
    for profile in SERVICES:
        extract = spark.read.parquet(f"{sf0001}/{profile.table}.parquet")
        extract.where(f"{profile.record_column} % 4 != 0").repartition(2).write.parquet(f"{data_dir}/{profile.table}.parquet")
    full = lambda: normalised(hospital_jobs.all_services_code_frequency(spark, data_dir).collect())
    assert normalised(delivery_jobs.incremental_code_frequency(spark, data_dir).collect()) == full()
    path = f"{data_dir}/emergency_extract.parquet"
    old = [f"{path}/{name}" for name in os.listdir(path) if name.endswith(".parquet")]
    spark.read.parquet(f"{sf0001}/emergency_extract.parquet").where("nro_atencion % 4 = 0").coalesce(1).write.mode("append").parquet(path)
    expected = full()
    for name in old:
        _damage_data(name)
    with pytest.raises(Exception):
        spark.read.parquet(path).select("diag_princ").collect()
    assert normalised(delivery_jobs.incremental_code_frequency(spark, data_dir).collect()) == expected
    os.remove(old[0])  # a file that is gone no longer counts
    fewer = delivery_jobs.incremental_code_frequency(spark, data_dir).agg(F.sum("n")).first()[0]
    assert fewer < sum(r[3] for r in expected)
