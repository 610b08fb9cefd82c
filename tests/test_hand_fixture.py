"""The hand fixture: 15 encounters and 9 catalogue rows covering the report's odd rules.

All rows are made up for the test. The fixture runs under each service's own
column layout, so the profile mapping is exercised too.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dxtally.operators.catalogue import first_per_code
from dxtally.operators.layout import blank_repeats, run_spans
from dxtally.plans.reports import REPORT_FIELDS, category_report
from dxtally.profiles import SERVICES
from dxtally.sources.tables import normalise
from dxtally.operators.prepare import valid_rows

# (flag, code, label); KEEP stands for the service's keep value.
KEEP = object()
ENCOUNTERS = [
    (KEEP, "J069", "IRA"),
    (KEEP, "J069", "IRA"),
    (KEEP, "J069", "IRA"),
    (KEEP, "J189", "Neumonía"),
    (KEEP, "A090", "Diarrea"),
    (KEEP, "A090", "DIARREA"),
    (KEEP, "R104", "Dolor"),
    (KEEP, "R104", None),
    (KEEP, "Z000", None),
    (KEEP, "U999", "Otro"),
    (KEEP, "K359", "Apendicitis"),
    (KEEP, None, "Sin código"),
    ("lower", "J069", "IRA"),
    ("space", "J069", "IRA"),
    (None, "J069", "IRA"),
]

CATALOGUE = [
    (1, "J069", "Respiratorio", "Vías altas"),
    (2, "J189", "Respiratorio", "Pulmón"),
    (3, "A090", "Infeccioso", "Intestinal"),
    (4, "R104", "Síntomas", "Abdomen"),
    (5, "Z000", "Factores", "Examen"),
    (6, "J069", "Duplicado", "Duplicado"),
    (7, "K359", None, "Apéndice"),
    (8, "K359", "Digestivo", "Apéndice"),
    (9, "I10X", "Circulatorio", "Presión"),
]

# pos, code, n, label, category, subcategory, sum_count, percentage_group, total_count, group_percentage
FULL = [
    (1, "A090", 2, "DIARREA", "Infeccioso", "Intestinal", 4, 50.0, 12, 100 * 4 / 12),
    (2, "A090", 2, "Diarrea", "Infeccioso", "Intestinal", 4, 50.0, 12, 100 * 4 / 12),
    (3, "J069", 3, "IRA", "Respiratorio", "Vías altas", 4, 75.0, 12, 100 * 4 / 12),
    (4, "J189", 1, "Neumonía", "Respiratorio", "Pulmón", 4, 25.0, 12, 100 * 4 / 12),
    (5, "R104", 1, "Dolor", "Síntomas", "Abdomen", 2, 50.0, 12, 100 * 2 / 12),
    (6, "R104", 1, None, "Síntomas", "Abdomen", 2, 50.0, 12, 100 * 2 / 12),
    (7, "Z000", 0, None, "Factores", "Examen", 0, None, 12, 0.0),
    (8, "K359", 1, "Apendicitis", None, "Apéndice", None, None, 12, None),
    (9, "U999", 1, "Otro", None, None, None, None, 12, None),
]

MATCHED = [
    (1, "J069", 3, "IRA", "Respiratorio", "Vías altas", 4, 75.0, 10, 40.0),
    (2, "A090", 2, "DIARREA", "Infeccioso", "Intestinal", 4, 50.0, 10, 40.0),
    (3, "A090", 2, "Diarrea", "Infeccioso", "Intestinal", 4, 50.0, 10, 40.0),
    (4, "J189", 1, "Neumonía", "Respiratorio", "Pulmón", 4, 25.0, 10, 40.0),
    (5, "R104", 1, "Dolor", "Síntomas", "Abdomen", 2, 50.0, 10, 20.0),
    (6, "R104", 1, None, "Síntomas", "Abdomen", 2, 50.0, 10, 20.0),
    (7, "Z000", 0, None, "Factores", "Examen", 0, None, 10, 0.0),
]


def _flag(value, keep: str):
    if value is KEEP:
        return keep
    if value == "lower":
        return keep.lower()
    if value == "space":
        return keep + " "
    return value


def _extract(spark, profile):
    rows = [(_flag(f, profile.keep_value), c, lbl) for f, c, lbl in ENCOUNTERS]
    return spark.createDataFrame(rows, f"`{profile.flag_column}` string, `{profile.code_column}` string, `{profile.label_column}` string")


def _lookup(spark):
    clean = spark.createDataFrame(CATALOGUE, "source_row bigint, code string, category string, subcategory string")
    return first_per_code(clean)


def _report(spark, profile, matched_only):
    raw = _extract(spark, profile)
    encounters = normalise(valid_rows(raw, profile.flag_column, profile.keep_value), profile)
    return category_report(encounters, _lookup(spark), matched_only=matched_only, by=("service",))


def _rows(df):
    return sorted(tuple(r) for r in df.select("pos", *REPORT_FIELDS).collect())


def _close(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-12)
            else:
                assert x == y


@pytest.mark.parametrize("profile", SERVICES, ids=lambda p: p.name)
def test_full_report(spark, profile):
    _close(_rows(_report(spark, profile, False)), FULL)


@pytest.mark.parametrize("profile", SERVICES, ids=lambda p: p.name)
def test_matched_report(spark, profile):
    _close(_rows(_report(spark, profile, True)), MATCHED)


def test_full_report_spans(spark):
    report = _report(spark, SERVICES[3], False)
    spans = {tuple(r) for r in run_spans(report, ("service",)).select("kind", "category", "first_pos", "last_pos").collect()}
    assert spans == {
        ("category", "Infeccioso", 1, 2),
        ("category", "Respiratorio", 3, 4),
        ("category", "Síntomas", 5, 6),
        ("total", None, 1, 9),
    }


def test_matched_report_spans_split_category(spark):
    report = _report(spark, SERVICES[3], True)
    spans = {tuple(r) for r in run_spans(report, ("service",)).select("kind", "category", "first_pos", "last_pos").collect()}
    assert spans == {("category", "Infeccioso", 2, 3), ("category", "Síntomas", 5, 6), ("total", None, 1, 7)}


def test_blank_repeats_full(spark):
    blanked = blank_repeats(_report(spark, SERVICES[3], False), ("service",))
    rows = {r["pos"]: r for r in blanked.collect()}
    for pos in (2, 4, 6):
        assert rows[pos]["category"] is None and rows[pos]["sum_count"] is None and rows[pos]["group_percentage"] is None
    for pos in (1, 3, 5, 7, 8, 9):
        assert rows[pos]["category"] == dict((p, c) for p, _, _, _, c, *_ in FULL)[pos]
    assert rows[1]["total_count"] == 12
    assert all(rows[p]["total_count"] is None for p in range(2, 10))
    assert rows[2]["percentage_group"] == 50.0 and rows[2]["subcategory"] == "Intestinal"


def test_blank_repeats_matched(spark):
    blanked = blank_repeats(_report(spark, SERVICES[3], True), ("service",))
    rows = {r["pos"]: r for r in blanked.collect()}
    assert sorted(p for p in rows if rows[p]["category"] is None) == [3, 6]
    assert rows[4]["category"] == "Respiratorio"


def test_empty_input_gives_empty_report_with_schema(spark):
    profile = SERVICES[3]
    raw = _extract(spark, profile).where(F.lit(False))
    encounters = normalise(valid_rows(raw, profile.flag_column, profile.keep_value), profile)
    report = category_report(encounters, _lookup(spark), by=("service",))
    assert report.count() == 0
    assert report.columns == ["service", "pos", *REPORT_FIELDS]
