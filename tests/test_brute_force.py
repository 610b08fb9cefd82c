"""The category report against a plain-Python statement of its rules on random small inputs.

All rows are made up for the test: near-miss flags, null codes and labels,
label variants, duplicate and blank catalogue rows.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dxtally.operators.catalogue import first_per_code
from dxtally.plans.reports import REPORT_FIELDS, category_report

from helpers import normalised

KEEP = "Urgencias"
flags = st.sampled_from([KEEP, KEEP, KEEP, "urgencias", KEEP + " ", None])
codes = st.sampled_from(["A01", "A01 ", "a01", "B02", "C03", None])
labels = st.sampled_from(["x", "X", "y", None])
categories = st.sampled_from(["P", "Q", "P ", None])
encounters = st.lists(st.tuples(flags, codes, labels), max_size=30)
catalogue = st.lists(st.tuples(st.sampled_from(["A01", "B02", "C03", "D04"]), categories, labels), max_size=8)


def brute_force(rows, cat_rows, matched_only):
    valid = [(c, lbl) for f, c, lbl in rows if f == KEEP and c is not None]
    n = defaultdict(int)
    for c, lbl in valid:
        n[c] += lbl is not None
    pairs = sorted(set(valid), key=lambda p: (p[0], p[1] is None, p[1] or ""))
    first = {}
    for i, (c, cat, sub) in enumerate(cat_rows):
        first.setdefault(c, (cat, sub))
    rows_out = [(c, n[c], lbl, *first.get(c, (None, None))) for c, lbl in pairs]
    if matched_only:
        rows_out = [r for r in rows_out if r[3] is not None]
    sums = defaultdict(int)
    for r in rows_out:
        if r[3] is not None:
            sums[r[3]] += r[1]
    total = sum(r[1] for r in rows_out)
    out = []
    for code, cnt, lbl, cat, sub in rows_out:
        s = sums[cat] if cat is not None else None
        pg = (cnt / s) * 100 if s else None
        gp = (s / total) * 100 if s is not None and total else None
        out.append((code, cnt, lbl, cat, sub, s, pg, total, gp))

    def key(r):
        code, cnt, lbl, cat, _, s = r[:6]
        base = (s is None, -(s or 0))
        if not matched_only:
            base += (cat is None, cat or "")
        return base + (-cnt, code, lbl is None, lbl or "")

    return [(i + 1, *r) for i, r in enumerate(sorted(out, key=key))]


@settings(max_examples=10, deadline=None)
@given(encounters, catalogue, st.booleans())
def test_report_matches_brute_force(spark, rows, cat_rows, matched_only):
    enc = spark.createDataFrame(rows, "flag string, code string, label string")
    valid = enc.where(F.col("flag") == KEEP).withColumn("service", F.lit(KEEP))
    clean = spark.createDataFrame(
        [(i + 1, c, cat, sub) for i, (c, cat, sub) in enumerate(cat_rows)],
        "source_row bigint, code string, category string, subcategory string",
    )
    report = category_report(valid, first_per_code(clean), matched_only=matched_only)
    got = report.select("pos", *REPORT_FIELDS).collect()
    assert normalised(got) == normalised(brute_force(rows, cat_rows, matched_only))
