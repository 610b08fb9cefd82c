"""Properties of the report that hold for any input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dxtally.operators.layout import rank_rows, run_spans
from dxtally.plans import hospital_jobs, service_jobs
from dxtally.plans.catalogue_jobs import catalogue_lookup_table
from dxtally.plans.reports import category_report
from dxtally.profiles import EMERGENCY
from dxtally.sources.tables import valid_encounters

from helpers import normalised


def test_result_does_not_depend_on_partitioning(spark, sf001):
    lookup = catalogue_lookup_table(spark, sf001)
    enc = valid_encounters(spark, sf001, EMERGENCY)
    one = category_report(enc.coalesce(1), lookup)
    many = category_report(enc.repartition(7, F.rand(seed=3)), lookup)
    assert normalised(one.collect()) == normalised(many.collect())


def test_lookup_keeps_row_count(spark, sf001):
    assert service_jobs.catalogue_lookup(spark, sf001).count() == service_jobs.attach_labels(spark, sf001).count()


def test_shares_within_category_sum_to_100(spark, sf001):
    report = service_jobs.category_report(spark, sf001)
    sums = (
        report.where(F.col("percentage_group").isNotNull())
        .groupBy("category")
        .agg(F.sum("percentage_group").alias("s"))
        .collect()
    )
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)


def test_all_services_report_restricted_equals_one_service(spark, sf001):
    every = hospital_jobs.all_services_report(spark, sf001).where(F.col("service") == "Urgencias").drop("service")
    one = service_jobs.category_report(spark, sf001)
    assert normalised(every.collect()) == normalised(one.collect())


def test_spans_of_one_kind_never_overlap(spark, sf001):
    spans = hospital_jobs.all_services_run_spans(spark, sf001).where(F.col("kind") == "category").collect()
    by_service = {}
    for r in spans:
        by_service.setdefault(r.service, []).append((r.first_pos, r.last_pos))
    for ranges in by_service.values():
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        assert all(lo < hi for lo, hi in ranges)


rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.text(alphabet="xyZ ", max_size=3),
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_rank_rows_matches_row_number(spark, data):
    # Rows are made up; the third field makes the order total after dedup.
    df = spark.createDataFrame(list(set(data)), "g string, k int, t string").repartition(3)
    order = (F.col("k").desc_nulls_last(), F.col("t").asc_nulls_last())
    got = rank_rows(df, order, ("g",)).select("g", "k", "t", "pos")
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("pos", F.row_number().over(w))
    assert normalised(got.collect()) == normalised(expected.collect())


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["P", "Q", "R"])), max_size=25), st.sampled_from([1, 3, 1 << 16]))
def test_run_spans_match_brute_force(spark, categories, block_rows):
    # A made-up sequence of categories in pos order.
    df = spark.createDataFrame([("s", i + 1, c) for i, c in enumerate(categories)], "service string, pos int, category string")
    spans = run_spans(df, ("service",), block_rows=block_rows)
    got = {tuple(r) for r in spans.select("kind", "category", "first_pos", "last_pos").collect()}
    expected = set()
    i = 0
    while i < len(categories):
        j = i
        while j + 1 < len(categories) and categories[i] is not None and categories[j + 1] == categories[i]:
            j += 1
        if categories[i] is not None and j > i:
            expected.add(("category", categories[i], i + 1, j + 1))
        i = j + 1
    if categories:
        expected.add(("total", None, 1, len(categories)))
    assert got == expected


def test_one_run_over_many_blocks(spark):
    # Made-up positions: one category fills all but the first and the last row.
    df = spark.range(1, 5001).select(
        F.col("id").cast("int").alias("pos"), F.when(F.col("id").isin(1, 5000), "edge").otherwise("long").alias("category")
    )
    found = run_spans(df, block_rows=64)
    assert sorted(found.collect(), key=lambda r: r.kind) == [("category", "long", 2, 4999), ("total", None, 1, 5000)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_rank_rows_on_one_large_group(spark):
    # One group holds every row, so its rows span all range partitions.
    df = spark.range(20000).select(F.lit("only").alias("g"), (F.col("id") * 7919 % 20011).alias("k"), "id")
    ranked = rank_rows(df.repartition(5), (F.col("k").desc(), F.col("id").asc()), ("g",))
    rows = ranked.select("k", "id", "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 20001))
    by_pos = sorted(rows, key=lambda r: r.pos)
    assert all((a.k, -a.id) >= (b.k, -b.id) for a, b in zip(by_pos, by_pos[1:]))


def test_large_catalogue_path_gives_the_same_report(spark, sf001, monkeypatch):
    from dxtally.plans import catalogue_jobs

    expected = normalised(service_jobs.category_report(spark, sf001).collect())
    monkeypatch.setattr(catalogue_jobs, "BROADCAST_ROW_LIMIT", 0)
    assert normalised(service_jobs.category_report(spark, sf001).collect()) == expected
