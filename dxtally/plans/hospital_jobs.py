"""Jobs over all four services at once, each ``(spark, data_dir)``.

The four extracts are read with their own layouts, normalised to
``service, flag, code, label`` and unioned, so one plan serves every
service: ``service`` is added to every grouping, join and ranking (except
the catalogue lookup, which is shared), and nothing crosses services.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxtally.functions.shares import category_share_of_total
from dxtally.operators.frequency import code_frequency as frequency_table
from dxtally.operators.layout import category_totals_order, count_order, rank_rows, rank_small, top_per_group
from dxtally.operators.layout import run_spans as find_run_spans
from dxtally.plans.catalogue_jobs import catalogue_lookup_table
from dxtally.plans.reports import REPORT_FIELDS, categorised_frequency, category_report
from dxtally.functions.columns import quoted
from dxtally.operators.catalogue import catalogue_lookup
from dxtally.profiles import SERVICE_NAMES, SERVICES, service_profile
from dxtally.sources.storage import read_service_results, write_service_results
from dxtally.sources.tables import all_valid_encounters, read_columns, stored_table, valid_encounters
from dxtally.workspace import table_path

BY = ("service",)


def _services(services: Sequence[str] | None) -> list[str]:
    """Resolve service names up front; an unknown one raises before any read."""
    names = list(services) if services is not None else list(SERVICE_NAMES)
    for name in names:
        service_profile(name)
    return names


def _published(spark: SparkSession, ranked: DataFrame, name: str, services: Sequence[str]) -> DataFrame:
    """Write ``ranked`` as the results of ``services`` in table ``name`` and return its rows.

    Ranked rows are checkpointed, so the returned rows stay readable when a
    later run replaces the table.
    """
    write_service_results(ranked, table_path(spark, name), services)
    return ranked


def services_report(
    spark: SparkSession, data_dir: str, services: Sequence[str] | None = None, matched_only: bool = False
) -> DataFrame:
    """The category report of several services in one plan (not stored)."""
    names = _services(services)
    encounters = all_valid_encounters(spark, data_dir, names)
    return category_report(encounters, catalogue_lookup_table(spark, data_dir), matched_only=matched_only, by=BY)


def all_services_report(spark: SparkSession, data_dir: str, services: Sequence[str] | None = None) -> DataFrame:
    """The full category report per service, stored partitioned by service."""
    names = _services(services)
    return _published(spark, services_report(spark, data_dir, names), "all_services_report", names)


def all_services_report_matched(
    spark: SparkSession, data_dir: str, services: Sequence[str] | None = None
) -> DataFrame:
    """The matched-only category report per service, stored partitioned by service."""
    names = _services(services)
    report = services_report(spark, data_dir, names, matched_only=True)
    return _published(spark, report, "all_services_report_matched", names)


def all_services_code_frequency(
    spark: SparkSession, data_dir: str, services: Sequence[str] | None = None
) -> DataFrame:
    """The ranked frequency table per service, stored partitioned by service."""
    names = _services(services)
    freq = frequency_table(all_valid_encounters(spark, data_dir, names), BY)
    ranked = rank_rows(freq, count_order(), BY).select("service", "pos", "code", "n", "label")
    return _published(spark, ranked, "all_services_code_frequency", names)


def hospital_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report over the valid encounters of all services pooled together."""
    pooled = all_valid_encounters(spark, data_dir).withColumn("service", F.lit("hospital"))
    report = category_report(pooled, catalogue_lookup_table(spark, data_dir), by=BY)
    return report.select("pos", *REPORT_FIELDS)


def hospital_wide_report_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched-only report over the valid encounters of all services pooled together."""
    pooled = all_valid_encounters(spark, data_dir).withColumn("service", F.lit("hospital"))
    report = category_report(pooled, catalogue_lookup_table(spark, data_dir), matched_only=True, by=BY)
    return report.select("pos", *REPORT_FIELDS)


def all_services_run_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spans of every service's full report, ``pos`` per service."""
    report = services_report(spark, data_dir)
    return find_run_spans(report, BY).select("service", "kind", "category", "first_pos", "last_pos")


def top_codes_per_service(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent (code, label) rows of each service."""
    freq = frequency_table(all_valid_encounters(spark, data_dir), BY)
    return top_per_group(freq, count_order(), k, BY).select("service", "pos", "code", "n", "label")


def category_summary_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and category: total, share of the service total, distinct codes, rank."""
    cat = categorised_frequency(all_valid_encounters(spark, data_dir), catalogue_lookup_table(spark, data_dir), BY)
    totals = cat.groupBy(*BY).agg(F.sum("n").cast("bigint").alias("total_count"))
    per_category = (
        cat.where(F.col("category").isNotNull())
        .groupBy(*BY, "category")
        .agg(F.sum("n").cast("bigint").alias("sum_count"), F.count_distinct("code").alias("codes"))
        .join(F.broadcast(totals), list(BY), "inner")
    )
    summary = per_category.withColumn("group_percentage", category_share_of_total("sum_count", "total_count"))
    # One row per catalogue category and service: bounded by the catalogue.
    ranked = rank_small(summary, category_totals_order(), BY, "category_rank")
    return ranked.select("service", "category", "sum_count", "group_percentage", "codes", "category_rank")


def report_sink(spark: SparkSession, data_dir: str, runs: Sequence[str] | None = None) -> DataFrame:
    """Store each service's report in one shared table, one run per service, and read it back.

    Each run writes only its own service's partition, so the last run of a
    service wins and other services are untouched. By default the four
    services run in turn and the emergency service runs again.
    """
    order = list(runs) if runs is not None else [*SERVICE_NAMES, "Urgencias"]
    _services(order)
    path = table_path(spark, "report_sink")
    lookup = catalogue_lookup_table(spark, data_dir)
    for name in order:
        report = category_report(valid_encounters(spark, data_dir, service_profile(name)), lookup, by=BY)
        write_service_results(report, path, [name])
    return read_service_results(spark, path, schema=report.schema).select("service", "pos", *REPORT_FIELDS)


def category_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, encounter month and category: how many valid encounters count.

    ``counted`` is the number of valid rows with a code and a non-null label,
    each counted once (no per-label repetition), so monthly figures add up to
    the encounters a service counted. The month is the first day of the
    encounter date's month in the session time zone; late rows fall in the
    month of their own date. The category comes from the code's first
    catalogue row; a null category is its own group. Aggregation comes first,
    one row per (service, month, code), before the broadcast catalogue lookup.
    """
    parts = []
    for p in SERVICES:
        raw = read_columns(
            spark, stored_table(spark, data_dir, p.table), [p.date_column, *p.columns], p.table
        ).where(quoted(p.flag_column) == F.lit(p.keep_value))
        parts.append(
            raw.where(quoted(p.code_column).isNotNull()).select(
                F.lit(p.name).alias("service"),
                F.trunc(F.to_date(quoted(p.date_column)), "month").alias("month"),
                quoted(p.code_column).cast("string").alias("code"),
                quoted(p.label_column).cast("string").alias("label"),
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    per_code = rows.groupBy("service", "month", "code").agg(F.count("label").alias("counted"))
    categorised = catalogue_lookup(per_code, catalogue_lookup_table(spark, data_dir))
    return categorised.groupBy("service", "month", "category").agg(
        F.sum("counted").cast("bigint").alias("counted")
    )
