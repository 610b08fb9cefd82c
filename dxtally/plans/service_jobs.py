"""Jobs over one service's extract, each ``(spark, data_dir, service="Urgencias")``.

Every job resolves the service first (an unknown name fails before any
read), checks the extract has its flag, code and label columns, and reads
only those columns with the flag filter pushed into the scan. Jobs whose
result is a stored artefact write it under the session's output folder
(see ``dxtally.workspace``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxtally.functions.shares import category_share_of_total as category_share
from dxtally.functions.shares import share_within_category as row_share
from dxtally.operators.catalogue import catalogue_lookup as lookup_codes
from dxtally.operators.frequency import code_frequency as frequency_table
from dxtally.operators.frequency import count_by_code as code_counts
from dxtally.operators.frequency import distinct_code_labels as code_label_pairs
from dxtally.operators.layout import blank_repeats as blank_repeated_values
from dxtally.operators.layout import (
    category_totals_order,
    count_order,
    matched_order,
    rank_rows,
    rank_small,
    report_order,
    top_per_group,
)
from dxtally.operators.layout import run_spans as find_run_spans
from dxtally.operators.prepare import keep_columns as keep_wanted_columns
from dxtally.operators.prepare import rename_columns
from dxtally.operators.prepare import valid_rows as keep_valid_rows
from dxtally.operators.shares import attach_category_totals, attach_report_totals, grand_totals, report_totals, with_shares
from dxtally.operators.shares import attach_total as attach_grand_total
from dxtally.operators.shares import category_totals as totals_per_category
from dxtally.operators.shares import join_category_totals as pair_with_category_totals
from dxtally.plans.catalogue_jobs import CLEAN_CATALOGUE, catalogue_lookup_table, prepared_catalogue
from dxtally.plans.reports import REPORT_FIELDS
from dxtally.plans.reports import category_report as build_report
from dxtally.profiles import EMERGENCY, REPORT_HEADERS, service_profile
from dxtally.sources.storage import write_service_results
from dxtally.sources.tables import read_extract, read_stored, stored_table, valid_encounters
from dxtally.sources.tables import CLEAN_CATALOGUE_NAME
from dxtally.sources.tables import named_scan as scan_dataset
from dxtally.sources.tables import normalized_extract as resolve_extract
from dxtally.workspace import run_path, table_path

DEFAULT_SERVICE = EMERGENCY.name
BY = ("service",)


def _valid(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    return valid_encounters(spark, data_dir, service_profile(service))


def _categorised(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Unsorted frequency rows with catalogue category."""
    freq = frequency_table(_valid(spark, data_dir, service), BY)
    return lookup_codes(freq, catalogue_lookup_table(spark, data_dir))


def _with_category_sums(categorised: DataFrame) -> DataFrame:
    return attach_category_totals(categorised, totals_per_category(categorised, BY), BY)


def _published(spark: SparkSession, ranked: DataFrame, name: str, service: str) -> DataFrame:
    """Write ``ranked`` as this service's result in table ``name`` and return its rows.

    Ranked rows are checkpointed, so the returned rows stay readable when a
    later run replaces the table.
    """
    write_service_results(ranked, table_path(spark, name), [service])
    return ranked.drop("service")


def normalized_extract(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Every row of the service's extract as ``service, flag, code, label``."""
    return resolve_extract(spark, data_dir, service)


def keep_columns(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The extract cut to its flag, code and label columns under their own names."""
    profile = service_profile(service)
    return keep_wanted_columns(read_stored(spark, stored_table(spark, data_dir, profile.table)), profile.columns)


def valid_rows(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Rows whose flag equals the keep value exactly, as ``flag, code, label``."""
    profile = service_profile(service)
    raw = read_extract(spark, data_dir, profile)
    kept = keep_valid_rows(raw, profile.flag_column, profile.keep_value)
    return kept.select(
        F.col(f"`{profile.flag_column}`").alias("flag"),
        F.col(f"`{profile.code_column}`").alias("code"),
        F.col(f"`{profile.label_column}`").alias("label"),
    )


def count_by_code(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Per exact code: ``n`` = valid rows with a non-null label."""
    return code_counts(_valid(spark, data_dir, service), BY).drop("service")


def distinct_code_labels(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Distinct (code, label) pairs of valid coded rows."""
    return code_label_pairs(_valid(spark, data_dir, service), BY).drop("service")


def attach_labels(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Each distinct (code, label) with its code's full count."""
    return frequency_table(_valid(spark, data_dir, service), BY).drop("service")


def catalogue_lookup(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Frequency rows with the first catalogue row's category and subcategory."""
    return _categorised(spark, data_dir, service).select("code", "n", "label", "category", "subcategory")


def category_window_sum(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Categorised rows with their category total (null for a null category)."""
    out = _with_category_sums(_categorised(spark, data_dir, service))
    return out.select("code", "n", "label", "category", "subcategory", "sum_count")


def category_totals(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """One row per non-null category with its total."""
    return totals_per_category(_categorised(spark, data_dir, service), BY).select("category", "sum_count")


def join_category_totals(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Categorised rows paired with their category total; uncategorised rows drop."""
    cat = _categorised(spark, data_dir, service)
    out = pair_with_category_totals(cat, totals_per_category(cat, BY), BY)
    return out.select("code", "n", "label", "category", "subcategory", "sum_count")


def grand_total(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """One row: the total of all rows and of categorised rows only."""
    cat = _categorised(spark, data_dir, service)
    return cat.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_count"),
        F.coalesce(F.sum(F.when(F.col("category").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("matched_total_count"),
    )


def attach_total(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Category-summed rows with the service's grand total on each."""
    categorised = _categorised(spark, data_dir, service)
    out = attach_report_totals(categorised, report_totals(categorised, BY), BY)
    return out.select("code", "n", "label", "category", "subcategory", "sum_count", "total_count")


def share_within_category(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Each row's percentage of its category total."""
    summed = _with_category_sums(_categorised(spark, data_dir, service))
    share = row_share("n", "sum_count").alias("percentage_group")
    return summed.select("code", "label", "category", "n", "sum_count", share)


def category_share_of_total(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Each category's percentage of the service's grand total (uncategorised rows in the total)."""
    cat = _categorised(spark, data_dir, service)
    totals = totals_per_category(cat, BY)
    out = attach_grand_total(totals, grand_totals(cat, BY), BY)
    return out.select(
        "category", "sum_count", "total_count", category_share("sum_count", "total_count").alias("group_percentage")
    )


def order_by_count(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Frequency rows ranked by count, then code, then label."""
    freq = frequency_table(_valid(spark, data_dir, service), BY)
    return rank_rows(freq, count_order(), BY).select("pos", "code", "n", "label")


def order_by_category(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Category-summed rows ranked by category total, category, then count order."""
    summed = _with_category_sums(_categorised(spark, data_dir, service))
    ranked = rank_rows(summed, report_order(), BY)
    return ranked.select("pos", "code", "n", "label", "category", "subcategory", "sum_count")


def order_category_totals(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Category totals ranked largest first (one row per catalogue category at most)."""
    totals = totals_per_category(_categorised(spark, data_dir, service), BY)
    return rank_small(totals, category_totals_order(), BY).select("pos", "category", "sum_count")


def order_by_total_and_count(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Categorised rows ranked by category total then count; equal totals interleave."""
    cat = _categorised(spark, data_dir, service)
    paired = pair_with_category_totals(cat, totals_per_category(cat, BY), BY)
    ranked = rank_rows(paired, matched_order(), BY)
    return ranked.select("pos", "code", "n", "label", "category", "subcategory", "sum_count")


def top_codes(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE, k: int = 5) -> DataFrame:
    """The ``k`` most frequent (code, label) rows."""
    freq = frequency_table(_valid(spark, data_dir, service), BY)
    return top_per_group(freq, count_order(), k, BY).select("pos", "code", "n", "label")


def code_frequency(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The ranked frequency table, stored as this service's result."""
    freq = frequency_table(_valid(spark, data_dir, service), BY)
    ranked = rank_rows(freq, count_order(), BY).select("service", "pos", "code", "n", "label")
    return _published(spark, ranked, "code_frequency", service)


def _report(spark: SparkSession, data_dir: str, service: str, matched_only: bool, regrouped: bool) -> DataFrame:
    encounters = valid_encounters(spark, data_dir, service_profile(service))
    lookup = catalogue_lookup_table(spark, data_dir, regrouped=regrouped)
    return build_report(encounters, lookup, matched_only=matched_only, by=BY)


def category_report(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The flagship report, uncategorised codes kept; stored as this service's result."""
    report = _report(spark, data_dir, service, matched_only=False, regrouped=False)
    return _published(spark, report, "category_report", service)


def category_report_matched(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The report over categorised codes only; stored as this service's result."""
    report = _report(spark, data_dir, service, matched_only=True, regrouped=False)
    return _published(spark, report, "category_report_matched", service)


def regrouped_category_report(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The full report with codes grouped by the catalogue's suggested grouping."""
    report = _report(spark, data_dir, service, matched_only=False, regrouped=True)
    return _published(spark, report, "regrouped_category_report", service)


def regrouped_report_matched(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The matched-only report by suggested grouping; stored as this service's result."""
    report = _report(spark, data_dir, service, matched_only=True, regrouped=True)
    return _published(spark, report, "regrouped_report_matched", service)


def run_spans(
    spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE, variant: str = "category_report"
) -> DataFrame:
    """Merge spans of the service's report (``category_report`` or ``category_report_matched``)."""
    if variant not in ("category_report", "category_report_matched"):
        raise ValueError(f"unknown report variant {variant!r}")
    report = _report(spark, data_dir, service, matched_only=variant == "category_report_matched", regrouped=False)
    return find_run_spans(report, BY).select("kind", "category", "first_pos", "last_pos")


def blank_repeats(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The matched-only report with repeated category values blanked below each run's first row."""
    report = _report(spark, data_dir, service, matched_only=True, regrouped=False)
    return blank_repeated_values(report, BY).select("pos", *REPORT_FIELDS)


def merged_layout_report(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The full report in merged layout, stored with its span table as this service's result."""
    report = _report(spark, data_dir, service, matched_only=False, regrouped=False)
    write_service_results(find_run_spans(report, BY), table_path(spark, "merged_layout_spans"), [service])
    layout = blank_repeated_values(report, BY).select("service", "pos", *REPORT_FIELDS)
    return _published(spark, layout, "merged_layout_report", service)


STAGES = ("frequency", "categorised", "ordered", "totalled")
STAGE_COLUMNS = ("code", "n", "label", "category", "subcategory", "sum_count", "percentage_group", "total_count")


# The columns that each stage adds to those of the stage before.
STAGE_ADDS = (("code", "n", "label"), ("category", "subcategory"), ("sum_count",), ("percentage_group", "total_count"))


def stage_snapshots(
    spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE, write: bool = False
) -> DataFrame:
    """The four intermediate stages of the report, with a ``stage`` column.

    Every stage has the same rows and more columns than the one before; those it
    lacks are null. So the last stage is computed once, and each of its rows is shown
    as it was in all four. With ``write`` the stages are also stored, each as a
    table of its own partitioned by service.
    """
    categorised = _categorised(spark, data_dir, service)
    totalled = with_shares(attach_report_totals(categorised, report_totals(categorised, BY), BY))
    stages, shown = [], set()
    for name, added in zip(STAGES, STAGE_ADDS, strict=True):
        shown.update(added)
        values = [(F.col(c) if c in shown else F.lit(None).cast(totalled.schema[c].dataType)).alias(c) for c in STAGE_COLUMNS]
        stages.append(F.struct(F.lit(name).alias("stage"), *values))
    rows = totalled.select("service", F.explode(F.array(*stages)).alias("row")).select("service", "row.*")
    if write:
        path = run_path(spark, "stages")
        rows.write.partitionBy("stage").parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        for name in STAGES:
            one = rows.where(F.col("stage") == name).select("service", *STAGE_COLUMNS)
            write_service_results(one, table_path(spark, f"stage_{name}"), [service])
    return rows.select("stage", *STAGE_COLUMNS)


def named_scan(spark: SparkSession, data_dir: str, name: str = DEFAULT_SERVICE) -> DataFrame:
    """The whole table a dataset name stands for: a service extract or a catalogue."""
    if name == CLEAN_CATALOGUE_NAME:
        prepared_catalogue(spark, data_dir, reuse=True)
        return scan_dataset(spark, data_dir, name, table_path(spark, CLEAN_CATALOGUE))
    return scan_dataset(spark, data_dir, name)


def report_with_workbook_headers(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """The category report under the headers of the workbook report layout.

    ``code`` becomes ``Codigo_Diagnostico``, ``n`` ``Count``, ``label``
    ``Diagnostico`` and so on; ``pos`` keeps its name so the order survives.
    """
    return rename_columns(category_report(spark, data_dir, service), REPORT_HEADERS)
