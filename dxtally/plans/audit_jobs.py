"""Data-quality audits of the extracts and the catalogue, each ``(spark, data_dir)``.

They explain the report's numbers: which flags pass, which rows are left out
and why, which codes the catalogue lacks, and how far codes written with
several labels inflate the totals. All work is aggregation first, on one
row per (service, code) or (service, code, label), then small broadcast
joins against the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxtally.functions.columns import quoted
from dxtally.functions.services import keep_value_of, service_table
from dxtally.functions.shares import percent_of
from dxtally.operators.catalogue import BROADCAST_ROW_LIMIT, clean_catalogue, first_per_code
from dxtally.operators.frequency import label_counts
from dxtally.operators.layout import rank_small
from dxtally.operators.prepare import column_presence, flag_passes
from dxtally.profiles import CATALOGUE, CLEAN_SOURCE_COLUMNS, SERVICES
from dxtally.sources.tables import (
    all_extracts,
    all_valid_encounters,
    read_columns,
    read_raw_catalogue,
    stored_table,
    table_layouts,
)
from dxtally.workspace import table_path

BY = ("service",)


def _catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """Clean catalogue and whether it is small enough to broadcast (row count from footers)."""
    raw = read_raw_catalogue(spark, data_dir, CLEAN_SOURCE_COLUMNS)
    return clean_catalogue(raw), raw.count() <= BROADCAST_ROW_LIMIT


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def _per_service(spark: SparkSession, df: DataFrame, zeros: dict[str, object]) -> DataFrame:
    """Give every service a row, filling absent ones with ``zeros``."""
    out = service_table(spark).join(df, list(BY), "left")
    return out.fillna(zeros) if zeros else out


def flag_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, every flag value (null included), how often, and whether it passes."""
    rows = all_extracts(spark, data_dir)
    counted = rows.groupBy("service", "flag").agg(F.count(F.lit(1)).alias("rows"))
    kept = flag_passes(F.col("flag"), keep_value_of(F.col("service"))).alias("kept")
    return counted.select("service", "flag", "rows", kept)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the reports leave out, with the reason, stored as a quarantine table.

    ``null_flag``: the flag is null; ``flag_mismatch``: the flag differs from
    the keep value in any way; ``null_code``: the flag passes but the code is
    null. A null label alone does not reject a row.
    """
    parts = []
    for p in SERVICES:
        path = stored_table(spark, data_dir, p.table)
        raw = read_columns(spark, path, [p.record_column, *p.columns], p.table)
        flag = quoted(p.flag_column).cast("string")
        code = quoted(p.code_column).cast("string")
        reason = (
            F.when(flag.isNull(), F.lit("null_flag"))
            .when(flag != F.lit(p.keep_value), F.lit("flag_mismatch"))
            .when(code.isNull(), F.lit("null_code"))
        )
        parts.append(
            raw.select(
                F.lit(p.name).alias("service"),
                quoted(p.record_column).cast("bigint").alias("record_id"),
                flag.alias("flag"),
                code.alias("code"),
                quoted(p.label_column).cast("string").alias("label"),
                reason.alias("reason"),
            ).where(F.col("reason").isNotNull())
        )
    rejected = parts[0]
    for part in parts[1:]:
        rejected = rejected.unionByName(part)
    path = table_path(spark, "rejected_rows")
    rejected.write.mode("overwrite").partitionBy("service").parquet(path)
    # The schema is declared because a run that rejects nothing leaves no file to infer it from.
    return spark.read.schema(rejected.schema).parquet(path).select("service", "record_id", "flag", "code", "label", "reason")


def _code_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (service, code): distinct labels (null one of them) and ``n`` (non-null labels)."""
    pairs = label_counts(all_valid_encounters(spark, data_dir), BY)
    return pairs.groupBy("service", "code").agg(
        F.count(F.lit(1)).alias("labels"), F.sum("label_n").cast("bigint").alias("n")
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes written with two or more labels, and by how much they inflate report totals."""
    per_code = _code_label_summary(spark, data_dir).where(F.col("labels") >= 2)
    return per_code.select(
        "service", "code", "labels", "n", ((F.col("labels") - 1) * F.col("n")).cast("bigint").alias("extra_count")
    )


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: counted labels, the report's grand total, the excess, and codes with variants."""
    per_code = _code_label_summary(spark, data_dir)
    summary = per_code.groupBy("service").agg(
        F.sum("n").cast("bigint").alias("counted_labels"),
        F.sum(F.col("n") * F.col("labels")).cast("bigint").alias("report_total"),
        F.count(F.when(F.col("labels") >= 2, True)).alias("codes_with_variants"),
    )
    out = _per_service(spark, summary, {"counted_labels": 0, "report_total": 0, "codes_with_variants": 0})
    return out.select(
        "service",
        "counted_labels",
        "report_total",
        (F.col("report_total") - F.col("counted_labels")).alias("excess"),
        "codes_with_variants",
    )


def _code_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (service, code) over valid rows, null code included: rows and non-null labels."""
    valid = all_valid_encounters(spark, data_dir)
    return valid.groupBy("service", "code").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.count("label").alias("n")
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, codes on valid rows that no catalogue row has exactly, with their counts."""
    clean, small = _catalogue(spark, data_dir)
    known = _maybe_broadcast(clean.select("code").distinct(), small)
    coded = _code_rows(spark, data_dir).where(F.col("code").isNotNull())
    return coded.join(known, "code", "left_anti").select("service", "code", "valid_rows", "n")


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: valid rows, coded rows, rows the catalogue knows and rows that get a category."""
    clean, small = _catalogue(spark, data_dir)
    firsts = _maybe_broadcast(first_per_code(clean).select("code", F.lit(True).alias("matched"), "category"), small)
    per_code = _code_rows(spark, data_dir).join(firsts, "code", "left")
    coded = F.col("code").isNotNull()
    summary = per_code.groupBy("service").agg(
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        F.coalesce(F.sum(F.when(coded, F.col("valid_rows"))), F.lit(0)).cast("bigint").alias("coded_rows"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("valid_rows"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("category").isNotNull(), F.col("valid_rows"))), F.lit(0))
        .cast("bigint")
        .alias("categorised_rows"),
    )
    out = _per_service(spark, summary, {"valid_rows": 0, "coded_rows": 0, "matched_rows": 0, "categorised_rows": 0})
    return out.select(
        "service",
        "valid_rows",
        "coded_rows",
        "matched_rows",
        "categorised_rows",
        percent_of("matched_rows", "coded_rows").alias("matched_percentage"),
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per needed column of every input table: whether it exists by exact name in every part file.

    Only file footers are read, so this runs before any report.
    """

    def common(table: str) -> frozenset[str]:
        layouts = table_layouts(spark, stored_table(spark, data_dir, table))
        return frozenset.intersection(*[layout.columns for layout in layouts]) if layouts else frozenset()

    needs = []
    for p in SERVICES:
        actual = common(p.table)
        for role, column in zip(("flag", "code", "label"), p.columns):
            needs.append((p.table, role, column, actual))
    actual = common(CATALOGUE.table)
    catalogue_roles = (
        ("order", CATALOGUE.order),
        ("code", CATALOGUE.code),
        ("category", CATALOGUE.category),
        ("subcategory", CATALOGUE.subcategory),
        ("grouping", CATALOGUE.grouping),
    )
    for role, column in catalogue_roles:
        needs.append((CATALOGUE.table, role, column, actual))
    return column_presence(spark, needs)


def approx_distinct_codes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per service: an HyperLogLog++ estimate of distinct codes, and the exact valid-row count."""
    valid = all_valid_encounters(spark, data_dir)
    summary = valid.groupBy("service").agg(
        F.approx_count_distinct("code", rsd).cast("double").alias("approx_codes"),
        F.count(F.lit(1)).alias("valid_rows"),
    )
    return _per_service(spark, summary, {"approx_codes": 0.0, "valid_rows": 0}).select(
        "service", "approx_codes", "valid_rows"
    )


def approx_top_codes(spark: SparkSession, data_dir: str, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Per service, the ``k`` most frequent codes by a bounded-memory frequent-items sketch.

    A code's count is its valid rows with a non-null label, so the sketch
    runs over those rows only. Each task keeps at most ``tracked`` items, and
    partial sketches merge before the final top ``k``.
    """
    valid = all_valid_encounters(spark, data_dir).where(F.col("code").isNotNull() & F.col("label").isNotNull())
    sketched = valid.groupBy("service").agg(F.expr(f"approx_top_k(code, {int(k)}, {int(tracked)})").alias("top"))
    items = sketched.select("service", F.explode("top").alias("item")).select(
        "service", F.col("item.item").alias("code"), F.col("item.count").cast("bigint").alias("est_n")
    )
    # At most k rows per service.
    ranked = rank_small(items, (F.col("est_n").desc(), F.col("code").asc()), BY, "rank")
    return ranked.where(F.col("rank") <= k).select("service", "rank", "code", "est_n")


def repeated_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: rows exported more than once (same record number) and what they add.

    Rows sharing a record number are copies of one encounter. ``records`` is
    the number of distinct record numbers, ``extra_rows`` the rows beyond the
    first copy of each, and ``extra_counted`` how many of those extra rows the
    reports count (valid, coded, with a non-null label), which is how much
    copies inflate ``n``. Work is one aggregation per record number, then one
    per service.
    """
    parts = []
    for p in SERVICES:
        raw = read_columns(spark, stored_table(spark, data_dir, p.table), [p.record_column, *p.columns], p.table)
        counted = (
            (quoted(p.flag_column) == F.lit(p.keep_value))
            & quoted(p.code_column).isNotNull()
            & quoted(p.label_column).isNotNull()
        )
        per_record = raw.groupBy(quoted(p.record_column).alias("record_id")).agg(
            F.count(F.lit(1)).alias("copies"), F.count(F.when(counted, True)).alias("counted_copies")
        )
        parts.append(
            per_record.agg(
                F.count(F.lit(1)).alias("records"),
                F.sum("copies").cast("bigint").alias("rows"),
                F.count(F.when(F.col("copies") > 1, True)).alias("repeated_records"),
                F.sum(F.col("copies") - 1).cast("bigint").alias("extra_rows"),
                F.sum(F.greatest(F.col("counted_copies") - 1, F.lit(0))).cast("bigint").alias("extra_counted"),
            ).select(F.lit(p.name).alias("service"), "*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.fillna(0, ["rows", "extra_rows", "extra_counted"])


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, codes written in several spellings that differ only by case, a dot or spaces.

    The reports keep every spelling apart (``J069``, ``j069``, ``J06.9`` and
    ``J069 `` are four codes). This groups valid coded rows by the spelling
    upper-cased with dots and surrounding spaces removed, and lists the groups
    with two or more spellings: how many spellings, valid rows and non-null
    labels they hold together.
    """
    valid = all_valid_encounters(spark, data_dir).where(F.col("code").isNotNull())
    per_spelling = valid.groupBy("service", "code").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.count("label").alias("n")
    )
    key = F.upper(F.trim(F.regexp_replace("code", r"\.", ""))).alias("normalised_code")
    grouped = per_spelling.groupBy("service", key).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        F.sum("n").cast("bigint").alias("n"),
    )
    return grouped.where(F.col("spellings") >= 2).select("service", "normalised_code", "spellings", "valid_rows", "n")
