"""Statistics that count each encounter once, and follow patients between encounters.

The reports count a code once per label written for it. These jobs count
encounters: rows with the same record number are one encounter, however often
they were exported. Each job is ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxtally.functions.columns import quoted
from dxtally.operators.catalogue import catalogue_lookup, clean_catalogue, first_per_code
from dxtally.operators.layout import top_per_group
from dxtally.plans.catalogue_jobs import catalogue_lookup_table
from dxtally.profiles import CLEAN_SOURCE_COLUMNS, EMERGENCY, INPATIENT, SERVICES, ServiceProfile
from dxtally.sources.tables import read_columns, read_raw_catalogue, stored_table

PATIENT = "historia_clinica"
DISCHARGED = "fecha_alta"
HOUR = 3_600_000_000
DAY = 24 * HOUR
READMISSION_SPAN = 30 * DAY


def _encounters(spark: SparkSession, data_dir: str, profile: ServiceProfile, **extra: str) -> DataFrame:
    """A service's valid encounters, each once: ``record, code, label`` and the ``extra`` columns by new name."""
    columns = {"record": profile.record_column, "code": profile.code_column, "label": profile.label_column} | extra
    wanted = list(dict.fromkeys([profile.flag_column, *columns.values()]))
    rows = read_columns(spark, stored_table(spark, data_dir, profile.table), wanted, profile.table)
    valid = rows.where(quoted(profile.flag_column) == F.lit(profile.keep_value))
    return valid.select(*[quoted(c).alias(name) for name, c in columns.items()]).dropDuplicates(["record"])


def _cleaned(code: str) -> Column:
    """A code without spaces and dots, in upper case; null if nothing is left."""
    return F.nullif(F.upper(F.translate(code, " .", "")), F.lit(""))


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def _span_start(time: str, span: int) -> Column:
    """Start of the fixed span of ``span`` microseconds that a time lies in."""
    return F.col(time) - F.pmod(F.col(time), F.lit(span))


def encounter_based_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and cleaned code: encounters, their most frequent label, the category and both shares.

    Ties between labels go to the first by code point. Shares are in percent;
    a code without a category has no category figures.
    """
    parts = [_encounters(spark, data_dir, p).withColumn("service", F.lit(p.name)) for p in SERVICES]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.withColumn("code", _cleaned("code")).where(F.col("code").isNotNull())
    labels = rows.groupBy("service", "code", "label").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.when(F.col("label").isNotNull(), F.struct(-F.col("n"), "label"))).getField("label")
    codes = labels.groupBy("service", "code").agg(F.sum("n").alias("encounters"), usual.alias("label"))
    catalogue = clean_catalogue(read_raw_catalogue(spark, data_dir, CLEAN_SOURCE_COLUMNS))
    firsts = first_per_code(catalogue.withColumn("code", _cleaned("code")).where(F.col("code").isNotNull()))
    report = catalogue_lookup(codes, firsts)
    categories = report.groupBy("service", "category").agg(F.sum("encounters").alias("category_encounters"))
    services = categories.groupBy("service").agg(F.sum("category_encounters").alias("service_encounters"))
    # A null category matches nothing here, which leaves its figures null.
    report = report.join(categories, ["service", "category"], "left").join(services, "service")
    code_share = 100 * F.col("encounters") / F.col("category_encounters")
    category_share = 100 * F.col("category_encounters") / F.col("service_encounters")
    return report.select(
        "service", "code", "label", "category", "encounters", "category_encounters", "service_encounters",
        code_share.alias("code_share"), category_share.alias("category_share"),
    )


def readmissions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis category: discharges, and those followed by another stay of the patient within 30 days.

    Time is cut into spans of 30 days. The 30 days after a discharge reach from
    its own span into the next, so another stay begins in them exactly if one
    of the two latest of the first span or the two earliest of the second does
    (two, as one may be the discharged stay itself). So no patient's stays are
    ever paired with each other, and a patient number that many rows share
    leaves four rows per span.
    """
    stays = _encounters(spark, data_dir, INPATIENT, patient=PATIENT, admitted=INPATIENT.date_column, discharged=DISCHARGED)
    stays = stays.where(F.col("patient").isNotNull()).select(
        "record", "patient", "code", _micros("admitted").alias("admitted"), _micros("discharged").alias("discharged")
    )
    starts = stays.select("patient", _span_start("admitted", READMISSION_SPAN).alias("span"), "admitted", "record")
    group = ("patient", "span")
    edges = top_per_group(starts, [F.desc("admitted"), F.desc("record")], 2, group).unionByName(
        top_per_group(starts, [F.asc("admitted"), F.asc("record")], 2, group)
    )
    # Four rows per group at most.
    edges = edges.groupBy(*group).agg(F.collect_list(F.struct("admitted", "record")).alias("others"))
    own = _span_start("discharged", READMISSION_SPAN)
    discharges = stays.where(F.col("discharged").isNotNull()).withColumn(
        "span", F.explode(F.array(own, own + READMISSION_SPAN))
    )
    follows = F.exists(
        "others",
        lambda o: (o["record"] != F.col("record"))
        & o["admitted"].between(F.col("discharged"), F.col("discharged") + READMISSION_SPAN),
    )
    outcomes = (
        discharges.join(edges, list(group), "left")
        .groupBy("record", "code")
        .agg(F.max(F.coalesce(follows, F.lit(False)).cast("bigint")).alias("readmitted"))
    )
    per_code = outcomes.groupBy("code").agg(F.count(F.lit(1)).alias("discharges"), F.sum("readmitted").alias("readmitted"))
    per_category = (
        catalogue_lookup(per_code, catalogue_lookup_table(spark, data_dir))
        .groupBy("category")
        .agg(F.sum("discharges").alias("discharges"), F.sum("readmitted").alias("readmitted"))
    )
    return per_category.withColumn("readmission_rate", 100 * F.col("readmitted") / F.col("discharges"))


def emergency_to_inpatient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the category of an emergency visit compares with that of the stay that follows within a day.

    Each admission takes the patient's latest visit of the 24 hours before it.
    Visits are entered in their own day and the next, so an admission finds
    them all in its own day, and one sort per patient and day is enough.
    """
    visits = _encounters(spark, data_dir, EMERGENCY, patient=PATIENT, time=EMERGENCY.date_column)
    stays = _encounters(spark, data_dir, INPATIENT, patient=PATIENT, time=INPATIENT.date_column)
    visits = visits.where(F.col("patient").isNotNull()).withColumn("time", _micros("time"))
    stays = stays.where(F.col("patient").isNotNull()).withColumn("time", _micros("time"))
    own = _span_start("time", DAY)
    events = (
        visits.withColumn("day", F.explode(F.array(own, own + DAY)))
        .withColumn("visit", F.struct("time", F.col("code").alias("code")))
        .unionByName(stays.withColumn("day", own), allowMissingColumns=True)
    )
    # A visit at the very time of an admission comes before it.
    order = [F.col("time"), F.col("visit").isNull(), F.col("record")]
    before = Window.partitionBy("patient", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pairs = (
        events.withColumn("last_visit", F.last("visit", ignorenulls=True).over(before))
        .where(F.col("visit").isNull() & (F.col("last_visit.time") >= F.col("time") - DAY))
        .groupBy(F.col("last_visit.code").alias("emergency_code"), F.col("code").alias("inpatient_code"))
        .agg(F.count(F.lit(1)).alias("admissions"))
    )
    lookup = catalogue_lookup_table(spark, data_dir)
    for side in ("emergency", "inpatient"):
        pairs = catalogue_lookup(pairs.withColumnRenamed(f"{side}_code", "code"), lookup)
        pairs = pairs.withColumnRenamed("category", f"{side}_category").drop("code", "subcategory")
    counts = pairs.groupBy("emergency_category", "inpatient_category").agg(F.sum("admissions").alias("admissions"))
    # One row per pair of catalogue categories.
    total = F.sum("admissions").over(Window.partitionBy("emergency_category"))
    return counts.withColumn("share", 100 * F.col("admissions") / total)
