"""Catalogue jobs: build the clean catalogue, deduplicate it, audit its conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxtally.operators.catalogue import BROADCAST_ROW_LIMIT, clean_catalogue, first_per_code
from dxtally.profiles import CATALOGUE, CLEAN_SOURCE_COLUMNS
from dxtally.sources.storage import load_catalogue, load_table, save_table, store_catalogue
from dxtally.sources.tables import read_raw_catalogue, stored_table, table_signature
from dxtally.workspace import checkpoint_dir, run_path, table_path

CLEAN_CATALOGUE = "clean_catalogue"
LOOKUP_SCHEMA = "code string, source_row bigint, category string, subcategory string"
REGROUPED_CATALOGUE = "clean_catalogue_regrouped"


# Saved clean catalogues of this process: (application, source, regrouped) ->
# (source signature, saved path, lookup path, row count), and which key last wrote a path.
_SAVED: dict[tuple[str, str, bool], tuple[tuple[int, int], str, str, int]] = {}
_WRITER: dict[str, tuple[str, str, bool]] = {}


def prepared_catalogue(
    spark: SparkSession, data_dir: str, regrouped: bool = False, reuse: bool = False
) -> tuple[DataFrame, int]:
    """Build and save the clean catalogue, and return its rows.

    ``regrouped`` puts the suggested grouping in place of the category.
    With ``reuse``, a clean catalogue this application already saved from the
    same, unchanged raw catalogue is read again instead of rebuilt. Returns the
    rows and their count. New rows are checkpointed first, and each save writes
    a lookup table of its own, so what was returned earlier stays readable.
    """
    if reuse:
        path, _, rows = _saved_catalogue(spark, data_dir, regrouped)
        return load_table(spark, path), rows
    source = stored_table(spark, data_dir, CATALOGUE.table)
    signature = table_signature(spark, source, deep=True)
    category = CATALOGUE.grouping if regrouped else CATALOGUE.category
    raw = read_raw_catalogue(spark, data_dir, [CATALOGUE.order, CATALOGUE.code, category, CATALOGUE.subcategory])
    path = table_path(spark, REGROUPED_CATALOGUE if regrouped else CLEAN_CATALOGUE)
    checkpoint_dir(spark)
    clean = clean_catalogue(raw, category).checkpoint()
    store_catalogue(clean, path)
    rows = load_catalogue(spark, path)[1]
    lookup = run_path(spark, "catalogue_lookup")
    save_table(first_per_code(clean), lookup)
    key = (spark.sparkContext.applicationId, source, regrouped)
    _SAVED[key] = (signature, path, lookup, rows)
    _WRITER[path] = key
    return clean, rows


def _saved_catalogue(spark: SparkSession, data_dir: str, regrouped: bool) -> tuple[str, str, int]:
    """Path, lookup path and row count of this session's clean catalogue, built first if it is missing or stale."""
    source = stored_table(spark, data_dir, CATALOGUE.table)
    key = (spark.sparkContext.applicationId, source, regrouped)
    saved = _SAVED.get(key)
    if saved is None or saved[0] != table_signature(spark, source, deep=True) or _WRITER.get(saved[1]) != key:
        prepared_catalogue(spark, data_dir, regrouped)
        saved = _SAVED[key]
    return saved[1:]


def catalogue_lookup_table(spark: SparkSession, data_dir: str, regrouped: bool = False) -> DataFrame:
    """First row per code of the saved clean catalogue, broadcast when its size allows.

    The deduplicated rows are saved next to the clean catalogue when it is
    built, so every report of the session reads them instead of
    deduplicating again. They are never more than the catalogue's rows, whose
    count bounds the broadcast.
    """
    _, lookup, rows = _saved_catalogue(spark, data_dir, regrouped)
    firsts = spark.read.schema(LOOKUP_SCHEMA).parquet(lookup)
    return F.broadcast(firsts) if rows <= BROADCAST_ROW_LIMIT else firsts


def prepare_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue as saved: ``source_row, code, category, subcategory``, duplicates kept."""
    clean, _ = prepared_catalogue(spark, data_dir)
    return clean


def prepare_catalogue_regrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue with the suggested grouping as ``category``, as saved."""
    clean, _ = prepared_catalogue(spark, data_dir, regrouped=True)
    return clean


def first_per_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated catalogue: ``code, source_row, category, subcategory`` of each code's first row."""
    raw = read_raw_catalogue(spark, data_dir, CLEAN_SOURCE_COLUMNS)
    return first_per_code(clean_catalogue(raw)).select("code", "source_row", "category", "subcategory")


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed on two or more catalogue rows, the row that wins and how many categories compete."""
    raw = read_raw_catalogue(spark, data_dir, CLEAN_SOURCE_COLUMNS)
    clean = clean_catalogue(raw)
    return (
        clean.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("catalogue_rows"),
            F.min(F.struct("source_row", "category")).alias("first"),
            F.count_distinct("category").alias("distinct_categories"),
        )
        .where(F.col("catalogue_rows") >= 2)
        .select(
            "code",
            "catalogue_rows",
            F.col("first.source_row").alias("first_source_row"),
            F.col("first.category").alias("first_category"),
            "distinct_categories",
        )
    )


FIRST_PER_CODE_SQL = """
SELECT cod_4 AS code, source_row, categoria AS category, subcategoria AS subcategory
FROM diagnosis_catalogue
QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1
"""

PREPARE_CATALOGUE_SQL = """
SELECT source_row, cod_4 AS code, categoria AS category, subcategoria AS subcategory
FROM diagnosis_catalogue
"""

PREPARE_CATALOGUE_REGROUPED_SQL = """
SELECT source_row, cod_4 AS code, agrupacion_sugerida AS category, subcategoria AS subcategory
FROM diagnosis_catalogue
"""

CATALOGUE_CONFLICTS_SQL = """
WITH ranked AS (
  SELECT cod_4, source_row, categoria,
         row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) AS rn,
         count(*) OVER (PARTITION BY cod_4) AS catalogue_rows,
         count(DISTINCT categoria) OVER (PARTITION BY cod_4) AS distinct_categories
  FROM diagnosis_catalogue
)
SELECT cod_4 AS code, catalogue_rows, source_row AS first_source_row,
       categoria AS first_category, distinct_categories
FROM ranked
WHERE rn = 1 AND catalogue_rows >= 2
"""
