"""Diagnosis catalogue: cleaning, first-row deduplication and the code lookup.

The raw catalogue may list a code several times. The lookup always takes the
row that comes first in the source file (smallest ``source_row``), even when
that row's category is blank and a later row has one. Codes match exactly:
there is no case folding and no fallback to a shorter prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.functions.columns import quoted
from dxtally.operators.prepare import require_columns
from dxtally.profiles import CATALOGUE

CLEAN_COLUMNS = ("source_row", "code", "category", "subcategory")

# Above this many catalogue rows the lookup table is not broadcast and the
# join is left to the adaptive planner, which measures it at run time.
BROADCAST_ROW_LIMIT = 1_000_000


def clean_catalogue(raw: DataFrame, category_column: str = CATALOGUE.category) -> DataFrame:
    """Cut the raw catalogue to ``source_row, code, category, subcategory``.

    No row is filtered or deduplicated and values are copied unchanged.
    ``category_column`` picks which raw column becomes ``category``; the
    regrouped variant passes the suggested grouping.
    """
    needed = [CATALOGUE.order, CATALOGUE.code, category_column, CATALOGUE.subcategory]
    require_columns(raw, needed, CATALOGUE.table)
    return raw.select(
        quoted(CATALOGUE.order).cast("bigint").alias("source_row"),
        quoted(CATALOGUE.code).cast("string").alias("code"),
        quoted(category_column).cast("string").alias("category"),
        quoted(CATALOGUE.subcategory).cast("string").alias("subcategory"),
    )


def first_per_code(clean: DataFrame) -> DataFrame:
    """One row per exact code: the one with the smallest ``source_row``.

    ``min`` over a struct led by ``source_row`` picks that row's category and
    subcategory together, nulls included, and breaks any tie on the values.
    """
    first = F.min(F.struct("source_row", "category", "subcategory")).alias("first")
    return clean.groupBy("code").agg(first).select(
        "code", "first.source_row", "first.category", "first.subcategory"
    )


def lookup_table(clean: DataFrame, row_bound: int | None = None) -> DataFrame:
    """First catalogue row per code, marked for broadcast when provably small.

    ``row_bound`` is an upper bound on the catalogue's rows (for a saved
    Parquet catalogue, its row count comes from file footers). The deduplicated
    table cannot have more rows than that, so the broadcast size is checked.
    Without a bound, or above the limit, the join strategy is left to the
    adaptive planner.
    """
    firsts = first_per_code(clean)
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(firsts)
    return firsts


def catalogue_lookup(freq: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``category`` and ``subcategory`` by exact code; unmatched rows stay with nulls."""
    return freq.join(firsts, "code", "left").drop(firsts["source_row"])


def catalogue_codes(clean: DataFrame) -> DataFrame:
    """Distinct codes the catalogue knows, for anti- and semi-joins."""
    return clean.select("code").distinct()
