"""Orderings, row positions, top-k and the merged-cell layout of a report.

Files and Parquet tables keep no row order, so every ordered result carries
an explicit 1-based ``pos``. ``rank_rows`` numbers rows with a distributed
sort rather than a window over one partition per group: the data is range
partitioned and sorted, each partition numbers its own rows, and a table of
per-partition row counts (one row per partition and group) turns local
numbers into global ones. No group ever has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxtally.workspace import checkpoint_dir

# Sort keys of the reports. Text compares by code point and nulls go last.


def count_order() -> tuple[Column, ...]:
    """Most frequent first, then code, then label."""
    return (
        F.col("n").desc_nulls_last(),
        F.col("code").asc_nulls_last(),
        F.col("label").asc_nulls_last(),
    )


def report_order() -> tuple[Column, ...]:
    """Category total, category name, then the count order: categories stay contiguous."""
    return (F.col("sum_count").desc_nulls_last(), F.col("category").asc_nulls_last(), *count_order())


def matched_order() -> tuple[Column, ...]:
    """Category total then the count order: equal totals may interleave."""
    return (F.col("sum_count").desc_nulls_last(), *count_order())


def category_totals_order() -> tuple[Column, ...]:
    """Largest category total first, then category name."""
    return (F.col("sum_count").desc_nulls_last(), F.col("category").asc_nulls_last())


#: Positions that one task looks through at a time for runs of a category.
SPAN_BLOCK_ROWS = 1 << 16

_PART = "_rank_part"
_SEQ = "_rank_seq"
_FIRST = "_rank_first"
_OFFSET = "_rank_offset"
_ROWS = "_rank_rows"


def rank_rows(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), pos: str = "pos") -> DataFrame:
    """Add ``pos``: the 1-based rank of each row by ``order`` within its ``by`` group.

    ``order`` must be a total order (ties broken down to unique keys) so the
    numbering is deterministic, and the ``by`` keys must not be null. The
    sorted, locally numbered rows are checkpointed to the session's reliable
    checkpoint folder, so both the count table and the final join read the
    same materialised partitions, also after a lost executor.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(b).asc_nulls_last() for b in by] + list(order)
    numbered = (
        df.orderBy(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = numbered.groupBy(_PART, *by).agg(
        F.min(_SEQ).alias(_FIRST), F.count(F.lit(1)).alias(_ROWS)
    )
    before = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(_OFFSET, F.coalesce(F.sum(_ROWS).over(before), F.lit(0))).drop(_ROWS)
    # One row per (partition, group) present. Rows are sorted by group first, so
    # each partition holds a contiguous run of groups: at most partitions + groups rows.
    ranked = numbered.join(F.broadcast(blocks), [_PART, *by], "inner")
    position = (F.col(_SEQ) - F.col(_FIRST) + F.col(_OFFSET) + F.lit(1)).cast("int")
    return ranked.withColumn(pos, position).drop(_PART, _SEQ, _FIRST, _OFFSET)


def top_per_group(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), pos: str = "pos"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their ``pos``.

    A row-number filter lets Spark keep only ``k`` rows per group and input
    partition before the shuffle, so the shuffle moves at most ``k`` rows per
    group and partition.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(pos, F.row_number().over(w))


def rank_small(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), pos: str = "pos") -> DataFrame:
    """Row-number ``df`` in one window per group.

    Only for tables whose size is bounded independently of the data volume,
    such as one row per catalogue category and service.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w))


def _previous_category(report: DataFrame, by: Sequence[str], pos: str) -> DataFrame:
    prev = report.select(*by, (F.col(pos) + 1).alias(pos), F.col("category").alias("_prev_category"))
    return report.join(prev, [*by, pos], "left")


def _join_touching(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Within each ``by`` group, runs of one category that follow each other without a gap become one run."""
    ordered = Window.partitionBy(*by).orderBy("first_pos")
    touches = F.lag("last_pos").over(ordered) == F.col("first_pos") - 1
    goes_on = touches & (F.lag("category").over(ordered) == F.col("category"))
    numbered = runs.withColumn("_begins", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_run", F.sum("_begins").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*by, "_run", "category").agg(
        F.min("first_pos").alias("first_pos"), F.max("last_pos").alias("last_pos")
    )


def run_spans(
    report: DataFrame, by: Sequence[str] = (), pos: str = "pos", block_rows: int = SPAN_BLOCK_ROWS
) -> DataFrame:
    """Spans that a merged-cell layout joins: ``(*by, kind, category, first_pos, last_pos)``.

    Kind ``category``: every maximal run of two or more consecutive rows with
    the same non-null category. Kind ``total``: one span over all rows of the
    group. Runs are found inside blocks of ``block_rows`` positions, so that a
    large group spreads over many tasks. Only runs that reach the edge of
    their block, two for each block at most, are then joined across blocks.
    """
    block = F.floor(F.col(pos) / block_rows).alias("_block")
    rows = report.where(F.col("category").isNotNull()).select(
        *by, block, "category", F.col(pos).alias("first_pos"), F.col(pos).alias("last_pos")
    )
    runs = _join_touching(rows, [*by, "_block"])
    at_edge = (F.col("first_pos") % block_rows == 0) | ((F.col("last_pos") + 1) % block_rows == 0)
    columns = [*by, "category", "first_pos", "last_pos"]
    inner, outer = runs.where(~at_edge).select(columns), runs.where(at_edge).select(columns)
    category_runs = (
        inner.unionByName(_join_touching(outer, by).select(columns))
        .where(F.col("last_pos") > F.col("first_pos"))
        .select(*by, F.lit("category").alias("kind"), "category", "first_pos", "last_pos")
    )
    totals = report.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("last_pos")).select(
        *by,
        F.lit("total").alias("kind"),
        F.lit(None).cast("string").alias("category"),
        F.lit(1).alias("first_pos"),
        "last_pos",
    )
    return category_runs.unionByName(totals)


def blank_repeats(report: DataFrame, by: Sequence[str] = (), pos: str = "pos") -> DataFrame:
    """The report as a merged layout shows it.

    A row whose non-null category equals the previous row's shows null in
    ``category``, ``sum_count`` and ``group_percentage``; ``total_count``
    shows only on the first row. Other columns are unchanged.
    """
    marked = _previous_category(report, by, pos)
    repeated = F.col("category").isNotNull() & F.col("_prev_category").eqNullSafe(F.col("category"))
    return marked.withColumns(
        {
            "category": F.when(~repeated, F.col("category")),
            "sum_count": F.when(~repeated, F.col("sum_count")),
            "group_percentage": F.when(~repeated, F.col("group_percentage")),
            "total_count": F.when(F.col(pos) == 1, F.col("total_count")),
        }
    ).drop("_prev_category")
