"""Category totals, grand totals and the two percentage shares.

Totals are computed as small aggregates and joined back, instead of window
sums over the report rows: a heavy category then costs one partial aggregate,
not one task holding all of its rows. The category-total table has at most
one row per catalogue category and group (the catalogue's size is checked
before the lookup), and the grand-total table one row per group, so both are
broadcast.

Null categories never form a group: their rows get a null ``sum_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxtally.functions.shares import category_share_of_total, share_within_category


def category_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per non-null category (exact text): ``sum_count`` = sum of ``n``."""
    return (
        df.where(F.col("category").isNotNull())
        .groupBy(*by, "category")
        .agg(F.sum("n").cast("bigint").alias("sum_count"))
    )


def attach_category_totals(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Put the category total on every row; null where the category is null."""
    return df.join(totals, [*by, "category"], "left")


def join_category_totals(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair categorised rows with their category total; rows without a category drop."""
    return df.join(totals, [*by, "category"], "inner")


def grand_totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: ``total_count`` = sum of ``n`` over all its rows."""
    return df.groupBy(*by).agg(F.sum("n").cast("bigint").alias("total_count"))


def grand_total(df: DataFrame) -> DataFrame:
    """One row with the sum of ``n`` over all rows; 0 when there are none."""
    return df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_count"))


def attach_total(df: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Put the group's grand total on every row (a broadcast join on the group keys)."""
    return df.join(F.broadcast(totals), list(by), "inner")


def report_totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Category and grand totals of each group from one small aggregate.

    One row per group and category, the null category included:
    ``sum_count`` (null for the null category) and the group's
    ``total_count``. The grand total is a window over this table, which has
    at most one row per catalogue category and group.
    """
    sums = df.groupBy(*by, "category").agg(F.sum("n").cast("bigint").alias("_category_sum"))
    return sums.select(
        *by,
        "category",
        F.when(F.col("category").isNotNull(), F.col("_category_sum")).alias("sum_count"),
        F.sum("_category_sum").over(Window.partitionBy(*by)).cast("bigint").alias("total_count"),
    )


def attach_report_totals(df: DataFrame, totals: DataFrame, by: Sequence[str], broadcast: bool = True) -> DataFrame:
    """Put ``sum_count`` and ``total_count`` on every row in one join.

    The category key is compared null-safe, so uncategorised rows find the
    group's null-category row and get its grand total with a null
    ``sum_count``. With ``broadcast`` (for few groups, where the totals table
    is bounded by catalogue categories times groups) the totals are broadcast.
    """
    t = totals.select(
        *[F.col(b).alias(f"_t_{b}") for b in by],
        F.col("category").alias("_t_category"),
        "sum_count",
        "total_count",
    )
    keys = [df[b] == t[f"_t_{b}"] for b in by] + [df["category"].eqNullSafe(t["_t_category"])]
    return df.join(F.broadcast(t) if broadcast else t, keys, "inner").drop(*[f"_t_{b}" for b in by], "_t_category")


def with_shares(df: DataFrame) -> DataFrame:
    """Add ``percentage_group`` (row in category) and ``group_percentage`` (category in total)."""
    return df.withColumns(
        {
            "percentage_group": share_within_category("n", "sum_count"),
            "group_percentage": category_share_of_total("sum_count", "total_count"),
        }
    )
