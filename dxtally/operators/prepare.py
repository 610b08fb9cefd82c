"""Projections, filters and column checks on raw extracts.

All name matching is exact (case, accents, spaces and dots count) and is done
against ``df.columns`` while the plan is built, so no job runs for a check.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxtally.functions.columns import quoted


def missing_columns(columns: Iterable[str], needed: Sequence[str]) -> list[str]:
    """Names in ``needed`` that are not exactly among ``columns``, in order."""
    present = set(columns)
    return [c for c in needed if c not in present]


def require_columns(df: DataFrame | Sequence[str], needed: Sequence[str], table: str = "input") -> None:
    """Raise ``ValueError`` naming every needed column the input lacks."""
    if isinstance(df, DataFrame):
        columns = df.columns
    elif isinstance(df, (list, tuple)):
        columns = list(df)
    else:
        raise ValueError(f"{table} is not a table")
    lacking = missing_columns(columns, needed)
    if lacking:
        raise ValueError(f"{table} lacks column(s): {', '.join(lacking)}")


def keep_columns(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order.

    Absent columns are skipped. If none of them exists the input comes back
    unchanged, with a warning, so a caller can still inspect what it got.
    """
    present = [c for c in wanted if c in set(df.columns)]
    if not present:
        warnings.warn(f"none of the columns {list(wanted)} was found", stacklevel=2)
        return df
    return df.select(*[quoted(c) for c in present])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in set(df.columns)}
    return df.withColumnsRenamed(present) if present else df


def flag_passes(flag: Column, keep_value: str | Column) -> Column:
    """True only when the flag equals the keep value exactly; null is false."""
    keep = keep_value if isinstance(keep_value, Column) else F.lit(keep_value)
    return F.coalesce(flag == keep, F.lit(False))


def valid_rows(df: DataFrame, flag_column: str, keep_value: str | Column) -> DataFrame:
    """Rows whose flag equals the keep value exactly (no trimming or case folding)."""
    keep = keep_value if isinstance(keep_value, Column) else F.lit(keep_value)
    return df.where(quoted(flag_column) == keep)


PRESENCE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ]
)


def column_presence(spark: SparkSession, needs: Sequence[tuple[str, str, str, Sequence[str]]]) -> DataFrame:
    """One row per needed column: table, role, column and whether it exists.

    ``needs`` holds ``(table_name, role, column_name, actual_columns)``. The
    actual columns come from table schemas, so this reads no data rows.
    """
    rows = [(t, r, c, c in set(actual)) for t, r, c, actual in needs]
    return spark.createDataFrame(rows, PRESENCE_SCHEMA)
