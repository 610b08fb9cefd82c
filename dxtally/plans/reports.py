"""The category report, composed from the operators as one lazy plan.

``category_report`` takes normalised valid encounters (``*by, code, label``)
and a first-row-per-code lookup table, and returns

    *by, pos, code, n, label, category, subcategory,
    sum_count, percentage_group, total_count, group_percentage

with every total, share and position computed within the ``by`` groups
(normally ``service``). Two variants:

* full (default): uncategorised codes stay, with null ``sum_count`` and
  shares, and count toward ``total_count``, so category shares may sum to
  less than 100; rows order by category total, category name, then count;
* ``matched_only``: uncategorised rows leave before any total, and rows
  order by category total then count, so categories with equal totals may
  interleave.

The plan aggregates before it joins: the encounters shrink to one row per
(code, label) by partial aggregation, and only that table meets the
catalogue and one small table of category and grand totals, both broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.operators.catalogue import catalogue_lookup
from dxtally.operators.frequency import code_frequency
from dxtally.operators.layout import matched_order, rank_rows, report_order
from dxtally.operators.shares import attach_report_totals, report_totals, with_shares

REPORT_FIELDS = (
    "code",
    "n",
    "label",
    "category",
    "subcategory",
    "sum_count",
    "percentage_group",
    "total_count",
    "group_percentage",
)


def categorised_frequency(encounters: DataFrame, firsts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Frequency table with each code's first catalogue category and subcategory."""
    return catalogue_lookup(code_frequency(encounters, by), firsts)


def shares_table(
    categorised: DataFrame, by: Sequence[str], matched_only: bool = False, few_groups: bool = True
) -> DataFrame:
    """Add category totals, grand totals and both shares to a categorised table.

    ``few_groups`` says the ``by`` groups are few (such as services), which
    bounds the totals table by catalogue categories times groups and lets it
    be broadcast; otherwise the join strategy is left to the adaptive planner.
    """
    rows = categorised.where(F.col("category").isNotNull()) if matched_only else categorised
    with_totals = attach_report_totals(rows, report_totals(rows, by), by, broadcast=few_groups)
    return with_shares(with_totals).select(*by, *REPORT_FIELDS)


def category_report(
    encounters: DataFrame,
    firsts: DataFrame,
    *,
    matched_only: bool = False,
    by: Sequence[str] = ("service",),
    with_position: bool = True,
    few_groups: bool = True,
) -> DataFrame:
    """The ranked category report of each ``by`` group (see the module docstring).

    ``encounters`` must already hold only valid rows. With no ``by`` keys all
    rows form one group. With ``with_position=False`` the ``pos`` column and
    its distributed sort are skipped, for consumers that need only the
    values. ``few_groups=False`` is for ``by`` keys with many values (see
    ``shares_table``).
    """
    pooled = not by
    if pooled:
        encounters = encounters.withColumn("_pool", F.lit(0))
        by = ("_pool",)
    report = shares_table(categorised_frequency(encounters, firsts, by), by, matched_only, few_groups)
    if with_position:
        order = matched_order() if matched_only else report_order()
        report = rank_rows(report, order, by).select(*by, "pos", *REPORT_FIELDS)
    return report.drop("_pool") if pooled else report
