"""Code frequencies over valid encounters.

Input rows carry ``code`` and ``label`` plus optional grouping keys ``by``
(normally ``service``). The rules, kept on purpose:

* rows with a null code are dropped; a null label is one label value;
* ``n`` counts the code's non-null labels, not its rows, so a code seen only
  with null labels has ``n`` 0;
* the frequency table has one row per distinct (code, label), each carrying
  the code's full ``n``. A code written with k labels therefore appears k
  times and is counted k times by any later total.

Where a code's count meets its labels, the labels are dealt out over up to ``SALTS``
keys for each code, and the count is repeated once for each key that has labels. So a code
with millions of labels is joined in many tasks, and one with a single label costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys that the labels of one code are dealt out to; a power of two.
SALTS = 256
_SALT = "_salt"


def _salted(pairs: DataFrame) -> DataFrame:
    # Bits of a hash are never null, so the join adds no filter to one side and both share one scan.
    return pairs.withColumn(_SALT, F.xxhash64("label").bitwiseAND(F.lit(SALTS - 1)))


def _coded(df: DataFrame) -> DataFrame:
    return df.where(F.col("code").isNotNull())


def count_by_code(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per code: ``n`` = number of rows whose label is not null."""
    return _coded(df).groupBy(*by, "code").agg(F.count("label").alias("n"))


def distinct_code_labels(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (code, label) pairs among coded rows; a null label is a value."""
    return _coded(df).select(*by, "code", "label").distinct()


def attach_labels(counts: DataFrame, pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give every distinct (code, label) pair its code's count ``n``."""
    keys, pairs = [*by, "code"], _salted(pairs)
    repeated = pairs.select(*keys, _SALT).distinct().join(counts, keys, "inner")
    return pairs.join(repeated, [*keys, _SALT], "inner").select(*by, "code", "n", "label")


def label_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct (code, label): how many of its rows have a non-null label.

    One pass over the encounters with map-side partial aggregation, so a heavy
    code or label costs no more shuffle than a light one.
    """
    return _coded(df).groupBy(*by, "code", "label").agg(F.count("label").alias("label_n"))


def frequency_from_label_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequency table ``(*by, code, n, label)`` from per-(code, label) counts.

    Per-label counts are summed into per-code counts, which are joined back on
    the code and the label's salt. Adaptive execution broadcasts the per-code
    table when its measured size is small; else no task gets more than a share
    of any code's labels.
    """
    pairs = _salted(pairs)
    per_code = pairs.groupBy(*by, "code").agg(F.sum("label_n").cast("bigint").alias("code_n"), F.collect_set(_SALT).alias("_salts"))
    per_code = per_code.select(*by, "code", "code_n", F.explode("_salts").alias(_SALT))
    joined = pairs.join(per_code, [*by, "code", _SALT], "inner")
    # A code's count is never below one label's count, so this is code_n. It keeps
    # label_n referenced, so both sides of the join share one scan and one shuffle
    # of the label counts instead of a second pass over the encounters.
    n = F.greatest(F.col("code_n"), F.col("label_n")).alias("n")
    return joined.select(*by, "code", n, "label")


def code_frequency(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The unsorted frequency table ``(*by, code, n, label)`` in one scan of ``df``."""
    return frequency_from_label_counts(label_counts(df, by), by)
