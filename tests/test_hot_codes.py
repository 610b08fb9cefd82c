"""A code with very many labels must not meet in one task, and counts stay right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dxtally.operators.frequency import attach_labels, code_frequency, count_by_code, distinct_code_labels

LABELS = 200_000


@pytest.fixture
def no_broadcasts(spark):
    """Joins as for tables too large to broadcast, in 16 partitions that stay apart."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_labels_of_one_code_spread_over_tasks(spark, no_broadcasts):
    # Made-up rows: one code with 200,000 labels and some null ones, others with one or two.
    hot = spark.range(LABELS + 5).select(F.lit("J069").alias("code"), F.when(F.col("id") < LABELS, F.format_string("nota %d", "id")).alias("label"))
    few = spark.createDataFrame([("A", "x"), ("A", "x"), ("A", "y"), ("B", None), (None, "x")], "code string, label string")
    rows = hot.unionByName(few)
    expected = {("A", 3, "x"), ("A", 3, "y"), ("B", 0, None)}
    for joined in (code_frequency(rows), attach_labels(count_by_code(rows), distinct_code_labels(rows))):
        assert {tuple(r) for r in joined.where("code != 'J069'").collect()} == expected
        per_task = joined.where("code = 'J069'").groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.min("n"), F.max("n")).collect()
        assert sum(r.rows for r in per_task) == LABELS + 1 and {tuple(r)[2:] for r in per_task} == {(LABELS, LABELS)}
        assert len(per_task) >= 12 and max(r.rows for r in per_task) < LABELS / 5
