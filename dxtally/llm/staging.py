"""Intermediate tables in the folder that the cluster shares for checkpoints.

An operator with several steps writes what a later step reads more than once.
The table cuts the lineage, and a lost executor takes nothing with it. The
files lie under ``<checkpoint folder>/dxtally-stages/<application id>``; they
may be deleted once the application has ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dxtally.workspace import checkpoint_dir


def stage_path(spark: SparkSession, name: str) -> str:
    """A path of its own for one intermediate table or folder."""
    return f"{checkpoint_dir(spark)}/dxtally-stages/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows and return them as read from there."""
    spark = rows.sparkSession
    path = stage_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
