"""Per-service values as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxtally.profiles import SERVICES


def keep_value_of(service: Column) -> Column:
    """The keep value of the service named in ``service``; null for an unknown name."""
    expr = F.when(service == F.lit(SERVICES[0].name), F.lit(SERVICES[0].keep_value))
    for p in SERVICES[1:]:
        expr = expr.when(service == F.lit(p.name), F.lit(p.keep_value))
    return expr


def service_of_header(header: Column) -> Column:
    """The service whose flag header is exactly ``header``; null otherwise."""
    expr = F.when(header == F.lit(SERVICES[0].flag_header), F.lit(SERVICES[0].name))
    for p in SERVICES[1:]:
        expr = expr.when(header == F.lit(p.flag_header), F.lit(p.name))
    return expr


def service_table(spark: SparkSession, names: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One row per service name, to give every service a row in per-service summaries."""
    chosen = list(names) if names is not None else [p.name for p in SERVICES]
    schema = T.StructType([T.StructField("service", T.StringType(), False)])
    return spark.createDataFrame([(n,) for n in chosen], schema)
