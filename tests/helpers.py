"""Test data location, DuckDB views and comparison helpers for result rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from dxtally.sources.workbooks import decode_file


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


def ingested_rows(path: str, content: bytes) -> list[tuple]:
    """The rows of one workbook as the ingest gives them."""
    fields = ["source_file", "source_row", "service", "flag", "code", "label"]
    return [tuple(row.values()) for batch in decode_file(path, content)[1] for row in batch.select(fields).to_pylist()]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per stored table of ``data_dir``."""
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{data_dir}/{name}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    """Rows as sortable tuples: floats rounded to nine places, NaN as null, times in naive UTC."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
