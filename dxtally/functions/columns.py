"""Safe references to columns whose names carry dots, spaces or accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Column by its exact name; a dot in the name is not read as field access."""
    return F.col("`" + name.replace("`", "``") + "`")
