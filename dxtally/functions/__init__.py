"""Column expressions and small per-value helpers shared by the operators."""

from dxtally.functions.columns import quoted
from dxtally.functions.shares import percent_of

__all__ = ["percent_of", "quoted"]
