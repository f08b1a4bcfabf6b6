"""Column expressions. All run inside the JVM: no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """A column given by name or as an expression."""
    return F.col(c) if isinstance(c, str) else c
