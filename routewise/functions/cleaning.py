"""Cleaning expressions for delivered trip values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_nan(c: Column) -> Column:
    """Treat a NaN measurement as missing, so it neither counts nor poisons a mean."""
    return F.when(~F.isnan(c), c)


def truncate_to_int(c: Column) -> Column:
    """Float to integer toward zero (1.83 -> 1, -1.5 -> -1); null beyond 32 bits."""
    return c.try_cast("int")
