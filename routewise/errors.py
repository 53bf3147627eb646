"""Errors about rejected input that carry every offending row."""

from __future__ import annotations

from pyspark.sql import DataFrame


class RejectedRowsError(ValueError):
    """Input that cannot be loaded. ``rows`` is a lazy table of all that was found wrong."""

    def __init__(self, message: str, rows: DataFrame | None = None):
        super().__init__(message)
        self.rows = rows
