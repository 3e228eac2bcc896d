"""Validation results: accepted rows, and rejected rows with a rejection reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RejectedRowsError(ValueError):
    """Raised when a row fails validation in strict mode."""


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation. `rejected` has a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def split(cls, df: DataFrame) -> ValidationResult:
        """Split rows on the `reason` column, which is null for valid rows."""
        is_valid = F.col("reason").isNull()
        return cls(df.filter(is_valid).drop("reason"), df.filter(~is_valid))

    def settle(self, strict: bool = False, rejects_to: str | None = None) -> DataFrame:
        """Handle the rejected rows and return the accepted ones.

        If `rejects_to` is given, rejected rows are written there as Parquet; the path must not
        already exist. If `strict`, any rejected row then raises `RejectedRowsError`.
        """
        if rejects_to:
            self.rejected.write.parquet(rejects_to)
        if strict and (example := self.rejected.drop("body").first()):
            raise RejectedRowsError(f"rejected in strict mode: {example.asDict()}")
        return self.accepted
