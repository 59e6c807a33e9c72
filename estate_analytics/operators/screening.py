"""Row-level validation results. Rows that violate a rule are quarantined instead of failing the job."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"


class RejectedRowsError(ValueError):
    """Raised in strict mode when a row fails validation, before any output is written."""


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validated table. Every row is in exactly one of them."""

    accepted: DataFrame
    rejected: DataFrame

    def checked(self, strict: bool) -> Self:
        """Return self, or raise ``RejectedRowsError`` if ``strict`` and any row was rejected."""
        rejected_row = self.rejected.first() if strict else None
        if rejected_row is not None:
            raise RejectedRowsError(f"A row was rejected as {rejected_row.verdict}")
        return self


def is_accepted() -> Column:
    """Return a condition that is true for rows that passed validation."""
    return F.col("verdict") == ACCEPTED


def split_by_verdict(
    validated: DataFrame, accepted_verdict: str = ACCEPTED
) -> ValidationResult:
    """Split rows into accepted and rejected by their ``verdict`` column."""
    is_valid = F.col("verdict") == accepted_verdict
    return ValidationResult(validated.where(is_valid), validated.where(~is_valid))
