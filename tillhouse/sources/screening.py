"""Invalid input handling: quarantine rejected rows or fail the entire batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """Raised when a strict load encounters invalid input."""


class ValidationResult(NamedTuple):
    """A batch split into valid rows and rejected rows with their rejection `reason`."""

    passed: DataFrame
    rejected: DataFrame

    def strict(self) -> DataFrame:
        """Return the valid rows, or raise `InvalidInputError` if any rows were rejected."""
        rejected_sample = self.rejected.take(3)
        if rejected_sample:
            raise InvalidInputError(
                "Rejected input: "
                + "; ".join(str(row.asDict()) for row in rejected_sample)
            )
        return self.passed
