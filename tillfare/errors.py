"""Exceptions that abort a job before it publishes any output."""

from collections.abc import Mapping, Sequence


class MissingColumnsError(ValueError):
    """An input is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.columns = list(columns)


class DataQualityError(ValueError):
    """One or more data quality checks failed. ``violations`` maps each failed rule to its violation count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{rule} ({count})" for rule, count in sorted(violations.items()))
        )
        self.violations = dict(violations)


class ChangedBatchError(ValueError):
    """The staged rows of a daily batch changed after the batch was loaded."""

    def __init__(self, table: str, days: Sequence[str]):
        super().__init__(
            f"{table} has other rows for {', '.join(days)} than were loaded. "
            "Stage late rows and corrections under a new loaded_date."
        )


class NotConvergedError(RuntimeError):
    """A model did not converge within the maximum number of iterations."""


class UnknownScenarioError(ValueError):
    """A requested scenario is not defined in the policies."""


class ConcurrentUpdateError(RuntimeError):
    """A concurrent job committed to the same store first. It is safe to retry."""
