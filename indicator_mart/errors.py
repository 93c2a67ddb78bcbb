"""Input validation errors. A job that raises one of these leaves its target unchanged."""

from collections.abc import Mapping, Sequence


class LoadValidationError(ValueError):
    """The input failed validation and cannot be published."""


class MissingColumnsError(LoadValidationError):
    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.columns = list(columns)


class MalformedQuoteError(LoadValidationError):
    PROBLEM = "has a quoted cell that is not properly closed"

    def __init__(self, source: str):
        super().__init__(f"{source} {self.PROBLEM}")


class InvalidRowsError(LoadValidationError):
    """A strict load found unparseable rows for indicators in the catalog."""

    def __init__(self, rows_by_reason: Mapping[str, int]):
        self.count = sum(rows_by_reason.values())
        self.rows_by_reason = dict(rows_by_reason)
        super().__init__(
            f"{self.count} rows cannot be loaded: {_format_counts(rows_by_reason)}"
        )


class ConstraintViolationError(LoadValidationError):
    """A table has duplicate keys or is missing a required value."""

    def __init__(self, table: str, violations_by_rule: Mapping[str, int]):
        super().__init__(
            f"{table} breaks its constraints: {_format_counts(violations_by_rule)}"
        )
        self.table = table
        self.violations_by_rule = dict(violations_by_rule)


def _format_counts(counts: Mapping[str, int]) -> str:
    return ", ".join(f"{name} ({count})" for name, count in sorted(counts.items()))
