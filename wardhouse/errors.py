"""Non-retryable errors caused by the data or configuration."""

from collections.abc import Sequence


class WardhouseError(Exception):
    """Base class for library errors. The CLI prints these without a traceback."""


class MissingInputError(WardhouseError):
    """A required file, column, table, saved model or setting is missing."""


class QualityGateError(WardhouseError):
    """The data failed quality checks and must not be loaded. `lines` holds the report rows."""

    def __init__(self, message: str, report_rows: Sequence[tuple] = ()):
        super().__init__(message)
        self.lines = list(report_rows)


class ConstraintError(WardhouseError):
    """Rows violate a warehouse key, length or type constraint."""


class LoadError(WardhouseError):
    """One or more tables failed to load. `statuses` holds each table's load status."""

    def __init__(self, message: str, statuses: Sequence[tuple] = ()):
        super().__init__(message)
        self.statuses = list(statuses)


class TrainingError(WardhouseError):
    """A model cannot be fitted to the training data."""


class ConcurrentWriteError(WardhouseError):
    """Another job committed to the same folder first."""
