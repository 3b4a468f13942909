"""Exceptions for expected job failures, as opposed to crashes."""


class JobError(Exception):
    """Base class for expected job failures. The message lists every problem to fix."""


class ErrorBudgetExceeded(JobError):
    """One or more CSV files exceed the bad record limit."""


class ConversionFailed(JobError):
    """A strict load found values that cannot be cast to their target type."""


class CopyFailed(JobError):
    """A table could not be copied completely."""


class ValidationFailed(JobError):
    """Output tables failed one or more data quality checks."""
