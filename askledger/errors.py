"""Exceptions that abort a job."""


class ValidationError(ValueError):
    """The input failed validation, so nothing was written."""


class ReconciliationError(RuntimeError):
    """A table's row count does not match the expected count after a load."""
