"""Custom exceptions raised by the jobs."""


class DataQualityError(ValueError):
    """Raised when input fails a strict data quality check."""


class ConvergenceError(RuntimeError):
    """Raised when a model fit does not converge within the iteration limit."""


class StaleTableError(RuntimeError):
    """Raised when a saved table's upstream inputs have been replaced since it was written."""


class TableNotSavedError(FileNotFoundError):
    """Raised when a job requests a table that no upstream job has committed."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the same table first."""
