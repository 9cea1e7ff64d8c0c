"""Exceptions raised to abort a job."""


class IntegrityError(ValueError):
    """Raised when a table lacks the columns, rows or ordering that the job requires."""


class SplitError(ValueError):
    """Raised when a panel cannot be split chronologically into non-empty training and holdout sets."""


class ScriptError(RuntimeError):
    """Raised when a statement in a SQL script fails, or when no statement returns a result."""
