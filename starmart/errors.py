"""Exceptions that prevent a job from publishing its result."""


class StarmartError(Exception):
    """Base class for all starmart exceptions."""


class UnknownTableError(StarmartError):
    """The requested table does not exist in the store or source."""


class MissingColumnError(StarmartError):
    """The input is missing a column required by the table schema."""


class ConstraintError(StarmartError):
    """The change would violate a unique key, foreign key or NOT NULL constraint."""


class ReconciliationError(StarmartError):
    """The output row count does not match the input row count."""


class CommitConflictError(StarmartError):
    """Another writer changed the table after this version was staged."""
