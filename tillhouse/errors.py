"""Exceptions that callers may want to handle separately. Each is raised before any stored row changes."""


class SchemaMismatchError(ValueError):
    """A declared column is missing from an input table or has a different type."""


class InvalidBatchError(ValueError):
    """A batch is invalid for the target table, or for the part of the table being written."""


class AmbiguousMatchError(ValueError):
    """Multiple source rows in a merge have the same key."""


class ConcurrentWriteError(RuntimeError):
    """A concurrent writer modified the table first. Retry the job."""
