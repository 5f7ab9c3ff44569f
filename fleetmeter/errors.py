"""Exceptions for user-actionable job failures."""


class JobError(RuntimeError):
    """Raised when a job cannot run with the given inputs or configuration."""


class MissingSourceError(JobError):
    """Raised when a source path or glob pattern matches no files."""


class NoUsableRecordsError(JobError):
    """Raised when the sources exist but contain no usable records."""
