"""Exceptions for expected job failures. The CLI maps each to exit code 1."""


class JobError(Exception):
    """Base class for errors that abort a job."""


class NoInputError(JobError):
    """The source folder contains no CSV files to load."""


class HeaderMismatchError(JobError):
    """CSV files that are loaded together have different headers."""


class MissingColumnError(JobError):
    """The input is missing a required column."""


class RecordTooLongError(JobError):
    """A CSV record exceeds the maximum length, typically because of an unbalanced quote."""


class CountMismatchError(JobError):
    """Two row counts that must match differ."""


class StorageError(JobError):
    """A location is missing, unreachable or unsafe to write to."""


class RefreshFailedError(JobError):
    """A step of the daily refresh failed after exhausting its retries."""
