"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base class for errors that stop a job; the message describes the cause."""


class MissingInputError(JobError, FileNotFoundError):
    """A required file, table or model does not exist."""


class SchemaError(JobError, ValueError):
    """An input is missing a required column."""


class DataError(JobError, ValueError):
    """The input data is unusable for the job, for example because one side of a split is empty."""


class MalformedCsvError(DataError):
    """A CSV file has a record with more fields than its header, or invalid quoting."""


class RuleViolation(DataError):
    """A file violated a data-quality rule in strict mode."""
