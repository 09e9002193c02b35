"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job cannot run as requested. Entry points print the message and exit non-zero."""


class MissingInput(JobError):
    """A table, a model or an upstream stage's output does not exist."""


class UnusableDataError(JobError):
    """The input exists but is unsuitable for the job, such as a corpus with only one class."""
