"""Exceptions raised for expected job failures."""


class JobError(Exception):
    """A job failed without publishing anything. The message gives the reason."""


class MissingTableError(JobError):
    """A required table does not exist."""


class DataQualityError(JobError):
    """A data quality check failed."""


class DatabaseError(JobError):
    """A relational database was unreachable or rejected a statement."""


class ConcurrentPublishError(JobError):
    """Another job published to the warehouse first. The failed job is safe to retry."""
