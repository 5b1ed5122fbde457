"""Exceptions that abort a job with a user-facing message."""


class JobError(Exception):
    """The job cannot continue with the given inputs or settings."""


class MissingTableError(JobError):
    """A required table has not been written yet."""


class EmptyImportError(JobError):
    """A publishing run has no payments."""


class QualityGateError(JobError):
    """Corrections were applied, but the run's quality gate still blocks publishing."""


class NoSnapshotError(JobError):
    """The territory and staff snapshots have no usable month in common."""


class DuplicateCodeError(JobError):
    """A master table has multiple active rows with the same code."""


class CardinalityError(JobError):
    """A key has more or fewer rows than the caller expected."""


class TemplateError(JobError):
    """The report template is missing, unreadable, or lacks the report sheet."""


class PublishError(JobError):
    """The reports cannot be written as requested."""


class ReloadError(JobError):
    """A database table's contents do not match the rows written to it."""
