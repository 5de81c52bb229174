"""Exceptions for data errors, as opposed to cluster failures or bugs."""


class DataError(Exception):
    """The data is invalid for the next step. Retrying the job will not help."""


class MalformedExtractError(DataError):
    """A CSV extract has an invalid header or a malformed record."""


class MissingBatchIdError(DataError):
    """Bronze rows are missing a batch ID."""


class QualityGateError(DataError):
    """Bronze fails at least one quality check."""


class InvalidDateError(DataError):
    """A sale's order date is not a valid ``yyyy-MM-dd`` date."""


class ModelTestError(DataError):
    """The star schema fails at least one model test."""


class IncompleteOutputError(DataError):
    """A dataset is missing, or the job that wrote it did not finish."""


class RewriteMismatchError(DataError):
    """A rewritten table does not contain the same rows as the original."""
