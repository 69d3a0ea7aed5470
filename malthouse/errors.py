"""Exceptions raised when a load fails."""


class LoadError(Exception):
    """A run could not be loaded."""


class FetchError(LoadError):
    """A listing page returned no usable response within the retry limit."""


class QualityError(LoadError):
    """A run failed a blocking data quality check."""
