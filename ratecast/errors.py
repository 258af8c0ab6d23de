"""Exceptions raised by the library."""


class RatecastError(Exception):
    """Base class for all ratecast errors."""


class SchemaMismatchError(RatecastError):
    """An input table is missing a column or has a column of the wrong type."""


class MissingTableError(RatecastError):
    """An input does not exist, or an output table was read before any version of it was committed."""


class IntegrityError(RatecastError):
    """A job's data integrity check failed. Data that fails the check is not published."""


class NotConvergedError(RatecastError):
    """An iterative fit reached its iteration limit without converging to the tolerance."""
