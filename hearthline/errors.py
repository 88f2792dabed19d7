"""Exceptions that callers can resolve by correcting the input or configuration."""


class InputError(ValueError):
    """The job's input or configuration is invalid."""


class MissingColumnsError(InputError):
    """A table or file is missing required columns."""


class AmbiguousDatesError(InputError):
    """Multiple date formats match a column equally well but produce different dates."""


class RejectedRowsError(InputError):
    """A job in strict mode encountered rows that it would otherwise have quarantined."""
