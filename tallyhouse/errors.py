"""Exceptions raised by the library."""


class InputError(ValueError):
    """A required file, table or column is missing."""


class InsufficientHistoryError(InputError):
    """A daily series has too few days for the requested model."""


class OrderIntegrityError(RuntimeError):
    """A rewrite was aborted because it would have unexpectedly changed order data."""
