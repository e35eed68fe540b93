"""Exceptions for user-correctable errors."""


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column, or has no usable data."""
