"""Exceptions raised for missing or invalid job input."""


class WardflowError(Exception):
    """Base class for input or configuration errors that the user must fix."""


class MissingInputError(WardflowError, FileNotFoundError):
    """An input table or directory does not exist."""


class MissingColumnsError(WardflowError, ValueError):
    """A table is missing required columns."""


class UnreadableInputError(WardflowError, ValueError):
    """A file has a malformed record, value or name."""
