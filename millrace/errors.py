"""Exceptions that callers can handle."""


class MillraceError(Exception):
    """Base class of all errors raised by this library."""


class SettingsError(MillraceError):
    """A setting is missing or has an invalid value."""


class TopicError(MillraceError):
    """A topic does not exist, or exists with other settings than those asked for."""


class SchemaError(MillraceError):
    """A schema is invalid, unregistered, or incompatible with the operation."""


class CommitError(MillraceError):
    """A completed write could not be committed and made visible to readers."""


class OutOfOrderError(MillraceError):
    """A row arrived out of order, after later rows had already been processed."""
