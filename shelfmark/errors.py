"""Exceptions raised by the library."""


class RunAbortedError(Exception):
    """A job aborted before committing, leaving the previous state unchanged."""


class IntegrityError(RunAbortedError):
    """The rows to be committed violate a unique key, foreign key or not-null constraint."""


class CommitConflictError(RunAbortedError):
    """A concurrent job committed first. A retry starts from the newer state."""


class UnsupportedStorageError(RunAbortedError):
    """A directory is on a file system that the current job doesn't support."""


class CorruptContentError(Exception):
    """Stored content no longer matches the hash recorded in the catalog."""


class MissingHeaderError(ValueError):
    """The sign-up sheet is missing a column specified in its layout."""


class ConfigError(Exception):
    """A site's configuration file is invalid or unreadable."""
