"""Exceptions raised by keyload."""


class LoadRefused(ValueError):
    """The load arguments are invalid. Nothing was read or written."""


class RejectedLine(RuntimeError):
    """A strict load encountered an invalid line. Nothing was committed."""


class ConcurrentCommit(RuntimeError):
    """Another writer modified the table first. Nothing was committed; reopen the table and retry."""
