"""Exception types that callers may want to handle separately."""

from collections.abc import Iterable


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(
            f"{source} is missing required columns: {', '.join(self.missing)}"
        )


class LeakageError(ValueError):
    """Raised when a column that leaks the target is used as a feature."""


class TooLargeError(ValueError):
    """Raised when a table that must be small, such as a list of classes, exceeds its size limit."""


class VerificationError(RuntimeError):
    """Raised when stored data or results no longer match their recorded metadata."""
