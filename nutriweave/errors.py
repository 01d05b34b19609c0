"""Exceptions that abort a job before it publishes."""


class MissingTableError(LookupError):
    """Raised when a required table is not found in the job's directories."""


class IntegrityError(RuntimeError):
    """Raised when an integrity check guarding a write fails."""


def require_equal(description: str, actual: int, expected: int) -> None:
    """Raise `IntegrityError` if a row count differs from the expected value."""
    if actual != expected:
        raise IntegrityError(f"{description}: expected {expected:,}, found {actual:,}")
