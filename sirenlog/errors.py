"""Exceptions for job failures that the user can act on."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class SirenlogError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class InvalidParameter(SirenlogError, ValueError):
    """A job parameter is missing or invalid."""


class MissingColumns(SirenlogError, ValueError):
    """A table is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(f"{table} lacks the columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class UnconvertibleColumns(SirenlogError, TypeError):
    """A table has columns that can't be cast to their declared types."""


class MissingInput(SirenlogError):
    """A table, stage, run or landing folder is missing or only partially written."""


class StorageConflict(SirenlogError):
    """The operation would corrupt data that the job doesn't own or doesn't expect."""


class StepFailed(SirenlogError):
    """A pipeline step failed; downstream steps were not started."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"the {step} step failed: {cause}")
        self.step = step


@contextmanager
def raise_if_missing(message: str) -> Iterator[None]:
    """Raise `MissingInput` with `message` if the block reads a path that doesn't exist."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInput(message) from None
        raise
