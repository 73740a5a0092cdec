"""Fault injection helpers that simulate job crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from sirenlog.folders import Folder


class Stopped(Exception):
    """Raised to simulate a job crash in a test."""


@contextmanager
def crash_before_publish(after: int = 0) -> Iterator[None]:
    """Allow `after` publishes, then crash once the next change is written but not yet published."""
    original_publish = Folder.publish_note
    call_counter = count()

    def publish_or_crash(folder: Folder, name: str, note: dict) -> None:
        if next(call_counter) >= after:
            raise Stopped
        original_publish(folder, name, note)

    with patch.object(Folder, "publish_note", publish_or_crash):
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task fails on its first attempt, after emitting all of its rows."""

    def yield_then_fail(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)
