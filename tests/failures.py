"""Fault injection helpers that fail a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, monotonically_increasing_id

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, name: str, after: bool = False, call: int = 1
) -> Iterator[None]:
    """Inject a failure before or after a callable's nth call and expect the block to raise it."""
    original, calls = getattr(owner, name), []

    def fail_on_call(*args, **kwargs):
        calls.append(name)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, fail_on_call)
        yield


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail after emitting their first three rows."""
    index_in_partition = monotonically_increasing_id() % 2**33
    return df.filter(
        assert_true(index_in_partition < 3, INJECTED_FAILURE_MESSAGE).isNull()
    )
