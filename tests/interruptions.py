"""Fault injection helpers for testing that failed jobs can be safely rerun."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from wattline.sources.tables import KeyedTable

INTERRUPT_MESSAGE = "stopped for the test"


@contextmanager
def stop_during_overwrite(table_name: str = "") -> Iterator[None]:
    """Inject and expect a failure after an overwrite clears its chunks, before it rewrites them."""
    original_apply = KeyedTable._apply

    def clear_and_fail(table, change, writer):
        if not table.path.endswith(table_name):
            return original_apply(table, change, writer)
        for path in table._chunk_paths(change.chunks):
            table._read_paths([]).write.mode("overwrite").parquet(path)
        raise RuntimeError(INTERRUPT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INTERRUPT_MESSAGE
    ):
        patch.setattr(KeyedTable, "_apply", clear_and_fail)
        yield


@contextmanager
def stop_after(owner: object, name: str) -> Iterator[None]:
    """Inject and expect a failure immediately after the named function returns."""
    original_func = getattr(owner, name)

    def call_and_fail(*args, **kwargs):
        original_func(*args, **kwargs)
        raise RuntimeError(INTERRUPT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INTERRUPT_MESSAGE
    ):
        patch.setattr(owner, name, call_and_fail)
        yield
