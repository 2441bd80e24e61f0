"""Fault injection helpers to simulate a mid-job crash and reopen the job's storage."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from stakewatch.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised by tests to simulate a crash."""


@contextmanager
def stop_after(target: object, function_name: str) -> Iterator[None]:
    """Patch the named function to raise after its first call completes; expect the block to fail."""
    original = getattr(target, function_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise InjectedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, function_name, call_then_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the same storage with no tables registered in the catalog, as in a new session."""
    return Warehouse(warehouse.spark, f"{warehouse.database}_again", warehouse.root)
