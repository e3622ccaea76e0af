"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse


@contextmanager
def stopped_at(method: str, table: Table, after: bool = False) -> Iterator[None]:
    """Inject a failure before or after ``method`` runs on ``table``, and expect the block to raise."""
    original_method = getattr(Warehouse, method)

    def inject_failure(self, target, *args, **kwargs):
        if target != table:
            return original_method(self, target, *args, **kwargs)
        if after:
            original_method(self, target, *args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, method, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the same files with an empty catalog to simulate an application restart."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.name}_again")
