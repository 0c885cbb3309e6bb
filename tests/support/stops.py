"""Inject a failure at a chosen point in a job to simulate node loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from spokewise.sources.store import Transaction


@contextmanager
def stopped_after_writing(table: str) -> Iterator[None]:
    """Inject a failure after `table` is written but before commit, and assert that the job fails."""
    original_write = Transaction._write

    def write_then_fail(self, name, *args, **kwargs):
        output_dir = original_write(self, name, *args, **kwargs)
        if name == table:
            raise InterruptedError("stopped by the test")
        return output_dir

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Transaction, "_write", write_then_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
