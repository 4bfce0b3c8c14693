"""Fault injection that fails a job at commit time, by default after its files are written but before they are published."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from stayledger.sources.snapshots import Snapshot


@contextmanager
def stopped_at_commit(number: int, *, after_publishing: bool = False):
    """Inject a failure just before or after the n-th commit is published, and assert that the block raises it."""
    original_publish = Snapshot.publish
    commit_counter = count(1)

    def publish_with_failure(snapshot: Snapshot) -> None:
        should_fail = next(commit_counter) == number
        if after_publishing or not should_fail:
            original_publish(snapshot)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Snapshot, "publish", publish_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
