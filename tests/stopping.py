"""Fault injection to simulate a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from candlemill.sources.storage import VersionLog


@contextmanager
def stopping_before(path: str) -> Iterator[None]:
    """Fail a job after it writes files for the table at `path` but before it commits them."""
    original_publish = VersionLog.publish

    def publish_or_fail(log: VersionLog, version: int, note: dict) -> None:
        if log.root == path:
            raise InterruptedError("stopped by the test")
        original_publish(log, version, note)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionLog, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
