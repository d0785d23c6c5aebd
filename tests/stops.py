"""Fault injection: fail a job after it writes its data but before it creates the completion marker."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from patronage.support import filesystem


@contextmanager
def stopped_before_marking(fragment: str) -> Iterator[None]:
    """Make marker creation fail for paths containing `fragment`, and assert that the block raises that error."""
    create_marker = filesystem.create_marker

    def create_marker_or_fail(spark, path):
        if fragment in path:
            raise OSError("stopped by the test")
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "create_marker", create_marker_or_fail)
        yield
