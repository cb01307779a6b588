"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_at(owner, name: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before the `call`-th call to `owner.name` and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    # Match on the message because a streaming query wraps the exception in its own type.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, crash_on_nth_call)
        yield
