"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "crash made up for the test"


@contextmanager
def crash_in(
    target: object, name: str, *, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or `after`) a function's nth call and expect the block to raise."""
    original = getattr(target, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(target, name, fail_on_nth_call), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
