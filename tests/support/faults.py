"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping(owner, method: str, call: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure before (or `after`) the given call to `method`; expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
