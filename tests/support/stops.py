"""Fault injection for simulating a node failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopping(
    owner, step: str, mentioning: str = "", skip: int = 0, after: bool = False
) -> Iterator[None]:
    """Inject a failure into ``owner.step`` and assert that the block raises it.

    Only calls whose positional string arguments contain ``mentioning`` match. The first ``skip``
    matching calls run normally. If ``after`` is true, the original call completes before the failure.
    """
    original = getattr(owner, step)
    call_count = 0

    def inject_failure(*args, **kwargs):
        nonlocal call_count
        if mentioning not in " ".join(arg for arg in args if isinstance(arg, str)):
            return original(*args, **kwargs)
        call_count += 1
        if call_count <= skip:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, step, inject_failure)
        yield
