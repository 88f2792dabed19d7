"""Fault injection helpers for simulating mid-job failures."""

import itertools
from unittest import mock


class Stopped(Exception):
    """Raised to simulate a crash."""


def fail_on_call(target: type, method_name: str, call_number: int, after: bool = False):
    """Return a context manager that patches a method to raise `Stopped` on call `call_number` (1-based).

    If `after` is true, the original method runs before the exception is raised.
    """
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, method_name, wrapper)
