"""What a Python worker remembers from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable

_HELD: dict = {}


def remembered(key: Hashable, make: Callable):
    """What ``make`` gave for ``key``, made once per worker.

    A worker holds one such thing at a time.  Workers outlive the jobs that they run tasks of, so
    the words that one operator has met would otherwise take memory from all later ones.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]
