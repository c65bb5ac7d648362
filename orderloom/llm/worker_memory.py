"""One large object kept in a Python worker between its tasks.

Spark reuses its workers, so what an encoder remembers would stay while later
stages need the memory. Those stages call `forget` first.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The object kept under this key; a new one takes the place of any other."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Let go of the kept object."""
    _kept.clear()
