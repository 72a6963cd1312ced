"""Large tables that tasks keep in their Python process from one batch to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` made for ``key``. A process keeps one such thing: another operator's goes when this one's comes."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
