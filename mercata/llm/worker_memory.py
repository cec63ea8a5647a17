"""What a Python worker keeps from one task to the next.

Spark reuses workers for the stages of other operators. A worker that kept every vocabulary and every
word it has met would hold the memory of all operators it has served, so it keeps one thing only.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: list[tuple[Callable, tuple, Any]] = []


def kept(build: Callable, *args) -> Any:
    """``build(*args)``, made anew only if this worker has built something else since."""
    if not _kept or _kept[0][:2] != (build, args):
        _kept.clear()  # before building, so that the two are never in memory together
        _kept.append((build, args, build(*args)))
    return _kept[0][2]
