"""What Python workers keep between tasks.

Spark gives the same workers to one step after another. A cache that outlives its step would still take memory while
later steps fill caches of their own.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from functools import wraps

_kept: dict[Hashable, object] = {}


def kept_alone[**P, T](make: Callable[P, T]) -> Callable[P, T]:
    """Keep the last result of `make`. All functions marked like this share one place, so a new result drops that of any other."""
    @wraps(make)
    def kept(*args: P.args) -> T:
        key = (make.__module__, make.__qualname__, args)
        if key not in _kept:
            if _kept:
                _kept.clear()
                gc.collect()  # caches may refer to themselves
            _kept[key] = make(*args)
        return _kept[key]

    return kept
