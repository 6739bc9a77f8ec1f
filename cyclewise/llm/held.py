"""What a Python worker keeps between tasks.

Spark's workers live on from task to task and from job to job. Large objects made once per
worker (a vocabulary with the words it has met, a language model) are kept here, and only
the last one: a worker that starts on another job lets go of what the one before needed.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_HELD: dict[Hashable, Any] = {}


def held(name: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this worker last asked for ``name``, or returns now."""
    if name not in _HELD:
        let_go()
        _HELD[name] = make()
    return _HELD[name]


def let_go() -> None:
    """Free what this worker holds, at once: such objects often refer to themselves, and would
    otherwise stay beside the next ones until Python happens to look for them. Arrow returns
    the room of earlier batches, too."""
    if _HELD:
        _HELD.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


class Recent(dict):
    """Results of ``work`` by text. When ``size`` are known, those not asked for since the
    last time are dropped; texts longer than ``longest`` are never kept."""

    def __init__(self, work: Callable[[str], Any], size: int, longest: int):
        super().__init__()
        self.work, self.size, self.longest = work, size, longest
        self.older: dict[str, Any] = {}

    def __missing__(self, text: str) -> Any:
        result = self.older.get(text)
        if result is None:
            result = self.work(text)
        if len(text) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[text] = result
        return result
