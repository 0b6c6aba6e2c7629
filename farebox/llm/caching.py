"""A bounded memo for values that many rows of a task, and later tasks of the same worker, ask for again."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """Maps a key to ``make(key)``; of more than ``entries`` keys it forgets those not asked for lately."""

    def __init__(self, make: Callable[[Any], Any], entries: int = 400_000):
        super().__init__()
        self.make, self.entries, self.older = make, entries, {}

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
