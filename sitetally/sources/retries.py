"""Retry remote calls with linear backoff."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from sitetally.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of concurrent remote calls across the cluster.
DEFAULT_CONNECTIONS = 64

T = TypeVar("T")


@dataclass(frozen=True)
class Retries:
    """Attempts a call up to `max_tries` times, waiting n * `wait_seconds` before the nth retry."""

    max_tries: int = 15
    wait_seconds: float = 1.0

    def run(self, func: Callable[[], T | None]) -> tuple[int, T | None]:
        """Call `func` until it succeeds, and return the attempt count and the result (None if all attempts fail).

        An attempt fails if it returns None or raises any exception.
        """
        for attempt in range(1, self.max_tries + 1):
            try:
                result = func()
            except Exception:
                result = None
            if result is not None:
                return attempt, result
            if self.wait_seconds and attempt < self.max_tries:
                time.sleep(attempt * self.wait_seconds)
        return self.max_tries, None


DEFAULT_RETRY_POLICY = Retries()
