"""A bounded memoization cache for short, frequent inputs."""

from collections.abc import Callable, Hashable

_MAX_ENTRIES = 300_000
_MAX_KEY_LENGTH = 32


class Memo(dict):
    """Caches ``func(key)`` as ``memo[key]``. A hit costs one dictionary lookup and no Python call.

    The cache is cleared when full, since the frequent keys that matter are quickly cached again.
    ``func`` should not reference the cache: the reference cycle would keep both in worker memory
    long after the job ends.
    """

    def __init__(self, func: Callable):
        super().__init__()
        self._function = func

    def __missing__(self, key: Hashable):
        value = self._function(key)
        if len(key) <= _MAX_KEY_LENGTH:
            if len(self) >= _MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value
