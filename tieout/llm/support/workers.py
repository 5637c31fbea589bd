"""Caching and memory management for Python workers, which Spark reuses across unrelated tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import Any, TypeVar

import pyarrow as pa

T = TypeVar("T")

_worker_cache: dict[Hashable, Any] = {}


def get_or_build_cached(key: Hashable, factory: Callable[[], T]) -> T:
    """Return the cached value for ``key``, calling ``factory`` on a cache miss.

    The value is evicted when another key is requested or ``release_worker_memory`` is called.
    """
    if key not in _worker_cache:
        release_worker_memory()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def release_worker_memory() -> None:
    """Free memory left by earlier tasks so that it does not add to this task's peak usage."""
    _worker_cache.clear()
    pa.default_memory_pool().release_unused()
    # glibc retains freed memory until malloc_trim returns it to the OS.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
