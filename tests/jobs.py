"""Look up a named job in the library's job modules."""

from __future__ import annotations

from kpiloom.plans import loading, marts, profiling, quality
from kpiloom.streaming import jobs as streaming

MODULES = [marts, quality, profiling, loading, streaming]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
