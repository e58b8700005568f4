"""Find a job of the library by name."""

from __future__ import annotations

import importlib

MODULES = ["panel", "weather", "encoding", "modeling", "profiling", "diagnostics", "streaming", "feature_sets", "backtests"]


def find_job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"vinecast.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
