"""Discovery of the jobs in :mod:`newslens.plans`: every public function whose
parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import newslens.plans as plans


def all_jobs() -> dict[str, object]:
    """Job name -> function, over all plan modules (first definition wins)."""
    found: dict[str, object] = {}
    for info in sorted(pkgutil.iter_modules(plans.__path__), key=lambda m: m.name):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found.setdefault(name, fn)
    return found
