"""Collects the DuckDB equivalents (``*_SQL`` constants of the ``*_sql`` modules)."""

from __future__ import annotations

import importlib
import pkgutil

import chartloom.plans as plans


def load_all() -> dict[str, str]:
    """Every ``*_SQL`` constant of the ``*_sql`` modules, keyed by job name."""
    out: dict[str, str] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if not info.name.endswith("_sql"):
            continue
        mod = importlib.import_module(f"chartloom.plans.{info.name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return out
