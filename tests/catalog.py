"""Registry of all built-in queries and their equivalent SQL statements."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module

import liftgate.queries

QUERIES, STATEMENTS = {}, {}
for info in pkgutil.iter_modules(liftgate.queries.__path__, "liftgate.queries."):
    if info.name.endswith(("_sql", ".inputs")):
        continue
    statements = vars(import_module(f"{info.name}_sql"))
    for name, query in inspect.getmembers(import_module(info.name), inspect.isfunction):
        if query.__module__ == info.name and not name.startswith("_"):
            QUERIES[name] = query
            if name.upper() in statements:
                STATEMENTS[name] = statements[name.upper()]
