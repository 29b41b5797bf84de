"""Reference SQL kept beside the code it checks.

Each ``<name>.sql`` file states, for DuckDB over the input tables registered as
views under their own names, what the job of the same name returns. Tests
compare the jobs with them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ("operators", "plans", "sources")


def path(name: str) -> str:
    for folder in _FOLDERS:
        p = os.path.join(_HERE, folder, f"{name}.sql")
        if os.path.exists(p):
            return p
    raise KeyError(f"no reference SQL named {name}")


def read(name: str) -> str:
    with open(path(name)) as f:
        return f.read()
