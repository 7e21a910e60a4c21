"""DuckDB statements of what the bar, indicator and account queries return.

Each statement runs over views named after the tables and is the plain,
single-machine definition of a query's result: the tests run it next to the
Spark job at small scale and compare rows.  ``statement(name)`` prefixes the
shared common table expressions (clean bars, 5-minute bars, MACD).
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_DIR, name), encoding="utf-8") as f:
        return f.read()


def statement(name: str) -> str:
    """The complete statement for query ``name``."""
    body = _read(f"{name}.sql")
    if body.lstrip().startswith("-- standalone"):
        return body
    head = "WITH " + _read("_bars.sql").split("\n", 1)[1].rstrip()
    if body.lstrip().startswith("-- with fills"):
        head += ",\n" + _read("_fills.sql").split("\n", 1)[1].rstrip()
        body = body.split("\n", 1)[1]
    return head + "\n" + body


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.startswith("_"))
