"""Reference SQL: DuckDB statements that state what some queries return.

Each ``<query>.sql`` file is one statement over the raw tables, registered as
views under their table names. Files starting with ``_`` are shared common
table expressions; a statement pulls one in, or another query's statement,
with a ``{{name}}`` marker.
They are used by the tests to check the Spark plans on small data.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_MARKER = re.compile(r"\{\{([a-z_]+)\}\}")


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("shared SQL nested too deeply")
    return _MARKER.sub(lambda m: _expand((_HERE / f"{m.group(1)}.sql").read_text(), depth + 1), text)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = _expand(path.read_text()).strip().rstrip(";")
    return out
