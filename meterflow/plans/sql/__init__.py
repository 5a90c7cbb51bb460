"""Reference SQL in DuckDB's dialect, one file per query, over the views
``trip_records``, ``zones`` and ``payment_types``.

Each file states what its query returns, independently of the Spark plan; the
tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
