"""Reference SQL kept beside the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file in the package states in DuckDB SQL what the job ``<name>`` returns over
views named after the raw tables, with the cut-off 2025-01-01 00:00:00.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent


def reference_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(_PACKAGE.rglob("*.sql"))}
