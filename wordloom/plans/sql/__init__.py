"""SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is a single SELECT over the input tables registered
as views under their own names; the tests compare the Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_expected_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
