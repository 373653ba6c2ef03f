"""Reference SQL stating what some jobs return.

Each ``sql/<job>.sql`` file beside this module is DuckDB SQL over the job's input tables
(registered as views under their table names). The tests run both and compare rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracles()
