"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/NAME.sql`` file is a self-contained query over the landed tables,
registered as views under their table names.  Tests run it next to the Spark
job and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file present."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
