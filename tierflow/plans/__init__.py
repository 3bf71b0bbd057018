"""End-to-end jobs and reports, one function per query taking (spark, tables_dir)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stating what query `name` returns, from `<name>.sql` beside the code."""
    return (_HERE / f"{name}.sql").read_text()
