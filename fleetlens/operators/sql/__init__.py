"""Reference SQL, one DuckDB file per report, used to cross-check the Spark
operators. Each file reads the fleet tables as views under their own names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
