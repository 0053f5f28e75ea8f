"""DuckDB statements that state independently what some jobs return.

Each ``.sql`` file beside a job's module is named for the job it checks and reads the raw
tables as views under their own names. Tests run them on small tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def check_sql() -> dict[str, str]:
    """All check statements in the package, keyed by job name."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
