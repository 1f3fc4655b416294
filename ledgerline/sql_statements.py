"""DuckDB statements of what some queries return, kept as ``<query>.sql`` files beside their code.

Tests run each statement over the same tables, registered as views under
their names, and compare the result with the Spark query. Statements about
submissions build on the common tables of ``submission_rules.sql``; their
first line names that file.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_COMMON = _ROOT / "submission_rules.sql"


def _with_common_tables(statement: str, common: str) -> str:
    note, _, body = statement.partition("\n")
    if _COMMON.name not in note:
        return statement
    return f"{common.rstrip()},\n{body[5:]}" if body.startswith("WITH") else common + body


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in the package."""
    common = _COMMON.read_text(encoding="utf-8")
    files = sorted(p for p in _ROOT.rglob("*.sql") if p != _COMMON)
    return {p.stem: _with_common_tables(p.read_text(encoding="utf-8"), common) for p in files}
