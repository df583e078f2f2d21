"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Every ``<name>.sql`` file in ``sql/`` is one query over the raw tables
(registered as views under their names). A file may start with
``-- with: star, payloads``: it is then preceded by the common table
expressions of those prelude files (``star.sql``: trusted tables,
dimensions and facts; ``payloads.sql``: parsed response logs).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PRELUDES = {"star", "payloads"}


def _ctes(prelude: str) -> str:
    """A prelude's common table expressions without the leading WITH."""
    lines = [ln for ln in (SQL_DIR / f"{prelude}.sql").read_text().splitlines() if not ln.startswith("--")]
    text = "\n".join(lines).strip()
    return text[len("WITH"):].strip() if text.upper().startswith("WITH") else text


def query_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with:"):
        preludes = [p.strip() for p in first.split(":", 1)[1].split(",")]
        body = "\n".join(text.splitlines()[1:])
        return "WITH " + ",\n".join(_ctes(p) for p in preludes) + "\n" + body
    return text


def all_queries() -> dict[str, str]:
    return {p.stem: query_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in _PRELUDES}
