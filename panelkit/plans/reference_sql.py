"""Reference SQL for the analyses, written independently of the Spark plans.

Each ``sql/<name>.sql`` states what one analysis returns, over views named after
the panel's tables. Statements may use shared building blocks (``clean_panel``,
``filled_decade``, ...), which are themselves statements in the same folder;
``reference_sql`` inlines the ones a statement needs as common table
expressions, so the result runs on its own. The SQL is plain enough for DuckDB
and serves as a cross-check of the DataFrame plans in the tests.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Statements that exist only for other statements to read as views.
SHARED_VIEWS = [
    "clean_panel",
    "decade_columns",
    "long_decade",
    "filled_decade",
    "filled_recent",
    "latest_recent",
    "income_share_changes",
    "yoy_changes",
    "group_trend_decade",
    "release_feed",
    "release_winners",
    "release_effects",
    "base_cells",
    "merged_cells",
]


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    """The text of one statement, without its trailing semicolon."""
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _needs(text: str) -> list[str]:
    """Statements named in ``text``; any statement can be read as a view by another."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
    return [v for v in names if re.search(rf"\b{v}\b", text)]


def reference_sql(name: str) -> str:
    """A standalone statement for ``name``, shared views inlined in dependency order."""
    order: list[str] = []

    def visit(view: str, text: str) -> None:
        for dep in _needs(text):
            if dep != view and dep not in order:
                visit(dep, statement(dep))
        if view != name and view not in order:
            order.append(view)

    body = statement(name)
    visit(name, body)
    if not order:
        return body
    ctes = ",\n".join(f"{v} AS (\n{statement(v)}\n)" for v in order)
    if re.match(r"(?is)^\s*(--[^\n]*\n\s*)*with\b", body):
        body = re.sub(r"(?is)^(\s*(?:--[^\n]*\n\s*)*)with\b", r"\1,", body, count=1)
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes}\n{body}"


# Shared views that are analyses in their own right.
ANALYSES_AMONG_VIEWS = {"clean_panel", "decade_columns"}


def available() -> list[str]:
    """Names with a reference statement that are analyses, not only building blocks."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql")
                  if p.stem not in SHARED_VIEWS or p.stem in ANALYSES_AMONG_VIEWS)
