"""Reference SQL (DuckDB dialect) stating what some queries return, one file per query.

Each file reads the tables as views named after them (``place_records``,
``gazetteer``, ``country_codes``, ``match_reviews``).  The normaliser is
written out in SQL with the same four steps, and edit distances with a
code-point Levenshtein over lists, so the files state the rules
independently of the Spark code they check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files(__name__)
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in sorted(folder.iterdir(), key=lambda p: p.name)
        if item.name.endswith(".sql")
    }
