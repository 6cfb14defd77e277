"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is named after the query it checks and reads the stored tables as
views named game_releases, release_feed and sales_reports.  The parameters are
those of the standard report in `releaselens.plans.jobs`.
"""

from __future__ import annotations

from importlib import resources


def oracle_texts() -> dict[str, str]:
    """Every reference query, keyed by the name of the query it checks."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
