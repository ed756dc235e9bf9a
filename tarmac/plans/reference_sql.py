"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes what the job of the same name returns,
over views named after the tables (``ontime_rows``, ``departures``,
``model_grid``). ``{part}`` stands for a common table expression of
``sql/shared``. The tests run them in DuckDB and compare with the jobs.
"""

from __future__ import annotations

from importlib import resources


def _texts(folder) -> dict[str, str]:
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    folder = resources.files("tarmac.plans") / "sql"
    found = _texts(folder)
    for part, text in _texts(folder / "shared").items():
        found = {name: sql.replace(f"{{{part}}}", text.strip()) for name, sql in found.items()}
    return found
