"""Reference SQL for the jobs, as DuckDB queries over views named after the tables.

Each file in `sql/` states, in plain SQL, what the job of the same name
returns; tests run both and compare.  Jobs whose result plain SQL cannot state
(fuzzy scores, sampling, approximate statistics, file formats) have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files("wardqc.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name.removesuffix(".sql")] = entry.read_text()
    return out
