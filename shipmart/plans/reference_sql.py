"""Plain-SQL statements of what each job returns, used to test the Spark jobs.

Each ``sql/<name>.sql`` file is a SELECT over the relations defined in
``sql/_models.sql``; ``reference_sql(name)`` joins the two into one statement
for DuckDB, with the raw tables and lookups registered as views under their
own names.
"""

from __future__ import annotations

from importlib import resources


def _read(filename: str) -> str:
    return resources.files("shipmart.plans").joinpath("sql", filename).read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    models = "\n".join(line for line in _read("_models.sql").splitlines() if not line.startswith("--"))
    return f"WITH {models.strip()}\n{_read(name + '.sql').strip()}\n"


def available() -> list[str]:
    files = resources.files("shipmart.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))
