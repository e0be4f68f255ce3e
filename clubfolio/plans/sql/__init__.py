"""Reference SQL, in DuckDB's dialect, stating what several jobs return.

Each file is an independent statement of one job's result over the raw
tables registered as views under their own names.  The tests run the job on
Spark and the statement on DuckDB and compare the two.  ``{{name}}`` stands for
another file's statement.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``, with the statements it names filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: reference_sql(other[1]), text)


def available() -> list[str]:
    """Names of the statements in this folder."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
