"""Reference implementations of the exact jobs, in plain DuckDB SQL over the input tables.

These queries share no code with the jobs and are not designed to scale; the tests compare their
results. An ``-- include NAME`` line expands to the common table expressions in ``shared/NAME.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def get_job_sql(name: str) -> str:
    """Return the reference SQL for the job ``name``, with includes expanded."""
    return expand_includes(files(__name__).joinpath(f"{name}.sql").read_text("utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``-- include`` directive in ``sql`` with the shared SQL it references."""
    return re.sub(
        r"(?m)^-- include (\w+)$", lambda match: get_job_sql(f"shared/{match[1]}"), sql
    )
