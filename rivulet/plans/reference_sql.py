"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the plan modules holds DuckDB SQL over the
Parquet tables registered as views under their names.  Event and receive
times are first turned into UTC wall-clock timestamps, so the results do not
depend on the DuckDB session time zone.  The
test suite runs each one and compares it with the Spark job of that name.
The files are specifications of results, not how the jobs run.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(job: str) -> str:
    with open(os.path.join(_HERE, f"{job}.sql"), encoding="utf-8") as fh:
        return fh.read()


def jobs_with_reference_sql() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
