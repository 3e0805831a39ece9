"""Reference SQL that states, in plain SQL over the input tables, what a job returns.

Each ``<job>.sql`` beside the jobs is standard SQL over the input tables
registered as views under their own names. They are used to check the
Spark jobs on small data with an independent engine.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
