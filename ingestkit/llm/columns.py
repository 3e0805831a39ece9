"""Names of columns while an operator works, so that those of its own can't clash with a table's."""

from __future__ import annotations

from pyspark.sql import DataFrame


def plainly_named(table: DataFrame, *used: str) -> tuple[DataFrame, list[str]]:
    """The table with its columns named ``given0``, ``given1`` and so on, and the new names of the columns ``used``."""
    names = {name: f"given{i}" for i, name in enumerate(table.columns)}
    return table.toDF(*names.values()), [names[x] for x in used]
