"""Sort keys for ``min_by``, which selects a group's first row without collecting the group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*expressions: str) -> Column:
    """Build a composite sort key from SQL expressions, each ascending with nulls last."""
    fields = ", ".join(
        f"({e}) IS NULL AS n{i}, {e} AS v{i}" for i, e in enumerate(expressions)
    )
    return F.expr(f"struct({fields})")
