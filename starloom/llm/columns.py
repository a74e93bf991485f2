"""Names for working columns that leave the columns of a caller's table alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from every column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def numbered(docs: DataFrame, *wanted: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns ``c0``, ``c1``, ..., and what the ``wanted`` ones are called now."""
    lower = [c.lower() for c in docs.columns]
    return docs.toDF(*(f"c{i}" for i in range(len(lower)))), [f"c{lower.index(w.lower())}" for w in wanted]
