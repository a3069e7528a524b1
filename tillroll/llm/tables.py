"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import stored

__all__ = ["free_names", "stored"]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Each name, with underscores put before it until ``df`` has no such column."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found
