"""Column-name helpers: quoting and case-insensitive resolution.

Spark compares identifiers case-insensitively by default, and column names may
contain dots, blanks or backticks. Every name that reaches a Column expression
goes through :func:`qcol`, so such names never split into nested fields and
never splice into SQL text unquoted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote an identifier for use in column references or SQL text."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """A column reference that treats ``name`` as one identifier."""
    return F.col(quote(name))


def resolve(df: DataFrame, name: str, side: str = "input") -> str:
    """Return the actual name of ``name`` in ``df``, matching case-insensitively.

    Raises ``KeyError`` when the column is missing or ambiguous, before any job runs.
    """
    if name in df.columns:
        return name
    hits = [c for c in df.columns if c.lower() == name.lower()]
    if len(hits) == 1:
        return hits[0]
    if not hits:
        raise KeyError(f"column {name!r} not found in {side} columns {df.columns}")
    raise KeyError(f"column {name!r} is ambiguous in {side}: {hits}")


def resolve_all(df: DataFrame, names: Iterable[str], side: str = "input") -> list[str]:
    return [resolve(df, n, side) for n in names]


def fresh_names(taken: Sequence[str], stem: str, count: int) -> list[str]:
    """``count`` column names starting with ``stem`` that collide with nothing in ``taken``."""
    used = {c.lower() for c in taken}
    prefix = stem
    while any(c.startswith(prefix.lower()) for c in used):
        prefix = "_" + prefix
    return [f"{prefix}{i}" for i in range(count)]
