"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound_to(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` has it (Spark ignores case)."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name += "_"
    return name
