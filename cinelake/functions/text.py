"""White-space aware string expressions.

Spark's ``trim`` only removes the space character, and Java's ``\\s`` misses no-break
spaces unless the pattern runs in Unicode mode, so every pattern here carries ``(?U)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+\z"
_SPACE_RUN = r"(?U)\s+"
_ANY_VISIBLE = r"(?U)\S"

PLACEHOLDER_DESCRIPTION = "No description"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def squeeze_space(col: Column) -> Column:
    """Strip, then turn every white-space run into one space."""
    return F.regexp_replace(strip_space(col), _SPACE_RUN, " ")


def has_visible_text(col: Column) -> Column:
    """True when the text holds any character that is not white space."""
    return F.coalesce(col.rlike(_ANY_VISIBLE), F.lit(False))


def fill_blank(col: Column, placeholder: str = PLACEHOLDER_DESCRIPTION) -> Column:
    """Keep text with visible characters; null or blank text becomes the placeholder."""
    return F.when(has_visible_text(col), col).otherwise(F.lit(placeholder))
