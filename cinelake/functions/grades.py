"""Letter grades of critic reviews mapped to a 0..5 scale."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.text import strip_space

# Letter grade to score on a 0..5 scale; matching is exact and case-sensitive.
LETTER_GRADES = {
    "A+": 5.0,
    "A": 4.5,
    "A-": 4.0,
    "B+": 3.5,
    "B": 3.0,
    "B-": 2.5,
    "C+": 2.0,
    "C": 1.5,
    "C-": 1.0,
    "D+": 0.7,
    "D": 0.5,
    "D-": 0.3,
    "F": 0.0,
}


def grade_value(score: Column, mapping: dict[str, float] | None = None) -> Column:
    """Numeric value of a letter grade after stripping white space; null for anything else."""
    mapping = LETTER_GRADES if mapping is None else mapping
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in mapping.items()))
    return F.try_element_at(lookup, strip_space(score))
