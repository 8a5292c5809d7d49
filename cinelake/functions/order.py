"""Seeded, reproducible orderings.

Random shuffles and samples are replaced by sorting on ``md5('<seed>:<key parts>')``
rendered as lowercase hex: the order is the same on every run, every partitioning and
every engine that implements MD5, and it survives task retries because it is a pure
function of the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, *parts: Column | str) -> Column:
    """Lowercase hex MD5 of ``seed:part1:part2...``; parts are cast to text."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols]))
