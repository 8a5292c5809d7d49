"""Source rows that cleaning drops, with the reasons.

The conditions are those of ``cinelake.operators.cleaning``.  A null is a missing value and never
out of range, so a row has exactly the reasons that apply to it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.grades import grade_value
from cinelake.functions.titles import MAX_YEAR, MIN_YEAR
from cinelake.operators.cleaning import MAX_RATING, MIN_RATING


def _any_null(*columns: str) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in columns])


def _outside(column: str, low: float, high: float) -> Column:
    return F.coalesce(~F.col(column).between(low, high), F.lit(False))


def reject_reasons(source: str) -> dict[str, Column]:
    """The reasons to drop a row of ``source``, each with its condition (never null)."""
    if source == "ratings":
        return {"missing": _any_null("user_id", "movie_name", "rating", "genre"), "range": _outside("rating", MIN_RATING, MAX_RATING)}
    if source == "reviews":
        return {"missing": _any_null("movie_link", "critic_name", "review_type", "review_content"), "grade": grade_value(F.col("review_score")).isNull()}
    if source == "movie_details":
        return {"missing": _any_null("movie_link", "title"), "status": ~F.col("scrape_status").eqNullSafe("success")}
    if source == "credits":
        outside = _outside("rating", MIN_RATING, MAX_RATING) | _outside("year", MIN_YEAR, MAX_YEAR) | F.coalesce(F.col("votes") < 0, F.lit(False))
        return {"missing": _any_null("actor", "film", "year", "rating", "votes"), "range": outside}
    raise ValueError(f"no cleaning rules for {source!r}")


def rejected_rows(rows: DataFrame, source: str) -> DataFrame:
    """The rows that cleaning drops, with ``source`` and the array ``reasons``."""
    named = [F.when(condition, F.lit(reason)) for reason, condition in reject_reasons(source).items()]
    tagged = rows.select(F.lit(source).alias("source"), F.array_compact(F.array(*named)).alias("reasons"), *rows.columns)
    return tagged.where(F.size("reasons") > 0)


def reject_counts(rows: DataFrame, source: str) -> DataFrame:
    """Rows and share per reason, with ``any`` (at least one reason) and ``kept``, in one pass.

    A row counts under each of its reasons.  Without rows the counts are 0 and the shares null.
    """
    reasons = reject_reasons(source)
    dropped = reduce(or_, reasons.values())
    counted = {**reasons, "any": dropped, "kept": ~dropped}
    totals = rows.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(condition).alias(reason) for reason, condition in counted.items()])
    figures = F.explode(F.array(*[F.struct(F.lit(reason).alias("reason"), F.col(reason).alias("rows")) for reason in counted]))
    shares = totals.select("total", figures.alias("f")).select(F.lit(source).alias("source"), "f.reason", "f.rows", "total")
    return shares.select("source", "reason", "rows", F.try_divide(100.0 * F.col("rows"), F.col("total")).alias("pct"))
