"""Matching of titles that differ in word order, alternate names, numbers or a few letters.

A name is compared as its sorted words.  Two names match if at most the share ``changed`` of the
longer one's characters has to be replaced, inserted or deleted.  Names are not compared pair by
pair: so few edits leave one of a name's segments untouched if it is cut into one segment more
than there can be edits, and it stands near its old place in the other name.  So only names that
share such a segment meet, and no match is lost.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_words(name: Column) -> Column:
    """Lower-cased words in byte order, joined by a space; null without any."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.when(F.size(words) > 0, F.array_join(F.array_sort(words), " "))


def title_names(title: Column) -> Column:
    """The names in a catalog title, without its year: the text outside brackets and each bracketed text."""
    text = F.regexp_replace(title, r"(?U)\s*\([0-9]{4}\)\s*\z", "")
    return F.concat(F.array(F.regexp_replace(text, r"\([^)]*\)", " ")), F.regexp_extract_all(text, F.lit(r"\(([^)]*)\)"), F.lit(1)))


def most_edits(length: int, percent: int) -> int:
    """Edits that a name of this length can be away from a match of any length."""
    return percent * length // (100 - percent)


def segments(length: int, percent: int) -> list[tuple[int, int]]:
    """Start and end of the segments of a name."""
    count = min(most_edits(length, percent) + 1, length)
    return [(length * i // count, length * (i + 1) // count) for i in range(count)]


def _own_keys(name: str, percent: int) -> set[str]:
    return {f"{len(name)}:{i}:{name[a:b]}" for i, (a, b) in enumerate(segments(len(name), percent))}


def _partner_keys(name: str, percent: int) -> set[str]:
    """Keys of all names that this one could match."""
    keys = set()
    for length in range(1, len(name) * 100 // (100 - percent) + 2):
        reach = most_edits(length, percent)
        if abs(length - len(name)) <= reach:
            for i, (a, b) in enumerate(segments(length, percent)):
                for start in range(max(0, a - reach), min(len(name) - (b - a), a + reach) + 1):
                    keys.add(f"{length}:{i}:{name[start : start + b - a]}")
    return keys


def _with_keys(rows: DataFrame, keys, percent: int) -> DataFrame:
    def add(batches):
        for batch in batches:
            found = [sorted(keys(name, percent)) for name in batch["name"]]
            yield pd.DataFrame({"name": batch["name"].repeat([len(k) for k in found]).array, "key": [key for own in found for key in own]})

    return rows.select("name").distinct().mapInPandas(add, "name string, key string")


def match_titles(titles: DataFrame, pages: DataFrame, percent: int = 15) -> DataFrame:
    """The most similar page of each title: ``movie_name``, ``movie_link``, ``similarity``.

    ``titles`` has ``movie_name`` and ``release_year``, ``pages`` has ``movie_link``, ``title`` and
    ``release_year``; only equal years match.  The distance may be up to ``percent`` of the longer
    name, and the similarity is one minus its share.  Ties go by link; titles without a match
    have no row.
    """
    asked = titles.select("movie_name", "release_year", F.explode(title_names(F.col("movie_name"))).alias("part"))
    asked = asked.select("movie_name", "release_year", sorted_words(F.col("part")).alias("name")).where("name is not null")
    offered = pages.select("movie_link", "release_year", sorted_words(F.col("title")).alias("other")).where("other is not null").distinct()
    names = _with_keys(asked, _partner_keys, percent).join(
        _with_keys(offered.select(F.col("other").alias("name")), _own_keys, percent).withColumnRenamed("name", "other"), "key"
    ).select("name", "other").distinct()
    longer = F.greatest(F.char_length("name"), F.char_length("other"))
    close = names.withColumn("distance", F.levenshtein("name", "other")).where(100 * F.col("distance") <= percent * longer)
    close = close.withColumn("similarity", 1 - F.col("distance") / longer)
    found = asked.join(close, "name").join(offered, ["other", "release_year"])
    place = F.row_number().over(Window.partitionBy("movie_name").orderBy(F.desc("similarity"), "movie_link"))
    return found.withColumn("place", place).where("place = 1").select("movie_name", "movie_link", "similarity")
