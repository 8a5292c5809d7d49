"""Title parsing: release year, join keys and display titles.

Catalog titles look like ``Silent Harbor, The (Porto vento) (1987)``: an article moved to
the end, optional parenthetical alternate titles and the year at the end.  Display titles
from scraped pages and credits look like ``The Silent Harbor``.  Two join keys exist:

* the catalog key (ratings): year and punctuated alternate titles removed, a trailing
  English article moved to the front, lower-cased;
* the plain key (details, credits): only the year removed, lower-cased.

All patterns are Java regular expressions evaluated inside Spark, so they stay in
whole-stage code generation.  Years are ASCII digits; letters and white space are Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.text import strip_space

MIN_YEAR = 1900
MAX_YEAR = 2030

# a year at the very end, optionally in ( ) or [ ], with white space around it
_TRAILING_YEAR = r"(?U)\s*[(\[]?[0-9]{4}[)\]]?\s*\z"
_YEAR_DIGITS = r"(?U)[(\[]?([0-9]{4})[)\]]?\s*\z"
# a parenthetical holding a character that is neither letter, digit, underscore nor space
_PUNCTUATED_PARENTHETICAL = r"(?U)\s*\([^)]*[^\w\s)][^)]*\)"
# catalog titles move only these English articles back to the front
_TRAILING_ENGLISH_ARTICLE = r"(?iU)^(.*),\s*(The|A|An)\z"
_SPACE_RUN = r"(?U)\s+"

# Articles recognised at the end of a display title, tried in this order:
# English, French, German, Italian, Spanish, Dutch, Portuguese, Scandinavian.
DISPLAY_ARTICLES = (
    "the", "a", "an",
    "le", "la", "les", "l'",
    "der", "die", "das",
    "il", "lo", "i", "gli",
    "el", "los", "las",
    "de", "het",
    "o", "os", "as",
    "det", "den",
)


def title_year(title: Column, checked: bool = False) -> Column:
    """Integer year from the end of a catalog title; null when absent.

    With ``checked=True`` years outside 1900..2030 also give null.
    """
    year = F.regexp_extract(title, _YEAR_DIGITS, 1).try_cast("bigint")
    if checked:
        year = F.when(year.between(MIN_YEAR, MAX_YEAR), year)
    return F.when(title.isNotNull(), year)


def _drop_year(title: Column) -> Column:
    return F.regexp_replace(title, _TRAILING_YEAR, "")


def _drop_alternates(title: Column) -> Column:
    return F.regexp_replace(title, _PUNCTUATED_PARENTHETICAL, "")


def _collapse(text: Column) -> Column:
    return F.regexp_replace(strip_space(text), _SPACE_RUN, " ")


def title_key_catalog(title: Column) -> Column:
    """Catalog join key: ``Matrix, The (1999)`` -> ``the matrix``."""
    moved = F.regexp_replace(_drop_alternates(_drop_year(title)), _TRAILING_ENGLISH_ARTICLE, "$2 $1")
    return _collapse(F.lower(moved))


def title_key_plain(title: Column) -> Column:
    """Plain join key: ``Blade Runner 2049`` -> ``blade runner``; null gives ``''``."""
    return F.coalesce(_collapse(F.lower(_drop_year(title))), F.lit(""))


def title_display(title: Column) -> Column:
    """Display title: ``Boot, Das (1981)`` -> ``Das Boot``, ``Harbor, L' (1987)`` -> ``l' Harbor``; case is kept."""
    rest = strip_space(_drop_alternates(strip_space(_drop_year(title))))
    alternation = "|".join(DISPLAY_ARTICLES)
    pattern = rf"(?iU),\s*({alternation})\s*\z"
    article = F.regexp_extract(rest, pattern, 1)
    main = strip_space(F.regexp_replace(rest, pattern, ""))
    lowered = F.lower(article)
    capitalised = F.concat(F.upper(F.substring(article, 1, 1)), F.lower(F.substring(article, 2, 1 << 20)))
    moved = F.concat(F.when(lowered == F.lit("l'"), lowered).otherwise(capitalised), F.lit(" "), main)
    return strip_space(F.when(article == F.lit(""), rest).otherwise(moved))
