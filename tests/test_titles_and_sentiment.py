"""Title matching against every pair, and sentiment on reviews with telling words."""

import random
import re

from pyspark.sql import functions as F

from cinelake.functions.titles import title_display
from cinelake.operators import sentiment, title_match


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def names_of(title):
    text = re.sub(r"\s*\(\d{4}\)\s*$", "", title)
    parts = [re.sub(r"\([^)]*\)", " ", text), *re.findall(r"\(([^)]*)\)", text)]
    return [" ".join(sorted(re.findall(r"[^\W_]+", p.lower()))) for p in parts]


def test_titles_match_as_if_every_pair_were_compared(spark):
    """Titles made up from few words, with changed letters, moved articles and alternate names."""
    rng = random.Random(7)
    words = "harbor silent mountain of river the last lighthouse été night 2049 garden a an".split()
    base = [" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(120)]

    def changed(name):
        letters = list(name)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + 1] = rng.choice([["x"], [], ["x", "y"]])
        return "".join(letters)

    pages = [(f"m/{i}", name.title(), 1990 + i % 3) for i, name in enumerate(base)] + [("m/blank", " - ", 1990), ("m/none", "Night", None)]
    titles = [(f"{changed(name)}, The ({changed(rng.choice(base))}) ({1990 + i % 3})", 1990 + i % 3) for i, name in enumerate(base)]
    titles += [(f"{changed(name)} ({1990 + i % 3}) ", 1990 + i % 3) for i, name in enumerate(base)] + [("( (1990)", 1990), ("Night", None)]
    expected = {}
    for title, year in titles:
        options = []
        for link, other, page_year in pages:
            b = " ".join(sorted(re.findall(r"[^\W_]+", other.lower())))
            for a in names_of(title):
                if a and b and year is not None and year == page_year and 100 * distance(a, b) <= 15 * max(len(a), len(b)):
                    options.append((-(1 - distance(a, b) / max(len(a), len(b))), link))
        if options:
            expected[title] = min(options)
    found = title_match.match_titles(spark.createDataFrame(titles, "movie_name string, release_year long"), spark.createDataFrame(pages, "movie_link string, title string, release_year long"))
    assert {r["movie_name"]: (-r["similarity"], r["movie_link"]) for r in found.collect()} == expected and len(expected) > 50


def test_sentiment_learns_telling_words(spark):
    """Reviews made up for the test; every tenth has no verdict."""
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        praise = rng.random() < 0.6
        text = " ".join([rng.choice("film plot cast scene light".split()) for _ in range(12)] + [rng.choice(["superb", "moving"] if praise else ["dull", "flat"])])
        rows.append((i, (None if i % 20 else "fresh") if i % 10 == 0 else "Fresh" if praise else "Rotten", text))
    rows += [(2000, "Fresh", " "), (2001, "Fresh", None), (2002, None, "superb " * 30_000)]
    parts = sentiment.review_parts(spark.createDataFrame(rows, "line_no long, review_type string, review_content string"))
    scored = sentiment.score_reviews(parts).toPandas().set_index("line_no")
    assert len(scored) == 1501 and scored["part"].value_counts()["unknown"] == 151
    test = scored[scored["part"] == "test"]
    assert (test["review_type"] == test["predicted_type"]).mean() > 0.97 and scored["sentiment"].between(0, 1).all()
    assert scored.loc[2002, "predicted_type"] == "Fresh" and scored.groupby("review_content")["sentiment"].nunique().max() == 1
    unlabelled = sentiment.score_reviews(parts.where("part = 'unknown'"))
    assert unlabelled.where("sentiment is not null or predicted_type is not null").count() == 0


def test_display_titles_keep_one_space_after_the_article(spark):
    titles = {"Harbor, L' (1987)": "l' Harbor", "Boot, Das (1981)": "Das Boot", "Postman, The (Postino) (1994)": "Postman, The (Postino)", "Ballad, el": "El Ballad"}
    rows = spark.createDataFrame([(t,) for t in titles], "t string").select("t", title_display(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == titles
