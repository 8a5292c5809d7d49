"""Keeping the catalog current: changed keys, refreshed details, rejected rows, encoded synopses and genres."""

import datetime as dt
import os

import numpy as np
import pytest
from support import data_root

from cinelake.operators import classify, rejects, rollups, scores
from cinelake.operators.encoding import encode_texts
from cinelake.plans.catalog import jobs as catalog
from cinelake.plans.vectors import jobs as vectors

DETAILS = "movie_link string, title string, description string, release_year string, scrape_status string"


@pytest.mark.parametrize("source", catalog.PROFILED_SOURCES)
def test_rejected_rows_and_kept_rows_make_up_the_source(spark, source):
    rows = catalog.load(spark, data_root("odd"), source)
    cleaned = {"ratings": catalog.clean_ratings, "reviews": catalog.clean_reviews, "movie_details": catalog.clean_details, "credits": catalog.clean_credits}
    counts = {r["reason"]: r["rows"] for r in rejects.reject_counts(rows, source).collect()}
    dropped = rejects.rejected_rows(rows, source)
    assert counts["kept"] == cleaned[source](spark, data_root("odd")).count() and counts["any"] == dropped.count() > 0
    empty = rejects.reject_counts(rows.limit(0), source).collect()
    assert [(r["rows"], r["pct"]) for r in empty] == [(0, None)] * 4


def test_encoders_get_batches_and_failures_store_nothing(spark, scratch_dir):
    texts = spark.createDataFrame([(i, f"Text {i} é") for i in range(70)], "id long, description string").coalesce(1)

    def encoder(batch):
        assert len(batch) <= 16
        return [[len(t), len(batch)] for t in batch]

    found = encode_texts(texts, encoder, batch_size=16).collect()
    assert sorted((r["id"], r["embedding"][0]) for r in found) == [(i, float(len(f"Text {i} é"))) for i in range(70)]
    for broken in (lambda batch: [[1.0]] * (len(batch) - 1), lambda batch: 1 / 0):
        out = os.path.join(scratch_dir, "vectors")
        with pytest.raises(Exception):
            vectors.encode_synopses(spark, data_root("odd"), out, encoder=broken)
        assert not os.path.exists(out)


def test_synopsis_vectors_count_letters(spark):
    assert vectors.letter_counts(["Abba é!"])[0] == [2.0, 2.0, *[0.0] * 24, 7.0]
    rows = vectors.encode_synopses(spark, data_root("odd")).collect()
    assert len(rows) == catalog.clean_details(spark, data_root("odd")).count()
    assert all(r["embedding"] == vectors.letter_counts([r["description"]])[0] and r["description"].strip() for r in rows)


def test_genres_are_learned_from_the_training_part(spark):
    rng = np.random.default_rng(2)
    centres = {name: rng.normal(size=10) * 2 for name in ("Drama", "Horror", "War")}
    rows = [(f"m{i}", (centres[g] + rng.normal(size=10)).tolist(), g if i % 7 else None) for i, g in ((i, sorted(centres)[i % 3]) for i in range(400))]
    films = classify.split_labelled(spark.createDataFrame(rows, "movie_link string, embedding array<double>, genre string"), "movie_link", "genre")
    found = classify.predict_labels(films, "genre", "embedding", "predicted").toPandas()
    sizes = found["part"].value_counts()
    labelled = sizes["train"] + sizes["test"]
    assert sizes["train"] == int(0.8 * labelled) and sizes["unknown"] == 58
    test = found[found["part"] == "test"]
    assert (test["genre"] == test["predicted"]).mean() > 0.95 and found["predicted"].notna().all()
    none = classify.predict_labels(films.where("part = 'unknown'"), "genre", "embedding", "predicted")
    assert none.where("predicted is not null").count() == 0 < none.count()


def test_audience_scores_come_from_other_sources(spark):
    """Films made up for the test whose score follows the critics where there are any, else the votes."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(900):
        quality, vector = rng.normal(), rng.normal(size=4).tolist()
        score = None if i % 9 == 0 else 3 + quality + 0.1 * rng.normal()
        rows.append((f"f{i}", score, quality if i % 3 else None, 10 * quality, vector if i % 5 else None))
    films = spark.createDataFrame(rows, "title string, score double, critics double, votes double, synopsis array<double>")
    films = classify.split_labelled(films, "title", "score")
    found = scores.predict_scores(films, "score", ["critics", "votes"], "synopsis", "predicted")
    assert found.where("predicted is null").count() == 0 and found.count() == 900
    error = scores.score_error(found, "score", "predicted").first()
    assert error["test_films"] == 160 and error["rmse"] < 0.4 * error["mean_rmse"]
    none = scores.predict_scores(films.where("part = 'unknown'"), "score", ["critics", "votes"], "synopsis", "predicted")
    assert none.where("predicted is not null").count() == 0 < none.count()


def test_reports_on_the_merged_catalog_build_no_lists(spark):
    for job in (catalog.column_completeness, catalog.cast_rows):
        assert "collect_list" not in job(spark, data_root())._jdf.queryExecution().toString()


def test_a_film_keeps_its_rows_in_order_across_spans_of_lines(spark):
    lines = [0, 250_000, 99_999, 100_000, 100_001, 7]
    rows = spark.createDataFrame([("a", f"n{n}", None, None, None if n == 7 else n / 2, n, n) for n in lines], "movie_name_normalized string, movie_name string, genre string, release_year long, rating double, user_id long, line_no long")
    film = rollups.ratings_per_movie(rows).first()
    assert film["lm_user_ids_list"] == sorted(lines) and film["lm_ratings_list"] == [None if n == 7 else n / 2 for n in sorted(lines)]
    assert film["lm_movie_name_original"] == "n0" and film["lm_rating_count"] == 6 and film["lm_avg_rating"] == sum(n / 2 for n in lines if n != 7) / 5
