"""Neighbouring users and their recommendations on small tables with known answers."""

from __future__ import annotations

import pytest

from tessera.operators import recommend


@pytest.fixture(scope="module")
def films(spark):
    return spark.createDataFrame([(i, f"Film {i} (2000)") for i in range(1, 7)], "movie_id long, title string")


@pytest.fixture(scope="module")
def ratings(spark):
    """User 2 agrees with user 1, user 3 disagrees, user 4 shares two films only."""
    by_user = {1: [1.0, 2.0, 3.0, 4.0], 2: [2.0, 3.0, 4.0, 5.0, 5.0, 1.0], 3: [4.0, 3.0, 2.0, 1.0, 5.0], 4: [1.0, 2.0]}
    rows = [(user, film, r) for user, given in by_user.items() for film, r in enumerate(given, 1)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_only_users_who_agree_on_enough_films_are_similar(films, ratings):
    table = recommend.user_title_ratings(films, ratings, min_ratings=0)
    found = recommend.similar_users(table, 1, min_overlap=3, min_corr=0.65).collect()
    assert [(r.user_id, r.overlap) for r in found] == [(2, 4)]
    assert found[0]["corr"] == pytest.approx(1.0)
    assert {r.user_id for r in recommend.similar_users(table, 1, min_overlap=1, min_corr=0.65).collect()} == {2, 4}


def test_films_score_by_the_ratings_of_similar_users(spark, films, ratings):
    near = spark.createDataFrame([(2, 1.0), (3, 0.5)], "user_id long, corr double")
    got = {r.movie_id: (r.title, r.score) for r in recommend.user_based(near, ratings, films, min_score=2.5).collect()}
    assert got == {4: ("Film 4 (2000)", 2.75), 5: ("Film 5 (2000)", 3.75)}


def test_title_search_takes_the_keyword_literally(films, ratings):
    table = recommend.user_title_ratings(films, ratings, min_ratings=0)
    assert [r.title for r in recommend.title_search(table, "3 (2").collect()] == ["Film 3 (2000)"]
    assert recommend.title_search(table, "Film .").isEmpty()


def test_film_recommendations_beat_the_mean(spark, mid_dir):
    import numpy as np
    from tessera.plans.movies import film_recommendations
    pairs = spark.read.parquet(f"{mid_dir}/ratings.parquet").toPandas().merge(
        spark.read.parquet(f"{mid_dir}/movies.parquet").toPandas()[["movie_id"]].drop_duplicates()).groupby(
        ["user_id", "movie_id"], as_index=False)["rating"].mean()
    got = film_recommendations(spark, mid_dir).toPandas()
    assert np.isfinite(got["prediction"]).all() and not got.duplicated(["part", "user_id", "movie_id"]).any()
    test, best = got[got["part"] == "test"], got[got["part"] == "recommend"].sort_values(["user_id", "rank"])
    n = len(pairs)
    assert n >= 5000 and abs(len(test) - 0.2 * n) <= 4 * np.sqrt(0.16 * n) + 1
    known = test.merge(pairs, on=["user_id", "movie_id"])
    assert len(known) == len(test) and np.allclose(known["rating_x"], known["rating_y"])
    others = pairs.merge(test[["user_id", "movie_id"]], how="left", indicator=True).query("_merge == 'left_only'")["rating"].mean()
    error = np.sqrt(((test["prediction"] - test["rating"]) ** 2).mean())
    assert error < np.sqrt(((others - test["rating"]) ** 2).mean())
    films, seen = pairs["movie_id"].nunique(), pairs.groupby("user_id").size()
    assert (best.groupby("user_id").size() == np.minimum(10, films - seen)).all() and set(best["user_id"]) == set(seen.index)
    assert best.merge(pairs, on=["user_id", "movie_id"]).empty
    assert (best.groupby("user_id")["prediction"].diff().dropna() <= 0).all()
    means = pairs.groupby("movie_id")["rating"].mean()
    assert best["movie_id"].map(means).mean() > pairs["rating"].mean()
