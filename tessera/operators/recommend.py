"""Collaborative filtering on a long (user, title, rating) table.

The user x item matrix is never pivoted: similarities are computed by joining
the seed's ratings to everybody else's on the shared key, so the work follows
the seed's neighbourhood rather than all pairs of users or items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import contains_literal, safe_corr


def user_title_ratings(movies: DataFrame, ratings: DataFrame, min_ratings: int = 1000) -> DataFrame:
    """Mean rating per (user, title) over titles with more than ``min_ratings``
    rows of the movies-left-join-ratings table (a film without ratings counts
    as one row; films sharing a title are pooled)."""
    titles = movies.select("movie_id", "title")
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    rows_per_title = (movies.select("movie_id", "title").join(per_movie, "movie_id", "left")
                      .groupBy("title").agg(F.sum(F.greatest(F.coalesce("_n", F.lit(0)), F.lit(1))).alias("_rows")))
    kept = rows_per_title.where(F.col("_rows") > min_ratings).select("title")
    rated = ratings.join(titles, "movie_id").join(kept, "title", "left_semi")
    return rated.groupBy("user_id", "title").agg(F.avg("rating").alias("rating"))


def item_based(utr: DataFrame, seed_title: str, top: int = 10) -> DataFrame:
    """Titles ranked by Pearson r with the seed title over common raters."""
    seed = utr.where(F.col("title") == seed_title).select("user_id", F.col("rating").alias("_seed"))
    pairs = utr.join(seed, "user_id")
    corr = pairs.groupBy("title").agg(safe_corr("_seed", "rating").alias("corr"))
    titles = utr.select("title").distinct()
    scored = titles.join(corr, "title", "left")
    ranked = scored.orderBy(F.col("corr").desc_nulls_last(), F.col("title").asc()).limit(top)
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("title").asc())  # at most ``top`` rows
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "title", "corr")


def title_search(utr: DataFrame, keyword: str) -> DataFrame:
    return utr.select("title").distinct().where(contains_literal("title", keyword))


def similar_users(utr: DataFrame, seed_user: int, min_overlap: int = 20, min_corr: float = 0.65) -> DataFrame:
    """Users sharing more than ``min_overlap`` of the seed's titles with r >= min_corr."""
    seed = utr.where(F.col("user_id") == seed_user).select("title", F.col("rating").alias("_seed"))
    others = utr.where(F.col("user_id") != seed_user)
    pairs = others.join(seed, "title")
    g = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("overlap"), safe_corr("_seed", "rating").alias("corr"))
    return g.where((F.col("overlap") > min_overlap) & (F.col("corr") >= min_corr))


def user_based(neighbours: DataFrame, ratings: DataFrame, movies: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Mean of corr x rating over all raw ratings of the neighbours, per film;
    films scoring above ``min_score``, with titles."""
    rated = ratings.join(neighbours.select("user_id", "corr"), "user_id")
    g = rated.groupBy("movie_id").agg(F.avg(F.col("corr") * F.col("rating")).alias("score"))
    return (g.where(F.col("score") > min_score).join(movies.select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "score"))


def most_rated(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    g = (ratings.join(movies.select("movie_id", "title"), "movie_id")
         .groupBy("movie_id", "title").agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
                                           F.avg("rating").alias("mean_rating")))
    top = g.orderBy(F.col("ratings").desc(), F.col("movie_id").asc()).limit(k)
    w = Window.orderBy(F.col("ratings").desc(), F.col("movie_id").asc())  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "title", "ratings", "users",
                      "mean_rating")
