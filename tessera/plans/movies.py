"""Jobs over the film catalogue and user ratings (``movies``, ``ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import factors, frame, recommend, table
from tessera.session import work_path, write_table
from tessera.sources.tables import read_table

SEED_TITLE = "Glass Meridian, The (1999)"
SEED_USER = 108170


def _utr(spark: SparkSession, data_dir: str, min_ratings: int) -> DataFrame:
    return recommend.user_title_ratings(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings"),
                                        min_ratings)


def user_title_ratings(spark: SparkSession, data_dir: str, min_ratings: int = 1000) -> DataFrame:
    """The long user-title table, written as a table."""
    return write_table(_utr(spark, data_dir, min_ratings), work_path(spark, "user_title_ratings"))


def item_based_recommendations(spark, data_dir, seed_title: str = SEED_TITLE, min_ratings: int = 1000):
    return recommend.item_based(user_title_ratings(spark, data_dir, min_ratings), seed_title)


def film_recommendations(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Ten films for every user (part 'recommend'), and predictions of held-back ratings (part 'test').

    A fifth of the user-film pairs is predicted by a model of the others; the
    recommendations come from a model of all pairs and are written."""
    films = read_table(spark, data_dir, "movies").groupBy("movie_id").agg(F.min("title").alias("title"))
    pairs = write_table(read_table(spark, data_dir, "ratings").where("rating IS NOT NULL AND user_id IS NOT NULL")
                        .join(films, "movie_id", "left_semi").groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating")),
                        work_path(spark, "user_film_ratings"))
    split = frame.holdout_split(pairs, F.concat_ws("-", "user_id", "movie_id"), [0.8, 0.2], ["train", "test"], seed)
    columns = ["part", "user_id", "movie_id", "title", "rank", "rating", "prediction"]
    model = factors.fit_ratings(split.where("split = 'train'").drop("split"), seed=seed)
    tested = (factors.predict_ratings(model, split.where("split = 'test'")).join(films, "movie_id")
              .withColumn("part", F.lit("test")).withColumn("rank", F.lit(None).cast("int")))
    best = (factors.recommend_unseen(factors.fit_ratings(pairs, seed=seed), pairs, k).join(films, "movie_id")
            .withColumn("part", F.lit("recommend")).withColumn("rating", F.lit(None).cast("double")))
    best = write_table(best.select(*columns), work_path(spark, "recommendations"))
    return tested.select(*columns).union(best)


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that nobody has rated, and rated ids that the catalogue lacks, with their number of ratings."""
    films, ratings = read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")
    unrated = table.anti_join(films, ratings, ["movie_id"]).select("movie_id", "title", F.lit("not rated").alias("gap"))
    unknown = table.anti_join(ratings, films, ["movie_id"]).groupBy("movie_id").agg(F.count("*").alias("ratings"))
    return table.append([unrated, unknown.withColumn("gap", F.lit("not in catalogue"))]).fillna(0, ["ratings"])


def release_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, ratings and mean rating per year of release and genre group."""
    genres = F.split("genres", "[|]")
    films = read_table(spark, data_dir, "movies").select(
        "movie_id", F.regexp_extract("title", r"\(([0-9]{4})\)\s*$", 1).try_cast("int").alias("release_year"),
        F.when(F.array_contains(genres, "Children"), "Children")
        .when(F.array_contains(genres, "Documentary"), "Documentary").otherwise("other").alias("genre_group"))
    given = read_table(spark, data_dir, "ratings").groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars"))
    return (films.join(given, "movie_id", "left").groupBy("release_year", "genre_group")
            .agg(F.count("*").alias("films"), F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
                 F.try_divide(F.sum("stars"), F.sum("n")).alias("mean_rating")))


def title_search(spark, data_dir, keyword: str = "Harbor", min_ratings: int = 1000):
    return recommend.title_search(_utr(spark, data_dir, min_ratings), keyword)


def similar_users(spark, data_dir, seed_user: int = SEED_USER, min_overlap: int = 20, min_corr: float = 0.65,
                  min_ratings: int = 1000):
    return recommend.similar_users(user_title_ratings(spark, data_dir, min_ratings), seed_user, min_overlap, min_corr)


def user_based_recommendations(spark, data_dir, seed_user: int = SEED_USER, min_overlap: int = 20,
                               min_corr: float = 0.65, min_score: float = 4.0, min_ratings: int = 1000):
    nb = similar_users(spark, data_dir, seed_user, min_overlap, min_corr, min_ratings)
    return recommend.user_based(nb, read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"),
                                min_score)


def most_rated_titles(spark, data_dir, k: int = 10):
    return recommend.most_rated(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings"), k)


# ---------------------------------------------------------------- SQL
# DuckDB statements over ``movies`` and ``ratings`` stating what the jobs return.

USER_TITLE_RATINGS_SQL = """
WITH lj AS (SELECT m.title, r.user_id, r.rating FROM movies m LEFT JOIN ratings r ON m.movie_id = r.movie_id),
kept AS (SELECT title FROM lj GROUP BY title HAVING count(*) > 1000)
SELECT user_id, title, avg(rating) AS rating FROM lj
WHERE user_id IS NOT NULL AND title IN (SELECT title FROM kept) GROUP BY user_id, title
"""

MOST_RATED_TITLES_SQL = """
WITH g AS (SELECT r.movie_id, m.title, count(*) AS ratings, count(DISTINCT r.user_id) AS users,
                  avg(r.rating) AS mean_rating
           FROM ratings r JOIN movies m ON r.movie_id = m.movie_id GROUP BY r.movie_id, m.title)
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, title, ratings, users,
       mean_rating
FROM g ORDER BY ratings DESC, movie_id LIMIT 10
"""

TITLE_SEARCH_SQL = f"""
WITH u AS ({USER_TITLE_RATINGS_SQL})
SELECT DISTINCT title FROM u WHERE contains(title, 'Harbor')
"""

ITEM_BASED_RECOMMENDATIONS_SQL = f"""
WITH u AS ({USER_TITLE_RATINGS_SQL}),
seed AS (SELECT user_id, rating AS s FROM u WHERE title = 'Glass Meridian, The (1999)'),
c AS (SELECT u.title,
        CASE WHEN regr_sxx(s, rating) > 0 AND regr_syy(s, rating) > 0
             THEN regr_sxy(s, rating) / sqrt(regr_sxx(s, rating) * regr_syy(s, rating)) END AS corr
      FROM u JOIN seed USING (user_id) GROUP BY u.title),
t AS (SELECT DISTINCT title FROM u),
s AS (SELECT t.title, c.corr FROM t LEFT JOIN c USING (title))
SELECT CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, title COLLATE "C") AS INTEGER) AS rank, title, corr
FROM s ORDER BY corr DESC NULLS LAST, title COLLATE "C" LIMIT 10
"""

CATALOGUE_GAPS_SQL = """
SELECT movie_id, title, 'not rated' AS gap, 0 AS ratings FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
UNION ALL
SELECT movie_id, NULL, 'not in catalogue', count(*) FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE r.movie_id = m.movie_id) GROUP BY movie_id
"""

RELEASE_YEAR_RATINGS_SQL = """
WITH f AS (SELECT movie_id, try_cast(regexp_extract(title, '\\(([0-9]{4})\\)\\s*$', 1) AS INT) AS release_year,
             CASE WHEN list_contains(string_split(genres, '|'), 'Children') THEN 'Children'
                  WHEN list_contains(string_split(genres, '|'), 'Documentary') THEN 'Documentary'
                  ELSE 'other' END AS genre_group FROM movies),
r AS (SELECT movie_id, count(*) AS n, sum(rating) AS stars FROM ratings GROUP BY movie_id)
SELECT release_year, genre_group, count(*) AS films, coalesce(sum(n), 0) AS ratings, sum(stars) / sum(n) AS mean_rating
FROM f LEFT JOIN r USING (movie_id) GROUP BY release_year, genre_group
"""
