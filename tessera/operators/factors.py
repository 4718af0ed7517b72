"""Predict ratings from user and film effects plus latent factors.

The effects (how a film or a user departs from the mean, drawn towards 0 where
there are few ratings) carry most of the prediction; alternating least squares
fits factors to what they leave over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package, work_path, write_table

SHRINK = 10.0  # ratings at the mean that every film and user is given in addition
LARGEST_CATALOGUE = 1_000_000  # films whose factors every task holds


@dataclass
class RatingModel:
    """``mean`` and tables of (user_id | movie_id, effect, factors)."""
    mean: float
    users: DataFrame
    films: DataFrame


def _effects(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg((F.sum("rest") / (F.count("*") + SHRINK)).alias("effect"))


def fit_ratings(pairs: DataFrame, rank: int = 8, reg: float = 0.2, seed: int = 1) -> RatingModel:
    """Fit the model to ``pairs`` (user_id, movie_id, rating), one row per pair; ids fit into 32 bits."""
    spark = pairs.sparkSession
    mean = pairs.agg(F.avg("rating")).first()[0] or 0.0
    rest = pairs.withColumn("rest", F.col("rating") - mean)
    films = _effects(rest, "movie_id")
    rest = rest.join(films, "movie_id").withColumn("rest", F.col("rest") - F.col("effect")).drop("effect")
    users = _effects(rest, "user_id")
    rest = write_table(rest.join(users, "user_id").select("user_id", "movie_id", (F.col("rest") - F.col("effect")).alias("rest")),
                       work_path(spark, "residuals"))
    if rest.isEmpty():
        none = F.lit(None).cast("array<float>").alias("factors")
        return RatingModel(mean, users.select("*", none), films.select("*", none))
    als = ALS(userCol="user_id", itemCol="movie_id", ratingCol="rest", rank=rank, regParam=reg, seed=seed).fit(rest)

    def with_factors(effects: DataFrame, factors: DataFrame, key: str) -> DataFrame:
        found = factors.select(F.col("id").cast("long").alias(key), F.col("features").alias("factors"))
        return write_table(effects.join(found, key, "left"), work_path(spark, "factors"))

    return RatingModel(mean, with_factors(users, als.userFactors, "user_id"), with_factors(films, als.itemFactors, "movie_id"))


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction``; users and films that the model doesn't know count as average."""
    users, films = (t.select(key, F.col("effect").alias(f"{key}_effect"), F.col("factors").alias(f"{key}_factors"))
                    for t, key in ((model.users, "user_id"), (model.films, "movie_id")))
    product = F.aggregate(F.zip_with("user_id_factors", "movie_id_factors", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    parts = [F.coalesce(c, F.lit(0.0)) for c in (F.col("user_id_effect"), F.col("movie_id_effect"), product)]
    return (pairs.join(users, "user_id", "left").join(films, "movie_id", "left")
            .select(*pairs.columns, F.round(model.mean + parts[0] + parts[1] + parts[2], 6).alias("prediction")))


def recommend_unseen(model: RatingModel, pairs: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, prediction): each user's ``k`` best predicted films not among their ``pairs``.

    Users are scored in batches against the whole catalogue; equal predictions
    prefer the smaller movie_id."""
    ship_package(pairs.sparkSession)
    films = model.films.orderBy("movie_id").limit(LARGEST_CATALOGUE + 1).toPandas()  # the catalogue, not the ratings
    if len(films) > LARGEST_CATALOGUE:
        raise ValueError(f"more than {LARGEST_CATALOGUE} films: score them in parts")
    ids = films["movie_id"].to_numpy()
    width = max([len(f) for f in films["factors"] if f is not None], default=0)

    def matrix(factors: pd.Series) -> np.ndarray:
        return np.array([np.zeros(width) if f is None else f for f in factors], float).reshape(-1, width)

    table = pairs.sparkSession.sparkContext.broadcast((ids, films["effect"].to_numpy(), matrix(films["factors"])))
    mean = model.mean

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, effects, factors = table.value
        for batch in batches:
            for start in range(0, len(batch), 200):
                users = batch.iloc[start:start + 200]
                scores = np.round(mean + users["effect"].to_numpy()[:, None] + effects + matrix(users["factors"]) @ factors.T, 6)
                found = []
                for user, seen, score in zip(users["user_id"], users["seen"], scores):
                    score[np.searchsorted(ids, seen)] = -np.inf
                    best = np.lexsort((ids, -score))[:k]
                    best = best[np.isfinite(score[best])]
                    found.append(pd.DataFrame({"user_id": user, "rank": np.arange(1, len(best) + 1), "movie_id": ids[best],
                                               "prediction": score[best]}))
                yield pd.concat(found)

    seen = pairs.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))  # at most the catalogue
    return model.users.join(seen, "user_id").mapInPandas(step, "user_id long, rank int, movie_id long, prediction double")
