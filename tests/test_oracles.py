"""Jobs against DuckDB statements of what they return, on the small tables
and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tessera.plans import binary, movies
from tests.conftest import duck
from tests.helpers import assert_same_rows


def test_recommenders_match_sql_with_common_titles(spark, mid_dir):
    """At this scale no title reaches 1,000 ratings, so use a lower bar in both."""
    con = duck(mid_dir)
    got = movies.user_title_ratings(spark, mid_dir, min_ratings=50).toPandas()
    want = con.execute(movies.USER_TITLE_RATINGS_SQL.replace("> 1000", "> 50")).df()
    assert len(want) > 0
    assert_same_rows(got, want)
    got = movies.item_based_recommendations(spark, mid_dir, seed_title=want["title"].iloc[0], min_ratings=50)
    seed = want["title"].iloc[0].replace("'", "''")
    sql = movies.ITEM_BASED_RECOMMENDATIONS_SQL.replace("> 1000", "> 50").replace(
        "'Glass Meridian, The (1999)'", f"'{seed}'")
    assert_same_rows(got.toPandas(), con.execute(sql).df())
