"""Queries that rank titles and profile genres."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import rankings
from halfstar.operators.genres import genre_stats
from halfstar.operators.tallies import item_tallies
from halfstar.queries.shared_sql import ENRICHED, SINGLE_GENRES, TALLY
from halfstar.sources.tables import Tables

_POSITION = (
    "CAST(row_number() OVER (ORDER BY avg_rating DESC, title) AS INT) AS position"
)
_POPULAR_TITLES = """
    SELECT title, count(*) AS n, avg(rating) AS avg_rating FROM ratings JOIN movies USING (item_id)
    WHERE isfinite(rating) AND title IS NOT NULL GROUP BY title HAVING count(*) > 100"""


def _get_item_tallies(tables: Tables) -> DataFrame:
    return item_tallies(tables.ratings, tables.movies)


def title_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rating count and mean rating for each title."""
    return rankings.title_stats(_get_item_tallies(Tables(spark, sf_dir)))


TITLE_STATS_SQL = f"WITH {ENRICHED} SELECT title, {TALLY} FROM enriched GROUP BY ALL"


def top_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five best-rated titles among those with more than 100 ratings."""
    return rankings.top_titles(_get_item_tallies(Tables(spark, sf_dir)))


TOP_TITLES_SQL = f"""
SELECT {_POSITION}, * FROM ({_POPULAR_TITLES} ORDER BY avg_rating DESC, title LIMIT 5)"""


def bottom_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five worst-rated titles with more than 100 ratings, ranking the worst last."""
    return rankings.bottom_titles(_get_item_tallies(Tables(spark, sf_dir)))


BOTTOM_TITLES_SQL = f"""
SELECT {_POSITION}, * FROM ({_POPULAR_TITLES} ORDER BY avg_rating, title DESC LIMIT 5)"""


def top_titles_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five best-rated titles with more than 100 ratings in every single genre."""
    return rankings.top_titles_per_genre(_get_item_tallies(Tables(spark, sf_dir)))


TOP_TITLES_PER_GENRE_SQL = f"""
WITH {ENRICHED}, {SINGLE_GENRES}
SELECT genre,
    CAST(row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, title) AS INT)
        AS position,
    title, count(*) AS n, avg(rating) AS avg_rating
FROM enriched JOIN single_genres USING (item_id) WHERE isfinite(rating) AND title IS NOT NULL
GROUP BY genre, title HAVING count(*) > 100 QUALIFY position <= 5"""


def single_genre_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode genre lists and compute each genre's mean rating and rating/movie/user counts."""
    tables = Tables(spark, sf_dir)
    return genre_stats(tables.ratings, tables.movies)


SINGLE_GENRE_STATS_SQL = f"""
WITH {SINGLE_GENRES}
SELECT genre, count(*) AS n, count(DISTINCT item_id) AS n_items,
    count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings JOIN single_genres USING (item_id) WHERE isfinite(rating) GROUP BY ALL"""
