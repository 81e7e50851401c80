"""Queries that ingest raw files and join ratings with movie metadata."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.times import CALENDAR_UNITS, calendar_columns, utc_datetime
from halfstar.operators import entities
from halfstar.operators.catalog import enrich
from halfstar.plans.ingest import ingest_archive, update_catalog
from halfstar.queries.shared_sql import (
    ENRICHED,
    HOUR,
    PARSED_MOVIE_LINES,
    PARSED_RATING_LINES,
    RATED_AT,
    VALID_RATING,
    WEEKDAY,
    YEAR,
)
from halfstar.sources.archive import (
    Archive,
    export_lines,
    read_movie_files,
    read_rating_files,
)
from halfstar.sources.storage import job_folder, new_run_folder, write_tables
from halfstar.sources.tables import Tables


def read_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw rating lines to text files and parse them into four typed columns."""
    folder = new_run_folder(spark, "rating-files")
    export_lines(Tables(spark, sf_dir).read("rating_lines"), folder)
    return read_rating_files(spark, folder, line_end="\n")


READ_RATINGS_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT user_id, item_id, rating, ts FROM parsed_ratings WHERE status <> 'empty'"""


def read_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw movie lines to text files and parse them without losing any text."""
    folder = new_run_folder(spark, "movie-files")
    export_lines(Tables(spark, sf_dir).read("movie_lines"), folder)
    return read_movie_files(spark, folder, line_end="\n")


READ_ITEMS_SQL = (
    f"WITH {PARSED_MOVIE_LINES} SELECT item_id, title, genres FROM parsed_movies"
)


def ingest_rating_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a raw archive into a typed, enriched ratings table and quarantine malformed lines."""
    return ingest_archive(
        Archive.open(spark, sf_dir), job_folder(spark, "ingest")
    ).ratings


INGEST_RATING_ARCHIVE_SQL = f"""
WITH {PARSED_RATING_LINES}, {PARSED_MOVIE_LINES}
SELECT line_no, user_id, item_id, rating, ts, title, genres
FROM parsed_ratings LEFT JOIN delivered USING (item_id) WHERE status = 'loaded'"""


def upsert_movie_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert an incoming movie file into the catalog and report each movie's change type."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "catalog")
    return update_catalog(tables.movies, tables.read("movie_lines"), folder)


UPSERT_MOVIE_CATALOG_SQL = f"""
WITH {PARSED_MOVIE_LINES}
SELECT d.item_id, d.title, d.genres,
    CASE WHEN m.item_id IS NULL THEN 'inserted'
        WHEN d.title = m.title AND d.genres = m.genres THEN 'same' ELSE 'updated' END AS change
FROM delivered d LEFT JOIN movies m ON d.item_id = m.item_id
UNION ALL
SELECT item_id, title, genres, 'kept' FROM movies ANTI JOIN delivered USING (item_id)"""


def enrich_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join ratings with movie titles and genres, keeping ratings with no catalog match."""
    tables = Tables(spark, sf_dir)
    return enrich(tables.ratings, tables.movies)


ENRICH_RATINGS_SQL = f"WITH {ENRICHED} SELECT * FROM enriched"


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the UTC date-time, year, hour and weekday of every rating."""
    feature_columns = [
        utc_datetime().alias("rated_at"),
        *calendar_columns(*CALENDAR_UNITS),
    ]
    return Tables(spark, sf_dir).ratings.select("row_id", *feature_columns)


CALENDAR_FEATURES_SQL = f"""
SELECT row_id, {RATED_AT} AS rated_at, {YEAR} AS year, {HOUR} AS hour, {WEEKDAY} AS weekday
FROM ratings"""


def interaction_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert ratings to sparse triplets with contiguous indexes and write the index tables."""
    matrix = entities.interaction_matrix(
        entities.filter_valid_ratings(Tables(spark, sf_dir).ratings)
    )
    write_tables(job_folder(spark, "indexes"), users=matrix.users, items=matrix.items)
    return matrix.triplets.selectExpr(
        "row_id", "user_index", "item_index", "rating AS value"
    )


INTERACTION_MATRIX_SQL = f"""
SELECT row_id, CAST(dense_rank() OVER (ORDER BY user_id) AS INT) AS user_index,
    CAST(dense_rank() OVER (ORDER BY item_id) AS INT) AS item_index, rating AS value
FROM ratings WHERE {VALID_RATING}"""
