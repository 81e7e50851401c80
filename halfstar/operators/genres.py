"""Statistics by individual genre, rather than by the catalogue's hundreds of genre combinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_finite_rating
from halfstar.functions.text import single_genres
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import partition_into_small_ranges
from halfstar.operators.tallies import tally


def genre_lists(movies: DataFrame) -> Lookup:
    """Build a lookup from each movie to its ``genre_list`` of individual genres."""
    movie_genres = movies.select("item_id", single_genres().alias("genre_list"))
    return Lookup.materialize(movie_genres, "item_id")


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, distinct item and user counts, and mean rating per genre.

    A rating counts once for each genre of its movie.
    """
    finite_ratings = ratings.filter(is_finite_rating())
    genre_lookup = genre_lists(movies)
    genre = F.explode("genre_list").alias("genre")

    rating_stats = (
        attach(tally(finite_ratings, "item_id"), genre_lookup, how="inner")
        .select(genre, "n", "total")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_items"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )
    with_genres = attach(
        finite_ratings.select("user_id", "item_id"), genre_lookup, how="inner"
    )
    # The distinct count shuffles by (genre, user), so a common genre does not become a hot key.
    user_counts = (
        partition_into_small_ranges(with_genres, ratings.count(), "user_id", "item_id")
        .select(genre, "user_id")
        .groupBy("genre")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    return rating_stats.join(user_counts, "genre").select(
        "genre", "n", "n_items", "n_users", "avg_rating"
    )
