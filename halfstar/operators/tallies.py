"""Additive rating aggregates.

A tally is ``(n, n_rated, total)``: the row count, the count of finite ratings, and the sum of those
ratings. Tallies are additive, so the log is pre-aggregated once to one row per item or calendar
slot, and titles and genres are joined to that small table instead of to every rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_finite_rating
from halfstar.functions.times import CALENDAR_UNITS, calendar_columns

TALLY_COLUMNS = ("n", "n_rated", "total")


def tally_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``n``, ``n_rated`` and ``total``."""
    finite = F.when(is_finite_rating(), F.col("rating"))
    return [
        F.count("*").alias("n"),
        F.count(finite).alias("n_rated"),
        F.sum(finite).alias("total"),
    ]


def tally(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ratings into one tally per key. Null keys form their own group."""
    return ratings.groupBy(*keys).agg(*tally_aggregates())


def roll_up(tallies: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum tallies by a coarser grouping key."""
    return tallies.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TALLY_COLUMNS)
    )


def mean_rating() -> Column:
    """Return a tally's ``avg_rating``, or null if it has no finite rating."""
    return F.try_divide("total", "n_rated").alias("avg_rating")


def item_tallies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one tally per rated item, with its title and genres (null if not in ``movies``)."""
    return tally(ratings, "item_id").join(movies, "item_id", "left")


def time_slot_tallies(ratings: DataFrame) -> DataFrame:
    """Compute one tally per ``unit`` (year, hour, weekday) and ``slot`` in a single scan."""
    units = list(CALENDAR_UNITS)
    combined = tally(ratings, *calendar_columns(*units))
    return roll_up(
        combined.unpivot(list(TALLY_COLUMNS), units, "unit", "slot"), "unit", "slot"
    )


def rating_by_time_unit(ratings: DataFrame, unit: str) -> DataFrame:
    """Return rating counts and the mean rating per ``year``, ``hour`` or ``weekday``."""
    return tally(ratings, *calendar_columns(unit)).select(
        unit, "n", "n_rated", mean_rating()
    )
