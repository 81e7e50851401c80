"""Rating predicates and prediction error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.defaults import MAX_RATING, MIN_RATING, RATING_STEP


def is_missing_rating() -> Column:
    """Check whether the rating is null or NaN. Never returns null."""
    return F.col("rating").isNull() | F.isnan("rating")


def is_finite_rating() -> Column:
    """Check whether the rating is a finite number. Never returns null.

    Spark orders NaN above infinity, so two comparisons exclude NaN and both infinities.
    """
    rating = F.col("rating")
    return rating.isNotNull() & (rating > -math.inf) & (rating < math.inf)


def has_both_ids() -> Column:
    """Check whether ``user_id`` and ``item_id`` are both non-null. Never returns null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_valid_for_training() -> Column:
    """Check whether the row has both ids and a finite rating. Never returns null."""
    return has_both_ids() & is_finite_rating()


def is_on_scale() -> Column:
    """Check whether the rating is within range and a multiple of ``RATING_STEP``."""
    rating = F.col("rating")
    return rating.between(MIN_RATING, MAX_RATING) & (rating % RATING_STEP == 0)


def clip_to_scale(prediction: Column) -> Column:
    """Clip the prediction to the bounds of the rating scale."""
    return (
        F.when(prediction < MIN_RATING, MIN_RATING)
        .when(prediction > MAX_RATING, MAX_RATING)
        .otherwise(prediction)
    )


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null values, or null if none."""
    return F.sqrt(F.avg(value * value))


def rmse(prediction: Column) -> Column:
    """Aggregate function: return the RMSE against ``rating``, ignoring null predictions."""
    return root_mean_square(prediction - F.col("rating"))
