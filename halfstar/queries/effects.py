"""Queries that fit bias effects on the ratings table and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import (
    add_time_effects,
    as_double,
    fit_biases,
    fit_genre_model,
    fit_regularized,
    compute_totals,
)
from halfstar.models.evaluation import compute_age_effects, add_nested_predictions
from halfstar.models.joint import fit_jointly
from halfstar.operators.entities import union_sides, filter_valid_ratings
from halfstar.plans.maintenance import (
    RunningItemEffects,
    split_by_arrival_time,
    store_predictions,
)
from halfstar.queries.shared_sql import (
    EVENTS,
    GENRE_MODEL,
    JOIN_TIME_EFFECTS,
    REGULARIZED_MODEL,
    VALID_RATING,
    YEAR,
)
from halfstar.sources.archive import RATING_FIELDS
from halfstar.sources.storage import job_folder
from halfstar.sources.tables import Tables


def item_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the global mean and each movie's bias relative to it."""
    totals = compute_totals(filter_valid_ratings(Tables(spark, sf_dir).ratings), "item")
    effects = totals.effects().frame.withColumn("mu", as_double(totals.mu))
    return effects.selectExpr("item_id", "item_n AS n", "mu", "item_effect AS effect")


ITEM_EFFECTS_SQL = f"""
WITH {GENRE_MODEL} SELECT item_id, item_n AS n, mu, item_effect AS effect FROM by_item"""


def user_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each user's bias on the residuals of the movie effect model."""
    model = fit_biases(filter_valid_ratings(Tables(spark, sf_dir).ratings))
    return model.users.frame.selectExpr(
        "user_id", "user_n AS n", "user_effect AS effect"
    )


USER_EFFECTS_SQL = f"""
WITH {GENRE_MODEL} SELECT user_id, user_n AS n, user_effect AS effect FROM by_user"""


def genre_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each genre combination's bias on the residuals of the movie and user model."""
    tables = Tables(spark, sf_dir)
    return fit_genre_model(filter_valid_ratings(tables.ratings), tables.movies).genres


GENRE_EFFECTS_SQL = f"""
WITH {GENRE_MODEL}
SELECT genres_key AS genres, genres_n AS n, genres_effect AS effect FROM by_genres"""


def time_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit hour and weekday biases on the residuals of the movie, user and genre model."""
    tables = Tables(spark, sf_dir)
    ratings = filter_valid_ratings(tables.ratings)
    return add_time_effects(fit_genre_model(ratings, tables.movies), ratings).slots


TIME_EFFECTS_SQL = f"""
WITH {GENRE_MODEL}
SELECT 'hour' AS unit, hour_key AS slot, hour_n AS n, hour_effect AS effect FROM by_hour
UNION ALL SELECT 'weekday', * FROM by_weekday"""


def movie_age_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a bias per movie age at rating time on the genre model's residuals."""
    tables = Tables(spark, sf_dir)
    ratings = filter_valid_ratings(tables.ratings)
    return compute_age_effects(
        fit_genre_model(ratings, tables.movies), ratings, tables.movies
    )


MOVIE_AGE_EFFECTS_SQL = f"""
WITH {GENRE_MODEL}
SELECT {YEAR} - TRY_CAST(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INT) AS age,
    count(*) AS n, avg(rating - pred) AS effect
FROM fitted GROUP BY ALL"""


def shrunken_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit regularized user biases, then movie biases, shrinking low-count effects towards zero."""
    model = fit_regularized(filter_valid_ratings(Tables(spark, sf_dir).ratings))
    return union_sides(model.users.frame, model.items.frame)


SHRUNKEN_EFFECTS_SQL = f"""
WITH {REGULARIZED_MODEL}
SELECT 'user' AS side, user_id AS id, user_n AS n, u AS effect FROM by_user
UNION ALL SELECT 'item', * FROM by_item"""


def converged_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit regularized user and movie biases jointly and save a convergence report."""
    fit = fit_jointly(filter_valid_ratings(Tables(spark, sf_dir).ratings))
    fit.save_report(job_folder(spark, "joint-fit"))
    if not fit.converged:
        raise ArithmeticError(
            f"effects may be off by {fit.max_error} after {fit.iterations} steps"
        )
    adjusted_rating = (as_double(fit.model.mu) + F.col("effect")).alias(
        "adjusted_rating"
    )
    effects = union_sides(fit.model.users.frame, fit.model.items.frame)
    return effects.select("side", "id", "n", adjusted_rating)


def residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subtract the global mean and the movie, user and genre effects from each rating."""
    tables = Tables(spark, sf_dir)
    ratings = filter_valid_ratings(tables.ratings)
    model = fit_genre_model(ratings, tables.movies)
    return model.residuals(ratings).select("row_id", "user_id", "item_id", "resid")


RESIDUALS_SQL = f"""
WITH {GENRE_MODEL} SELECT row_id, user_id, item_id, rating - pred AS resid FROM fitted"""


def bias_model_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each held-out rating with the six nested bias models, one column per model."""
    tables = Tables(spark, sf_dir)
    ratings = filter_valid_ratings(tables.ratings)
    model = add_time_effects(fit_genre_model(ratings, tables.movies), ratings)
    return add_nested_predictions(model, tables.probe_ratings).drop(*RATING_FIELDS)


BIAS_MODEL_PREDICTIONS_SQL = f"""
WITH {GENRE_MODEL},
probes AS (SELECT *, (FROM overall) AS pred_mean FROM probe_ratings)
SELECT row_id, pred_mean, pred_mean + item_effect AS pred_item,
    pred_item + user_effect AS pred_user, pred_user + genres_effect AS pred_genres,
    pred_genres + hour_effect AS pred_hour, pred_genres + weekday_effect AS pred_weekday
FROM probes LEFT JOIN item_terms USING (item_id) LEFT JOIN by_user USING (user_id)
{JOIN_TIME_EFFECTS}"""


def write_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the requested pairs with the movie, user and genre model and write the predictions."""
    tables = Tables(spark, sf_dir)
    model = fit_genre_model(filter_valid_ratings(tables.ratings), tables.movies)
    folder = job_folder(spark, "predictions")
    return store_predictions(model, tables.read("score_requests"), folder)


WRITE_PREDICTIONS_SQL = f"""
WITH {GENRE_MODEL}
SELECT request_id, user_id, item_id, mu + item_effect + user_effect + genres_effect AS pred
FROM (SELECT DISTINCT * FROM score_requests)
LEFT JOIN item_terms USING (item_id) LEFT JOIN by_user USING (user_id)"""


def refresh_item_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the stored mean and movie effects from batches of the rating feed."""
    tables = Tables(spark, sf_dir)
    running_effects = RunningItemEffects(spark, job_folder(spark, "item-effects"))
    running_effects.start_from(tables.ratings)
    for batch_id, events in enumerate(
        split_by_arrival_time(tables.read("rating_feed"), 2)
    ):
        running_effects.absorb(events, batch_id)
    return running_effects.effects()


REFRESH_ITEM_EFFECTS_SQL = f"""
WITH {EVENTS},
taken_in AS (
    SELECT item_id, rating, false AS is_new FROM ratings WHERE {VALID_RATING}
    UNION ALL SELECT item_id, rating, true FROM events WHERE {VALID_RATING})
SELECT item_id, count(*) AS n, count(*) FILTER (is_new) AS n_new, mu, avg(rating - mu) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM taken_in) GROUP BY item_id, mu"""
