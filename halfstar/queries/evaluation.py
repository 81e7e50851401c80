"""Queries that tune the bias models and evaluate them on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import backtest
from halfstar.models.bias import add_time_effects, fit_genre_model, fit_regularized
from halfstar.models.evaluation import (
    compute_calibration,
    error_by_segment,
    gain_intervals,
    rmse_interval,
    score_all_term_subsets,
)
from halfstar.models.penalties import cross_validate_penalties, fit_penalty_path
from halfstar.models.variants import compare_fit_orders, compare_single_genre_models
from halfstar.operators.entities import filter_valid_ratings
from halfstar.plans.modelling import compare_bias_models
from halfstar.queries.shared_sql import (
    GENRE_MODEL,
    JOIN_TIME_EFFECTS,
    REGULARIZED_MODEL,
    SINGLE_GENRES,
    VALID_RATING,
    VALID_TIME,
    YEAR,
)
from halfstar.sources.storage import job_folder
from halfstar.sources.tables import Tables

_PENALTY_GRID = "CAST(unnest(range(6, 31)) AS DOUBLE) / 2 AS lam"

# Fit one regularized model per `(trial, lam)` in `trials`. Rows marked `held_out` are scored;
# the remaining rows are used for training.
_PREDICTED_TRIALS = """
trial_train AS (
    SELECT *, avg(rating) OVER (PARTITION BY trial, lam) AS mu FROM trials WHERE NOT held_out),
trial_users AS (
    SELECT trial, lam, user_id, sum(rating - mu) / (count(*) + lam) AS u
    FROM trial_train GROUP BY trial, lam, user_id),
trial_items AS (
    SELECT trial, lam, item_id, mu, sum(rating - mu - u) / (count(*) + lam) AS m
    FROM trial_train JOIN trial_users USING (trial, lam, user_id) GROUP BY trial, lam, item_id, mu),
predicted AS (
    SELECT trial, lam, rating, mu, mu + u + m AS pred
    FROM trials JOIN trial_users USING (trial, lam, user_id)
    JOIN trial_items USING (trial, lam, item_id) WHERE held_out)"""

_RMSE_CURVE = f"""
curve AS (
    SELECT *, row_number() OVER (ORDER BY rmse, lam) = 1 AS is_best
    FROM (
        SELECT lam, count(pred) AS n_scored, sqrt(avg((pred - rating) ^ 2)) AS rmse
        FROM (SELECT {_PENALTY_GRID}) LEFT JOIN predicted USING (lam) GROUP BY lam))"""

_TEST_RMSE_CURVE = f"""
trials AS (
    SELECT *, 0 AS trial, {_PENALTY_GRID}
    FROM (SELECT *, false AS held_out FROM ratings UNION ALL SELECT *, true FROM probe_ratings)
    WHERE {VALID_RATING}),
{_PREDICTED_TRIALS}, {_RMSE_CURVE}"""


def _train_and_test(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return filter_valid_ratings(tables.ratings), filter_valid_ratings(
        tables.probe_ratings
    )


def bias_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the seven mean and bias models and compare their RMSE on held-out rows."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "bias-models")
    return compare_bias_models(*_train_and_test(tables), tables.movies, folder)


BIAS_MODEL_COMPARISON_SQL = f"""
WITH {GENRE_MODEL}, {_TEST_RMSE_CURVE},
errors AS (
    SELECT unnest(range(6)) AS depth, rating - unnest([mu, mu + item_effect,
        mu + item_effect + user_effect, pred, pred + hour_effect, pred + weekday_effect]) AS miss,
        rating
    FROM tested {JOIN_TIME_EFFECTS})
SELECT model, CAST(0 AS DOUBLE) AS lam, count(rating) AS n_test, count(miss) AS n_scored,
    sqrt(avg(miss ^ 2)) AS rmse
FROM (
    SELECT unnest(range(6)) AS depth, unnest(['Naive-Avg', 'Movie Effect Model',
        'Movie+User Effect Model', 'Movie+User+Genre Model', 'Movie+User+Genre+hr Model',
        'Movie+User+Genre+day Model']) AS model)
LEFT JOIN errors USING (depth) GROUP BY model
UNION ALL SELECT 'Regularization Model', lam, n_scored, n_scored, rmse FROM curve WHERE is_best"""


def effect_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ablation study, computing test RMSE for all 32 subsets of the five fitted effects."""
    tables = Tables(spark, sf_dir)
    train, test = _train_and_test(tables)
    model = add_time_effects(fit_genre_model(train, tables.movies), train)
    return score_all_term_subsets(model, test)


EFFECT_ABLATION_SQL = f"""
WITH {GENRE_MODEL},
choices AS (
    SELECT choice, [choice & bit > 0 FOR bit IN [1, 2, 4, 8, 16]] AS uses
    FROM (SELECT unnest(range(32)) AS choice)),
terms AS (
    SELECT unnest(range(32)) AS choice, rating - mu AS centered,
        [item_effect, user_effect, genres_effect, hour_effect, weekday_effect] AS effects
    FROM tested {JOIN_TIME_EFFECTS})
SELECT array_to_string(
        ['mean'] || list_where(['item', 'user', 'genres', 'hour', 'weekday'], uses), '+') AS model,
    count(centered) AS n_test, count(miss) AS n_scored, sqrt(avg(miss ^ 2)) AS rmse
FROM (
    SELECT *, list_reduce([centered] || list_where(effects, uses), lambda a, b: a - b) AS miss
    FROM choices LEFT JOIN terms USING (choice))
GROUP BY ALL"""


def effect_gain_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each effect's reduction in test error for significance by paired user bootstrap."""
    tables = Tables(spark, sf_dir)
    train, test = _train_and_test(tables)
    return gain_intervals(
        add_time_effects(fit_genre_model(train, tables.movies), train), test
    )


def lambda_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the regularized model's test RMSE for 25 penalties and flag the best."""
    train, test = _train_and_test(Tables(spark, sf_dir))
    return fit_penalty_path(train).curve(test)


LAMBDA_SWEEP_SQL = f"WITH {_TEST_RMSE_CURVE} SELECT * FROM curve"


def lambda_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the penalty by five-fold cross-validation to avoid test set leakage."""
    return cross_validate_penalties(filter_valid_ratings(Tables(spark, sf_dir).ratings))


LAMBDA_CROSS_VALIDATION_SQL = f"""
WITH trials AS (
    SELECT *, (row_id % 5 + 5) % 5 = trial AS held_out, {_PENALTY_GRID}
    FROM (SELECT *, unnest(range(5)) AS trial FROM ratings WHERE {VALID_RATING})),
{_PREDICTED_TRIALS}, {_RMSE_CURVE}
SELECT lam, n_scored, rmse AS cv_rmse, is_best FROM curve"""


def yearly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the regularized model on each year, training on all earlier years."""
    return backtest.yearly_backtest(filter_valid_ratings(Tables(spark, sf_dir).ratings))


YEARLY_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, {YEAR} AS year FROM ratings WHERE {VALID_RATING} AND {VALID_TIME}),
trials AS (
    SELECT *, year = trial AS held_out, 14 AS lam
    FROM dated JOIN (SELECT DISTINCT year AS trial FROM dated) ON year <= trial),
{_PREDICTED_TRIALS},
sizes AS (
    SELECT trial, count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n_test
    FROM trials GROUP BY trial)
SELECT trial AS year, n_train, n_test, count(pred) AS n_scored,
    sqrt(avg((mu - rating) ^ 2)) AS rmse_mean, sqrt(avg((pred - rating) ^ 2)) AS rmse
FROM sizes LEFT JOIN predicted USING (trial) WHERE n_train > 0 GROUP BY ALL"""


def effect_order_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare unregularized and regularized models per fit order, with and without genres."""
    tables = Tables(spark, sf_dir)
    return compare_fit_orders(*_train_and_test(tables), tables.movies)


EFFECT_ORDER_COMPARISON_SQL = f"""
WITH train AS (SELECT * FROM ratings WHERE {VALID_RATING}),
both_sets AS (
    SELECT *, 1 AS w FROM train
    UNION ALL SELECT *, 0 FROM probe_ratings WHERE isfinite(rating)
        AND user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)),
variants AS (
    SELECT sides, CAST(unnest([0, 14]) AS DOUBLE) AS lam
    FROM (SELECT unnest(['item_user', 'user_item']) AS sides)),
centered AS (
    SELECT sides, lam, w, genres, rating - (SELECT avg(rating) FROM train) AS r0,
        if(sides = 'item_user', item_id, user_id) AS key1,
        if(sides = 'item_user', user_id, item_id) AS key2
    FROM (
        SELECT *, unnest(['item_user', 'user_item']) AS sides
        FROM both_sets LEFT JOIN movies USING (item_id))
    JOIN variants USING (sides)),
after_one AS (
    SELECT *, r0 - sum(w * r0) OVER k / (sum(w) OVER k + lam) AS r1
    FROM centered WINDOW k AS (PARTITION BY sides, lam, key1)),
after_two AS (
    SELECT *, r1 - sum(w * r1) OVER k / (sum(w) OVER k + lam) AS r2
    FROM after_one WINDOW k AS (PARTITION BY sides, lam, key2)),
after_genres AS (
    SELECT *, r2 - sum(w * r2) OVER k / (sum(w) OVER k + lam) AS r3
    FROM after_two WINDOW k AS (PARTITION BY sides, lam, genres) QUALIFY w = 0)
SELECT unnest([sides, sides || '_genres']) AS fit_order, lam, count(w) AS n_scored,
    unnest([sqrt(avg(r2 * r2)), sqrt(avg(r3 * r3))]) AS rmse
FROM variants LEFT JOIN after_genres USING (sides, lam) GROUP BY sides, lam"""


def single_genre_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether global or per-user single-genre effects improve the regularized model."""
    tables = Tables(spark, sf_dir)
    return compare_single_genre_models(*_train_and_test(tables), tables.movies)


SINGLE_GENRE_MODEL_SQL = f"""
WITH {REGULARIZED_MODEL}, {SINGLE_GENRES},
by_genre AS (
    SELECT genre, sum(rating - pred) / (count(*) + 14) AS shared
    FROM fitted JOIN single_genres USING (item_id) GROUP BY ALL),
by_taste AS (
    SELECT user_id, genre, sum(rating - pred) / (count(*) + 14) AS taste
    FROM fitted JOIN single_genres USING (item_id) GROUP BY ALL),
errors AS (
    SELECT row_id, rating - mu - u - m AS miss,
        avg(coalesce(shared, 0)) AS shared, avg(coalesce(taste, 0)) AS taste
    FROM test JOIN by_user USING (user_id) JOIN by_item USING (item_id)
    LEFT JOIN single_genres USING (item_id) LEFT JOIN by_genre USING (genre)
    LEFT JOIN by_taste USING (user_id, genre) GROUP BY ALL)
SELECT unnest(['base', 'genre', 'user_genre']) AS model, count(*) AS n_scored,
    sqrt(unnest([avg(miss ^ 2), avg((miss - shared) ^ 2), avg((miss - taste) ^ 2)])) AS rmse
FROM errors"""


def rmse_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the regularized model's RMSE, segmented by user and movie rating counts."""
    train, test = _train_and_test(Tables(spark, sf_dir))
    return error_by_segment(fit_regularized(train), test)


RMSE_BY_SEGMENT_SQL = f"""
WITH {REGULARIZED_MODEL}
SELECT CAST(coalesce(length(CAST(user_n AS VARCHAR)), 0) AS INT) AS user_band,
    CAST(coalesce(length(CAST(item_n AS VARCHAR)), 0) AS INT) AS item_band,
    count(*) AS n, avg(miss) AS mean_error, sqrt(avg(miss ^ 2)) AS rmse
FROM (
    SELECT *, mu + coalesce(u, 0) + coalesce(m, 0) - rating AS miss
    FROM test LEFT JOIN by_user USING (user_id) LEFT JOIN by_item USING (item_id))
GROUP BY ALL"""


def prediction_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half-star bin, with raw and clipped RMSE."""
    tables = Tables(spark, sf_dir)
    train, test = _train_and_test(tables)
    return compute_calibration(
        fit_genre_model(train, tables.movies).predict(test, "drop")
    )


PREDICTION_CALIBRATION_SQL = f"""
WITH {GENRE_MODEL}
SELECT floor(2 * pred + 0.5 + 1e-9) / 2 AS stars, count(*) AS n, avg(pred) AS avg_pred,
    avg(rating) AS avg_rating, sqrt(avg((pred - rating) ^ 2)) AS rmse,
    sqrt(avg((least(greatest(pred, 0.5), 5) - rating) ^ 2)) AS rmse_clipped
FROM tested GROUP BY ALL"""


def rmse_bootstrap_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap over users for a 95% confidence interval on the regularized model's test RMSE."""
    train, test = _train_and_test(Tables(spark, sf_dir))
    return rmse_interval(fit_regularized(train).predict(test, "drop"))
