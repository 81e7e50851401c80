from collections import Counter

import numpy as np
import pytest

from halfstar.models.cold_start import (
    GenreEstimator,
    fit_genre_estimator,
    evaluate_estimates,
)
from halfstar.models.factors import fit_factor_model
from halfstar.operators.als import FactorSettings
from halfstar.operators.entities import filter_valid_ratings
from halfstar.queries import factorization
from halfstar.sources.tables import Tables
from tests.comparison import assert_rows_equal, to_tuples
from tests.samples import make_movies_df


@pytest.fixture(scope="module")
def tables(shuffling_spark, awkward_folder):
    return Tables(shuffling_spark, awkward_folder)


@pytest.fixture(scope="module")
def model(tables):
    return fit_factor_model(
        filter_valid_ratings(tables.ratings),
        tables.movies,
        FactorSettings(3, iterations=2),
    )


@pytest.fixture(scope="module")
def estimator(model, tables):
    return fit_genre_estimator(model, tables.movies)


@pytest.mark.parametrize("n_joint", [256, 2])
def test_estimates_match_two_stage_ridge_regression(model, tables, n_joint):
    genres_by_item = {
        item: {name.strip(" ").lower() for name in (genres or "").split("|")} - {""}
        or {""}
        for item, _, genres in tables.movies.collect()
    }
    rated_items = [
        row for row in model.items.frame.collect() if row.item_id in genres_by_item
    ]
    weights = np.array([row.item_n / (row.item_n + 14) for row in rated_items])
    targets = np.array(
        [
            [row.item_effect + row.genres_effect, *row.item_factors]
            for row in rated_items
        ]
    )
    genre_weights = Counter()
    for row, weight in zip(rated_items, weights, strict=True):
        genre_weights.update(dict.fromkeys(genres_by_item[row.item_id], weight))

    def encode_genres(item):
        return np.array(
            [
                1.0,
                *(
                    genre in genres_by_item[item]
                    for genre, _ in genre_weights.most_common()
                ),
            ]
        )

    common, rare = np.hsplit(
        np.array([encode_genres(row.item_id) for row in rated_items]), [n_joint + 1]
    )
    penalties = np.diag([0] + [5] * (common.shape[1] - 1))
    common_coefs = np.linalg.solve(
        common.T * weights @ common + penalties, common.T * weights @ targets
    )
    rare_coefs = (
        rare.T
        * weights
        @ (targets - common @ common_coefs)
        / (rare.T @ weights + 5)[:, None]
    )
    expected = {
        item: encode_genres(item) @ np.vstack((common_coefs, rare_coefs))
        for item in genres_by_item
    }

    actual = fit_genre_estimator(model, tables.movies, joint_genres=n_joint).estimate(
        tables.movies
    )
    assert_rows_equal(
        actual,
        [(item, values[0], values[1:].tolist()) for item, values in expected.items()],
    )


def test_reloaded_estimator_estimates_new_movies_by_normalized_genre_set(
    spark, estimator, tmp_path
):
    estimator.save(str(tmp_path))
    genre_strings = [
        "Drama|Noir",
        " NOIR|drama|noir|",
        "Noir|Unheard Of|Drama",
        None,
        "",
        "|",
        "Noir",
    ]
    movies = make_movies_df(
        spark, [(item, None, genres) for item, genres in enumerate(genre_strings)]
    )
    rows = sorted(to_tuples(GenreEstimator.load(spark, str(tmp_path)).estimate(movies)))
    estimates = [row[1:] for row in rows]
    assert [estimates.index(estimate) for estimate in estimates] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
    ]


def test_each_movie_is_evaluated_on_probe_ratings_from_known_users(
    model, estimator, tables
):
    estimates = estimator.estimate(tables.movies)
    probes = filter_valid_ratings(tables.probe_ratings)
    users = {row.user_id: row for row in model.users.frame.collect()}
    counts = dict(to_tuples(model.items.frame["item_id", "item_n"]))
    expected = []
    known_user_probes = [
        (row, users[row.user_id]) for row in probes.collect() if row.user_id in users
    ]
    for item, effect, factors in to_tuples(estimates):
        errors = [
            model.biases.mu
            + user.user_effect
            - row.rating
            + np.cumsum([0, effect, np.dot(factors, user.user_factors)])
            for row, user in known_user_probes
            if row.item_id == item
        ]
        rmses = np.sqrt(np.mean(np.square(errors), axis=0)) if errors else [None] * 3
        expected.append(
            (item, counts.get(item, 0), effect, factors, len(errors), *rmses)
        )
    assert_rows_equal(evaluate_estimates(model, estimates, probes), expected)


def test_genre_estimates_reduce_rmse_for_cold_start_movies(spark, data_folder):
    evaluation = factorization.cold_start_movies(spark, str(data_folder / "sf0.1"))
    cold_start = evaluation.where("n = 0 AND n_test > 0").toPandas()
    user_rmse, effects_rmse, full_rmse = (
        np.sqrt(np.average(cold_start[column] ** 2, weights=cold_start.n_test))
        for column in ("rmse_user", "rmse_effects", "rmse")
    )
    assert full_rmse < effects_rmse and full_rmse < 0.98 * user_rmse
