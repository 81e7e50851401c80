"""Test queries against hand-computed results for two synthetic users and two synthetic movies.

User 1 gives ratings of 5 and 4, and user 2 gives 4 and 1, so the global mean is 3.5. Unregularized
effects are +1 for user 1 and movie 10, and -1 for the others. With lambda = 14 they are ±1/8.
"""

import math

import pytest

from halfstar.queries import effects, evaluation, trends
from tests.comparison import assert_rows_equal
from tests.samples import write_tables

IN_2020, IN_2021 = 1_600_000_000, 1_620_000_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        ratings=[
            (0, 1, 10, 5.0, IN_2020),
            (1, 1, 20, 4.0, IN_2020),
            (2, 2, 10, 4.0, IN_2020),
            (3, 2, 20, 1.0, IN_2021),
        ],
        probe_ratings=[(0, 1, 10, 4.0, 0), (1, 2, 20, 2.0, 0), (2, 3, 10, 3.0, 0)],
        movies=[(10, "Old (2000)", "A|B"), (20, "New (2020)", "A")],
    )


def rms(*errors):
    return math.sqrt(sum(error**2 for error in errors) / len(errors))


def test_backtest_trains_only_on_prior_years(spark, folder):
    mean = 13 / 3
    user_effect = -1 / 45
    item_effect = -17 / 720
    expected = [(2021, 3, 1, 1, mean - 1, mean + user_effect + item_effect - 1)]
    assert_rows_equal(evaluation.yearly_backtest(spark, folder), expected)


def test_cross_validation_holds_out_each_rating(spark, folder):
    actual = evaluation.lambda_cross_validation(spark, folder).filter("lam = 3")
    assert_rows_equal(
        actual, [(3.0, 4, rms(3.55 - 5, 3.25 - 4, 3.05 - 4, 4.15 - 1), True)]
    )


def test_genre_effects_fit_only_residuals_left_by_regularization(spark, folder):
    errors = {
        ("", 0.0): rms(1.5, 0.5),
        ("_genres", 0.0): rms(1.5, 0.5),
        ("", 14.0): rms(-0.25, 1.25),
        ("_genres", 14.0): rms(-0.25 + 7 / 64, 1.25 - 7 / 64),
    }
    expected = [
        (order + suffix, lam, 2, error)
        for order in ("item_user", "user_item")
        for (suffix, lam), error in errors.items()
    ]
    assert_rows_equal(evaluation.effect_order_comparison(spark, folder), expected)


def test_single_genre_model_averages_genre_effects_per_movie(spark, folder):
    expected = [
        ("base", 2, rms(-0.25, 1.25)),
        ("genre", 2, rms(-0.25 + (0 + 7 / 64) / 2, 1.25)),
        ("user_genre", 2, rms(-0.25 + (7 / 64 + 1 / 12) / 2, 1.25 - 7 / 64)),
    ]
    assert_rows_equal(evaluation.single_genre_model(spark, folder), expected)


def test_cold_start_user_has_separate_segment_and_zero_effect(spark, folder):
    expected = [(1, 1, 2, 0.5, rms(-0.25, 1.25)), (0, 1, 1, 0.625, 0.625)]
    assert_rows_equal(evaluation.rmse_by_segment(spark, folder), expected)


def test_clipping_improves_only_out_of_range_predictions(spark, folder):
    expected = [(5.5, 1, 5.5, 4.0, 1.5, 1.0), (1.5, 1, 1.5, 2.0, 0.5, 0.5)]
    assert_rows_equal(evaluation.prediction_calibration(spark, folder), expected)


def test_yearly_mean_decomposes_into_mix_effects_and_residual(spark, folder):
    expected = [
        (2020, 3, 13 / 3, 1 / 3, 1 / 3, 0.0, 1 / 6),
        (2021, 1, 1.0, -1.0, -1.0, 0.0, -0.5),
    ]
    assert_rows_equal(trends.year_trend_decomposition(spark, folder), expected)


def test_age_effects_are_mean_residuals(spark, folder):
    assert_rows_equal(
        effects.movie_age_effects(spark, folder),
        [(20, 2, 0.0), (0, 1, 0.5), (1, 1, -0.5)],
    )
