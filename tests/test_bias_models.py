import math

import numpy as np
import pytest

from halfstar.functions.ratings import rmse
from halfstar.models import evaluation
from halfstar.models.bias import (
    BiasModel,
    add_time_effects,
    fit_genre_model,
    fit_regularized,
)
from halfstar.models.joint import fit_jointly
from halfstar.operators import gram
from halfstar.operators.bucketing import BucketedFacts
from halfstar.operators.entities import union_sides, filter_valid_ratings
from halfstar.queries.effects import BIAS_MODEL_PREDICTIONS_SQL, converged_effects
from halfstar.queries.evaluation import effect_gain_intervals
from halfstar.session import create_small_dataframe
from halfstar.sources.storage import read_table
from tests.comparison import assert_rows_equal, to_tuples, run_sql
from tests.samples import make_movies_df, make_ratings_df

# The dataset is small enough to compute the expected effects by hand.
MOVIES = [(1, "Alpha", "Comedy"), (2, "Beta", "Comedy|Drama"), (3, "Gamma", "Comedy")]
TRAIN = [
    (1, 1, 5.0, 0),
    (1, 2, 3.0, 259_200),
    (2, 1, 4.0, 946_684_799),
    (2, 3, 2.0, 946_684_800),
    (3, 2, 1.0, 946_684_799),
    (3, 3, 3.5, 259_200),
    (3, 1, 4.5, 0),
    (4, 2, 2.0, 946_684_800),
]
TEST = [
    (1, 3, 4.0, 0),
    (2, 2, 2.5, 946_684_799),
    (4, 1, 3.5, 259_200),
    (1, 4, 3.0),
    (5, 1, 2.0),
]


@pytest.fixture(scope="module")
def train(spark):
    return make_ratings_df(spark, TRAIN)


@pytest.fixture(scope="module")
def test(spark):
    return make_ratings_df(spark, TEST)


@pytest.fixture(scope="module")
def model(spark, train):
    return add_time_effects(
        fit_genre_model(train, make_movies_df(spark, MOVIES)), train
    )


def test_effects_match_hand_computed_values(model):
    assert model.mu == 25 / 8
    assert_rows_equal(
        model.items.select("item_effect").frame, [(1, 11 / 8), (2, -9 / 8), (3, -3 / 8)]
    )
    assert_rows_equal(
        model.users.frame, [(1, 2, 3 / 4), (2, 2, -5 / 8), (3, 3, -1 / 12), (4, 1, 0.0)]
    )
    assert_rows_equal(
        model.genres, [("Comedy", 5, 2 / 15), ("Comedy|Drama", 3, -2 / 9)]
    )
    hours = [("hour", 0, 253 / 2160), ("hour", 23, -253 / 720)]
    days = {1: 211 / 360, 5: -13 / 60, 6: -253 / 720, 7: -13 / 720}
    assert_rows_equal(
        model.slots.drop("n"), hours + [("weekday", *day) for day in days.items()]
    )


def test_each_term_combination_has_expected_rmse(model, test):
    predictors = {**evaluation.NESTED_TERMS, "no genres": ("item", "user", "weekday")}
    errors = [0.657489, 0.968246, 0.915719, 1.038251, 1.226269, 1.435508, 1.317711]
    expected = [
        (name, 3, 3, error) for name, error in zip(predictors, errors, strict=True)
    ]
    assert_rows_equal(
        evaluation.score_terms(model, test, predictors), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("unfitted", "expected"),
    [
        ("null", [(3, None), (4, None)]),
        ("zero", [(3, 31 / 8), (4, 4.5 + 2 / 15)]),
        ("drop", []),
    ],
)
def test_predict_applies_cold_start_strategy(model, test, unfitted, expected):
    cold_start_df = test.where("row_id >= 3")
    assert_rows_equal(
        model.predict(cold_start_df, unfitted).select("row_id", "pred"), expected
    )


def test_save_and_load_preserve_predictions(spark, model, test, tmp_path):
    model.save(str(tmp_path))
    reloaded = BiasModel.load(spark, str(tmp_path))
    expected = to_tuples(evaluation.add_nested_predictions(model, test))
    assert_rows_equal(
        evaluation.add_nested_predictions(reloaded, test), expected, tolerance=0
    )


def test_overwriting_larger_model_removes_stale_terms(spark, model, train, tmp_path):
    model.save(str(tmp_path))
    fit_regularized(train).save(str(tmp_path))
    reloaded = BiasModel.load(spark, str(tmp_path))
    assert (reloaded.terms, reloaded.slots, reloaded.lam) == (
        ("item", "user"),
        None,
        14.0,
    )


def solve_dense_ridge(rows, lam):
    """Solve a dense ridge regression and return ``(side, id, n, mu + effect)`` rows."""
    keys = sorted(
        {("user", user) for user, _, _ in rows}
        | {("item", item) for _, item, _ in rows}
    )
    indicators = [
        [key in (("user", user), ("item", item)) for key in keys]
        for user, item, _ in rows
    ]
    design = np.array(indicators, dtype=int)
    ratings = np.array([rating for _, _, rating in rows])
    gram = design.T @ design + lam * np.eye(len(keys))
    adjusted = ratings.mean() + np.linalg.solve(
        gram, design.T @ (ratings - ratings.mean())
    )
    return [(*key, int(design[:, i].sum()), adjusted[i]) for i, key in enumerate(keys)]


def test_joint_fit_converges_to_ridge_solution(spark, awkward):
    rows = to_tuples(
        filter_valid_ratings(awkward.ratings).select("user_id", "item_id", "rating")
    )
    assert_rows_equal(
        converged_effects(spark, awkward.folder),
        solve_dense_ridge(rows, 14),
        tolerance=1e-5,
    )


@pytest.mark.parametrize(
    ("most_user_cells", "n_joined"), [(1000, 0), (50, 120), (0, 420)]
)
def test_joint_fit_on_large_input_joins_only_hot_user_ratings(
    spark, monkeypatch, most_user_cells, n_joined
):
    rows = [(2**40 + i % 60, i * i % 23 - 5, i % 9 / 2) for i in range(300)]
    rows += [(-1, i % 40, i % 7 / 2) for i in range(120)]
    joined_facts, attach = set(), BucketedFacts.attach

    def spy_attach(facts, lookup):
        joined_facts.add(facts)
        return attach(facts, lookup)

    monkeypatch.setattr(gram, "_MAX_JOINED_CELLS", 100)
    monkeypatch.setattr(gram, "_MAX_USER_CELLS", most_user_cells)
    monkeypatch.setattr(BucketedFacts, "attach", spy_attach)
    model = fit_jointly(make_ratings_df(spark, rows)).model
    expected = [
        (*key, adjusted - model.mu) for *key, adjusted in solve_dense_ridge(rows, 14)
    ]
    assert_rows_equal(
        union_sides(model.users.frame, model.items.frame), expected, tolerance=1e-5
    )
    assert sum(facts.frame.count() for facts in joined_facts) == n_joined


def test_joint_fit_converges_on_loosely_connected_dense_clusters(spark):
    rows = (
        [(1, 1, 5.0)] * 3000
        + [(2, 2, 1.0)] * 2000
        + [(3, 2, 2.0)] * 900
        + [(1, 2, 3.0)]
    )
    fit = fit_jointly(make_ratings_df(spark, rows), lam=1)
    assert fit.converged and fit.iterations <= 3
    adjusted = fit.model.items.select("item_n", fit.model.prediction(["item"]))
    expected = [row[1:] for row in solve_dense_ridge(rows, 1) if row[0] == "item"]
    assert_rows_equal(adjusted.frame, expected, tolerance=1e-5)


def test_joint_fit_reports_non_convergence(spark, train, tmp_path):
    fit_jointly(train, lam=0.1, max_iterations=1).save_report(str(tmp_path))
    report = read_table(spark, str(tmp_path), "convergence")
    assert_rows_equal(report.select("iterations", "converged"), [(1, False)])


def test_ranking_quality_averages_top_k_for_users_with_more_than_k_ratings(spark):
    rows = [
        (1, 1, 1.0, 3.0, 1.0),
        (2, 1, 2.0, 3.0, 9.0),
        (3, 1, 4.0, 3.0 + 1e-12, 2.0),
        (4, 1, 5.0, 0.0, 3.0),
        (5, 2, 0.5, 1.0, 1.0),
        (6, 2, 0.5, 1.0, 1.0),
    ]
    schema = "row_id BIGINT, user_id BIGINT, rating DOUBLE, base DOUBLE, pred DOUBLE"
    quality = evaluation.ranking_quality(
        create_small_dataframe(spark, rows, schema), k=2
    )
    assert_rows_equal(quality, [(1, 1.5, 3.5, 4.5)])


def test_bootstrap_interval_matches_normal_approximation(spark):
    predictions = spark.range(30_000).selectExpr(
        "id % 5000 + if(id % 7 = 0, id, 0) AS user_id",
        "3D AS rating",
        "3 + sin(id) * (1 + id % 5) / 4 AS pred",
    )
    pdf = predictions.toPandas()
    squared_errors = ((pdf["pred"] - pdf["rating"]) ** 2).groupby(pdf["user_id"])
    expected_rmse = math.sqrt(squared_errors.sum().sum() / len(pdf))
    deviations = squared_errors.sum() - squared_errors.size() * expected_rmse**2
    half_width = 1.96 * np.linalg.norm(deviations) / (2 * expected_rmse * len(pdf))

    n_scored, actual_rmse, low, high = evaluation.rmse_interval(predictions).first()
    assert (n_scored, actual_rmse) == (len(pdf), pytest.approx(expected_rmse))
    assert [expected_rmse - low, high - expected_rmse] == pytest.approx(
        [half_width] * 2, rel=0.2
    )


def test_gain_intervals_match_reference_paired_bootstrap(spark, small):
    query = f"""
        SELECT * FROM probe_ratings JOIN ({BIAS_MODEL_PREDICTIONS_SQL}) USING (row_id)
        WHERE isfinite(rating) AND pred_genres IS NOT NULL"""
    pdf = run_sql(query, small.folder).to_pandas()
    _, user_indices = np.unique(pdf["user_id"], return_inverse=True)
    n_users = user_indices.max() + 1
    draws = np.random.default_rng(0).multinomial(n_users, [1 / n_users] * n_users, 4000)
    weights = np.vstack([np.ones(n_users), draws])[:, user_indices]

    def compute_weighted_rmse(name):
        errors = pdf[f"pred_{name}"].fillna(pdf["pred_genres"]) - pdf["rating"]
        return np.sqrt(weights @ errors.to_numpy() ** 2 / weights.sum(axis=1))

    baseline_by_term = dict(
        item="mean", user="item", genres="user", hour="genres", weekday="genres"
    )
    actual = {
        row[0]: row[1:] for row in to_tuples(effect_gain_intervals(spark, small.folder))
    }
    assert actual.keys() == baseline_by_term.keys()
    for term, (gain, *interval) in actual.items():
        observed, *resampled = compute_weighted_rmse(
            baseline_by_term[term]
        ) - compute_weighted_rmse(term)
        expected = np.quantile(resampled, [0.025, 0.975])
        assert gain == pytest.approx(observed, abs=1e-9)
        assert interval == pytest.approx(expected, abs=0.1 * np.ptp(expected))
