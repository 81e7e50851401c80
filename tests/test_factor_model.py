import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from halfstar.functions.ratings import rmse
from halfstar.models import factors, tuning
from halfstar.models.bias import fit_genre_model
from halfstar.models.factors import FactorModel, add_factors, load_settings
from halfstar.operators import als, als_placement
from halfstar.operators.entities import filter_valid_ratings
from halfstar.queries import factorization
from halfstar.queries.effects import SHRUNKEN_EFFECTS_SQL
from halfstar.queries.shared_sql import GENRE_MODEL
from halfstar.sources.storage import read_table
from tests.comparison import assert_rows_equal, to_tuples, run_sql
from tests.samples import make_movies_df


@pytest.fixture(scope="module")
def log(small):
    return filter_valid_ratings(small.ratings)


@pytest.fixture(scope="module")
def probes(small):
    return filter_valid_ratings(small.probe_ratings)


@pytest.fixture(scope="module")
def biases(small, log):
    return fit_genre_model(log, small.movies)


@pytest.fixture(scope="module")
def model(biases, log):
    return add_factors(biases, log)


@pytest.fixture(scope="module")
def users(model):
    return {row.user_id: row for row in model.users.frame.collect()}


@pytest.fixture(scope="module")
def items(model):
    return {row.item_id: row for row in model.items.frame.orderBy("item_id").collect()}


def rmse_ratio(model, ratings):
    scored = model.predict(ratings, "drop")
    return scored.agg(rmse(F.col("pred")) / rmse(F.col("base"))).first()[0]


def test_factors_reduce_training_and_holdout_rmse(model, log, probes):
    assert rmse_ratio(model, log) < 0.9
    assert rmse_ratio(model, probes) < 0.92


def test_prediction_equals_baseline_plus_dot_product(
    small, model, probes, users, items
):
    sql = f"WITH {GENRE_MODEL} SELECT row_id, user_id, item_id, pred FROM tested"
    baselines = run_sql(sql, small.folder)
    expected = [
        (
            row_id,
            base,
            base + np.dot(users[user].user_factors, items[item].item_factors),
        )
        for row_id, user, item, base in to_tuples(baselines)
    ]
    assert_rows_equal(
        model.predict(probes, "drop").select("row_id", "base", "pred"), expected
    )


def test_save_and_load_preserve_predictions(spark, model, probes, tmp_path):
    model.save(str(tmp_path))
    reloaded = FactorModel.load(spark, str(tmp_path))
    assert reloaded.settings == model.settings
    assert_rows_equal(
        reloaded.predict(probes), to_tuples(model.predict(probes)), tolerance=0
    )


def test_splitting_hot_keys_preserves_predictions(
    biases, model, log, probes, monkeypatch
):
    monkeypatch.setattr(factors, "block_count", lambda *_: 8)
    monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 150)
    actual = add_factors(biases, log).predict(probes, "drop").select("row_id", "pred")
    expected = model.predict(probes, "drop").select("row_id", "pred")
    assert_rows_equal(actual, to_tuples(expected), tolerance=1e-4)


def test_holdout_rmse_matches_mllib_als(biases, model, log, probes):
    def get_residuals_with_int_ids(ratings):
        residuals = biases.residuals(ratings)
        return residuals.selectExpr(
            "hash(user_id) AS user", "hash(item_id) AS item", "resid"
        )

    mllib_als = ALS(ratingCol="resid", rank=10, regParam=0.1, maxIter=20, seed=1)
    scored = mllib_als.fit(get_residuals_with_int_ids(log)).transform(
        get_residuals_with_int_ids(probes)
    )
    mllib_ratio = scored.selectExpr(
        "sqrt(sum(pow(resid - prediction, 2)) / sum(resid * resid))"
    )
    assert rmse_ratio(model, probes) == pytest.approx(mllib_ratio.first()[0], abs=0.01)


def test_every_key_gets_finite_factors_including_edge_case_ids(
    shuffling_spark, awkward_folder
):
    trained = factorization.mf_train(shuffling_spark, awkward_folder).toArrow()
    expected_keys = run_sql(
        f"SELECT side, id, n FROM ({SHRUNKEN_EFFECTS_SQL})", awkward_folder
    )
    assert_rows_equal(trained.drop_columns("factors"), to_tuples(expected_keys))
    vectors = np.array(trained["factors"].to_pylist())
    assert vectors.shape[1] == 10 and np.isfinite(vectors).all()


def test_tuning_selects_and_saves_settings_with_lowest_cv_rmse(
    spark, biases, log, tmp_path
):
    result = tuning.tune_factors(biases, log, ranks=[1, 10], penalties=[0.1, 1e6])
    scores = {
        (row.rank, row.setting): row for row in result.save(str(tmp_path)).collect()
    }
    assert [key for key, row in scores.items() if row.is_best] == [(10, "penalty=0.1")]
    best = scores[10, "penalty=0.1"]
    over_regularized = scores[10, "penalty=1000000.0"]
    assert best.cv_rmse == min(row.cv_rmse for row in scores.values()) < best.rmse_zero
    # With all factors shrunk to zero, the RMSEs match only if each row is held out exactly once.
    assert over_regularized.cv_rmse == pytest.approx(
        over_regularized.rmse_zero, abs=1e-9
    )
    assert load_settings(spark, str(tmp_path)) == als.FactorSettings(
        10, 0.1, iterations=20
    )


def test_resumed_or_extended_grid_search_reuses_cached_scores(
    biases, log, tmp_path, monkeypatch
):
    fitted_ranks, failing_ranks = [], {3}

    def record_or_interrupt_fit(
        matrix, settings, n_folds, original=als.BlockedMatrix.held_out_squares
    ):
        if settings.rank in failing_ranks:
            raise InterruptedError
        fitted_ranks.append(settings.rank)
        return original(matrix, settings, n_folds)

    def run_search(*ranks, cache_dir=str(tmp_path), **options):
        return tuning.tune_factors(
            biases, log, ranks, [0.1], memory=cache_dir, **options
        ).scores

    monkeypatch.setattr(tuning, "TUNING_ITERATIONS", 2)
    monkeypatch.setattr(als.BlockedMatrix, "held_out_squares", record_or_interrupt_fit)
    with pytest.raises(InterruptedError):
        run_search(1, 2, 3)
    failing_ranks.clear()
    resumed_scores = run_search(1, 2, 3, 4)
    assert sorted(fitted_ranks) == [1, 2, 3, 4]
    assert_rows_equal(run_search(1, 2, 3, 4), to_tuples(resumed_scores), tolerance=0)
    run_search(1, seed=2)
    run_search(1, folds=3)
    assert fitted_ranks[4:] == [1, 1]
    assert_rows_equal(run_search(1, 2, 3, 4, cache_dir=None), to_tuples(resumed_scores))


def test_cross_validation_shows_no_improvement_on_random_ratings(spark):
    noise = spark.range(1500).selectExpr(
        "id AS row_id",
        "id % 50 AS user_id",
        "id div 50 AS item_id",
        "double(pmod(hash(id), 5)) AS rating",
    )
    biases = fit_genre_model(noise, make_movies_df(spark, []))
    score = tuning.tune_factors(
        biases, noise, ranks=[20], penalties=[0.05]
    ).scores.first()
    assert score.cv_rmse > score.rmse_zero


def test_factor_model_improves_ranking_quality_over_bias_model(spark, small_folder):
    quality = factorization.mf_ranking_quality(spark, small_folder).first()
    assert quality.top_effects < quality.top_hybrid < quality.top_ideal
