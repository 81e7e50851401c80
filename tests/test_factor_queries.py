"""Integration tests that run the factorization queries sequentially in a shared job folder."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from halfstar.operators.als import BlockedMatrix, FactorSettings
from halfstar.operators.entities import filter_valid_ratings
from halfstar.plans.saved_models import factor_model
from halfstar.queries import factorization, streams
from halfstar.queries.evaluation import BIAS_MODEL_COMPARISON_SQL
from halfstar.queries.shared_sql import GENRE_MODEL, VALID_RATING
from halfstar.sources.storage import JOB_FOLDER_SETTING, read_table
from halfstar.sources.tables import Tables
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples, run_sql

COUNT_AND_RMSE_SQL = (
    f"WITH {GENRE_MODEL} SELECT count(*), sqrt(avg((rating - pred) ^ 2))"
)


@pytest.fixture(scope="module")
def job(tmp_path_factory):
    return tmp_path_factory.mktemp("job")


@pytest.fixture(scope="module")
def run(spark, small_folder, job):
    session = spark.newSession()
    session.conf.set(JOB_FOLDER_SETTING, str(job))
    return lambda query: query(session, small_folder)


@pytest.fixture(scope="module")
def one_row(small_folder):
    return lambda sql: to_tuples(run_sql(sql, small_folder))[0]


@pytest.fixture(scope="module")
def candidates(run):
    return run(factorization.mf_tune).collect()


@pytest.fixture(scope="module")
def predictions(run, candidates):
    run(factorization.mf_train)
    return run(factorization.mf_predict).toPandas()


def error(scored, column):
    return np.sqrt(((scored[column] - scored["rating"]) ** 2).mean())


def test_tuning_tries_two_settings_per_rank_and_best_beats_baseline(
    candidates, one_row
):
    baseline_stats = one_row(f"{COUNT_AND_RMSE_SQL} FROM fitted")
    assert sorted(row.rank for row in candidates) == [10, 10, 20, 20, 30, 30]
    assert len({(row.rank, row.setting) for row in candidates}) == 6
    assert all(
        (row.n_rows, row.rmse_zero) == pytest.approx(baseline_stats)
        for row in candidates
    )
    [best] = (row for row in candidates if row.is_best)
    assert best.cv_rmse == min(row.cv_rmse for row in candidates) < best.rmse_zero


def test_final_validation_reports_row_counts_and_rmse(
    spark, run, job, predictions, one_row
):
    [n_valid] = one_row(f"SELECT count(*) FROM probe_ratings WHERE {VALID_RATING}")
    n_scored, effects_rmse = one_row(f"{COUNT_AND_RMSE_SQL} FROM tested")
    full_rmse = error(predictions, "pred")
    expected = n_valid, n_scored, effects_rmse, full_rmse, bool(full_rmse < 0.8649)
    assert_rows_equal(run(factorization.final_validation), [expected])
    assert n_scored < n_valid and full_rmse < 0.97 * effects_rmse
    assert read_table(spark, f"{job}/validation", "predictions").count() == n_scored


def test_training_curve_decreases_and_ends_at_saved_model_rmse(run, small, predictions):
    curve = run(factorization.mf_training_curve).toPandas()
    model = run(lambda session, folder: factor_model(Tables(session, folder)))
    fitted = model.predict(filter_valid_ratings(small.ratings)).toPandas()
    assert curve.iteration.tolist() == list(range(1, 21)) and set(curve.n_rows) == {
        len(fitted)
    }
    assert curve.loss.is_monotonic_decreasing
    assert curve.rmse.iloc[-1] == pytest.approx(error(fitted, "pred"), rel=1e-5)


def test_drift_equals_rms_distance_between_trained_and_updated_models(
    run, small_folder, predictions
):
    drift = run(streams.mf_update_drift)
    counts = drift.drop("effect_shift", "vector_shift")
    assert_matches_sql(counts, streams.DRIFT_COUNTS_SQL, small_folder)

    model = run(lambda session, folder: factor_model(Tables(session, folder)))
    old_users = {user: entry for user, *entry in to_tuples(model.users.frame)}
    shifts_by_band = defaultdict(list)
    for row in (
        run(streams.stream_factor_updates)
        .where("side = 'user' AND n_new > 0")
        .collect()
    ):
        n, effect, factors = old_users.get(row.id, ("", 0, 0))
        distance = np.linalg.norm(np.subtract(row.factors, factors))
        shifts_by_band[len(str(n))].append((row.effect - effect, distance))
    expected = [
        (band, *np.sqrt(np.square(shifts).mean(axis=0)))
        for band, shifts in shifts_by_band.items()
    ]
    assert_rows_equal(
        drift.where("side = 'user'")["band", "effect_shift", "vector_shift"], expected
    )


def test_segment_metrics_match_totals_with_zero_gain_for_unknown_keys(
    run, predictions, one_row
):
    segments = run(factorization.mf_rmse_by_segment).toPandas()
    is_known = (segments.user_band > 0) & (segments.item_band > 0)
    assert (segments.n.sum(),) == one_row(
        f"SELECT count(*) FROM probe_ratings WHERE {VALID_RATING}"
    )
    assert set(segments.gain[~is_known]) == {0}
    assert (segments.gain == segments.rmse_effects - segments.rmse).all()
    for rmse_col, prediction_col in (("rmse_effects", "base"), ("rmse", "pred")):
        pooled_mse = np.average(segments[rmse_col] ** 2, weights=segments.n * is_known)
        assert np.sqrt(pooled_mse) == pytest.approx(error(predictions, prediction_col))
