"""Test how ALS shuffles and broadcasts factor vectors, and that the choice does not affect the fit."""

from contextlib import ExitStack
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext

from halfstar.operators import als, als_blocks, als_placement
from tests import disk
from tests.comparison import assert_rows_equal, to_tuples
from tests.samples import HIGHEST, LOWEST
from tests.test_als import N_FOLDS, SETTINGS, make_blocked_matrix, reference_als

KEY_BYTES = 8 + 4 * SETTINGS.rank


@pytest.fixture(scope="module")
def cells():
    """Build cells with long-tail users and items, a hot user, and an item rated by all other users."""
    rng = np.random.default_rng(7)
    users = [*(rng.random(600) ** 2 * 200).astype(int), *[LOWEST] * 150, *range(250)]
    items = [*(rng.random(750) ** 3 * 120).astype(int), *[HIGHEST] * 250]
    pdf = pd.DataFrame({"row_id": range(1000), "user_id": users, "item_id": items})
    pdf["value"], pdf["fold"] = rng.normal(size=1000), rng.integers(N_FOLDS, size=1000)
    for side in ("user", "item"):
        pdf[f"{side}_n"] = pdf.groupby(f"{side}_id")["value"].transform("size")
    return pdf


def make_matrix_with_scaled_thresholds(
    patch, spark, cells, n_blocks, max_broadcast_keys, min_split_cells
):
    """Build a blocked matrix with scaled-down hot-key thresholds."""
    patch.setattr(als, "_MIN_CELLS_FOR_BROADCAST", 0)
    patch.setattr(als, "_MIN_BLOCKS_FOR_BROADCAST", 0)
    patch.setattr(als_placement, "_MIN_SHARE_CELLS", min_split_cells)
    patch.setattr(als_placement, "_WIDE_CELLS_PER_BLOCK", min_split_cells // n_blocks)
    session = spark.newSession()
    session.conf.set(als.VECTOR_BROADCAST_SETTING, str(max_broadcast_keys * KEY_BYTES))
    df = session.createDataFrame(pa.table(cells))
    return als.blocked_matrix(df, len(cells), n_blocks, "row_id", None, SETTINGS.rank)


def get_outgoing_ids(matrix, side):
    blocks = map(als_blocks.unpack, matrix.blocks[side].toArrow()["arrays"])
    return pd.Series(
        np.concatenate([block["ids"][block["outgoing"]] for block in blocks])
    )


@pytest.fixture(
    scope="module", params=[1000, 200, 100], ids=["whole", "wide", "wide and split"]
)
def matrix(request, spark, cells):
    with ExitStack() as stack:
        with pytest.MonkeyPatch.context() as patch:
            blocked = stack.enter_context(
                make_matrix_with_scaled_thresholds(
                    patch, spark, cells, 3, 30, request.param
                )
            )
        assert blocked.has_popular_keys
        assert (
            len(blocked.sides_with_split_keys)
            == {1000: 0, 200: 1, 100: 2}[request.param]
        )
        yield blocked


def test_fit_with_bounded_broadcasts_matches_reference(cells, matrix, monkeypatch):
    broadcast_calls = []
    broadcast = SparkContext.broadcast

    def spy_broadcast(sc, arrays):
        broadcast_calls.append(
            (sum(array.nbytes for array in arrays), broadcast(sc, arrays))
        )
        return broadcast_calls[-1][1]

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    expected = reference_als(cells)
    fitted = matrix.factorize(SETTINGS)
    for side, actual in fitted.vectors.items():
        rows = [(int(key), vector.tolist()) for key, vector in expected[side].items()]
        assert_rows_equal(actual, rows, tolerance=1e-4)
    users, items = (
        np.stack(cells[f"{side}_id"].map(expected[side])) for side in expected
    )
    rmse = np.mean((cells["value"] - np.sum(users * items, axis=1)) ** 2) ** 0.5
    final_loss = fitted.losses.where(f"iteration = {SETTINGS.iterations}")
    assert_rows_equal(
        final_loss["n_rows", "rmse"], [(len(cells), rmse)], tolerance=1e-4
    )
    assert len(broadcast_calls) == 2 * SETTINGS.iterations - 1
    assert all(0 < n_bytes <= 30 * KEY_BYTES for n_bytes, _ in broadcast_calls)
    assert not any(handle._jbroadcast.isValid() for _, handle in broadcast_calls)


def test_broadcast_fit_isolates_folds_and_cleans_up_files(spark, cells, matrix):
    expected = 0.0
    zero_vector = np.zeros(SETTINGS.rank)
    for fold, held_out in cells.groupby("fold"):
        users, items = reference_als(cells[cells["fold"] != fold]).values()
        for cell in held_out.itertuples():
            predicted = users.get(cell.user_id, zero_vector) @ items.get(
                cell.item_id, zero_vector
            )
            expected += (cell.value - predicted) ** 2
    shuffles = disk.list_shuffle_ids(spark)
    checkpoints = disk.list_checkpoints(spark)
    assert matrix.held_out_squares(SETTINGS, N_FOLDS) == pytest.approx(
        expected, rel=1e-5
    )
    assert (
        disk.list_shuffle_ids(spark) <= shuffles
        and disk.list_checkpoints(spark) <= checkpoints
    )


def test_resumed_broadcast_fit_matches_uninterrupted_fit(
    spark, cells, tmp_path, monkeypatch
):
    monkeypatch.setattr(als, "_ITERATIONS_PER_CHECKPOINT", 1)
    settings = replace(SETTINGS, iterations=2)
    with make_matrix_with_scaled_thresholds(
        monkeypatch, spark, cells, 3, 30, 100
    ) as matrix:
        uninterrupted = matrix.factorize(settings, str(tmp_path))
        assert (tmp_path / settings.label / "iteration-1").is_dir()
        resumed = matrix.factorize(settings, str(tmp_path))
    for side, vectors in uninterrupted.vectors.items():
        assert_rows_equal(resumed.vectors[side], to_tuples(vectors), tolerance=1e-6)
    assert_rows_equal(resumed.losses, to_tuples(uninterrupted.losses), tolerance=1e-6)


def test_vector_is_shuffled_at_most_three_times_across_many_blocks(
    spark, cells, monkeypatch
):
    with make_matrix_with_scaled_thresholds(
        monkeypatch, spark, cells, 12, 1000, 1000
    ) as matrix:
        assert [
            get_outgoing_ids(matrix, side).value_counts().max()
            for side in matrix.blocks
        ] == [3, 3]


def test_no_vector_is_shuffled_for_high_degree_item(spark, cells, monkeypatch):
    monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 200)
    monkeypatch.setattr(als_placement, "_WIDE_CELLS_PER_BLOCK", 70)
    with make_blocked_matrix(spark, cells, 3) as matrix:
        shuffled_user_ids = set(get_outgoing_ids(matrix, "user"))
    assert shuffled_user_ids == set(cells["user_id"][cells["item_id"] != HIGHEST])


def test_blocks_are_not_shuffled_after_packing(spark, cells):
    fits = als._FitGroup(SETTINGS, [0])
    with make_blocked_matrix(spark, cells, 3) as matrix:
        step = als._HalfStep(fits, 1, "user", [])
        solved = matrix._solve_blocks(matrix._first_parcels(fits), step)
        assert solved.collect()
        top_down_plan = solved._jdf.queryExecution().executedPlan().toString()
    assert top_down_plan.index("ArrowAggregatePython") < top_down_plan.index("Exchange")
