"""Test blocked alternating least squares against a reference that solves one key at a time."""

from contextlib import ExitStack
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from halfstar.models.bias import fit_biases
from halfstar.operators import als, als_blocks, als_placement
from halfstar.operators.entities import filter_valid_ratings
from halfstar.sources.tables import Tables
from tests import disk
from tests.comparison import assert_rows_equal, to_tuples
from tests.samples import HIGHEST, LOWEST

SETTINGS = als.FactorSettings(rank=4, penalty=0.1, iterations=3)
N_FOLDS = 3


@pytest.fixture(scope="module")
def cells():
    """Build cells with a hot user, a hot item, duplicates of that pair, rare keys and extreme IDs."""
    rng = np.random.default_rng(4)
    users = np.concatenate([[LOWEST] * 300, rng.integers(-9, 50, 590), range(100, 110)])
    items = rng.permutation(
        [HIGHEST] * 300 + [*rng.integers(0, 30, 595), *range(90, 95)]
    )
    pdf = pd.DataFrame({"row_id": range(900), "user_id": users, "item_id": items})
    pdf["value"], pdf["fold"] = rng.normal(size=900), rng.integers(N_FOLDS, size=900)
    for side in ("user", "item"):
        pdf[f"{side}_n"] = pdf.groupby(f"{side}_id")["value"].transform("size")
    return pdf


def make_blocked_matrix(spark, cells, n_blocks):
    df = spark.createDataFrame(pa.table(cells))
    return als.blocked_matrix(df, len(cells), n_blocks, "row_id")


def reference_als(cells, iterations=SETTINGS.iterations):
    ids = cells["item_id"].unique()
    initial_vectors = als_blocks.random_vectors(ids, 1, SETTINGS.rank, SETTINGS.seed)
    vectors = {"user": {}, "item": dict(zip(ids, initial_vectors[:, 0], strict=True))}
    for side, other_side in [("user", "item"), ("item", "user")] * iterations:
        for key, rows in cells.groupby(f"{side}_id"):
            x = np.array(
                [
                    vectors[other_side][partner_id]
                    for partner_id in rows[f"{other_side}_id"]
                ]
            )
            gram = x.T @ x + SETTINGS.penalty * len(x) * np.eye(SETTINGS.rank)
            vectors[side][key] = np.linalg.solve(gram, x.T @ rows["value"])
    return vectors


@pytest.fixture(
    scope="module", params=[*product([1, 5, 40], ["whole", "split"]), (20, "wide")]
)
def matrix(request, spark, cells):
    """Yield a blocked matrix with hot keys unsplit, split or partitioned by partner key."""
    n_blocks, hot_key_strategy = request.param
    split_hot_keys = hot_key_strategy != "whole"
    with ExitStack() as stack:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                als_placement, "_MIN_SHARE_CELLS", 1 if split_hot_keys else len(cells)
            )
            if hot_key_strategy == "wide":
                patch.setattr(als_placement, "_WIDE_CELLS_PER_BLOCK", 1)
                patch.setattr(als_placement, "_MIN_SHARE_CELLS", 100)
            blocked = stack.enter_context(make_blocked_matrix(spark, cells, n_blocks))
        assert blocked.sides_with_split_keys == (
            {"user", "item"} if split_hot_keys else set()
        )
        yield blocked


def test_vectors_are_independent_of_block_count_and_key_splitting(cells, matrix):
    expected = reference_als(cells)
    fitted = matrix.factorize(SETTINGS)
    for side, actual in fitted.vectors.items():
        rows = [(int(key), vector.tolist()) for key, vector in expected[side].items()]
        assert_rows_equal(actual, rows, tolerance=1e-4)

    losses = []
    for iteration in range(1, SETTINGS.iterations + 1):
        users, items = (
            np.array([vectors[key] for key in cells[f"{side}_id"]])
            for side, vectors in reference_als(cells, iteration).items()
        )
        mse = np.mean((cells["value"] - np.sum(users * items, axis=1)) ** 2)
        mean_squared_norm = np.mean(np.sum(users**2 + items**2, axis=1))
        losses.append(
            (
                iteration,
                len(cells),
                mse**0.5,
                mse + SETTINGS.penalty * mean_squared_norm,
            )
        )
    assert_rows_equal(fitted.losses, losses, tolerance=1e-4)


@pytest.mark.parametrize(("n_blocks_later", "tolerance"), [(3, 0), (2, 1e-3)])
def test_resumed_fit_matches_uninterrupted_fit(
    spark, cells, tmp_path, monkeypatch, n_blocks_later, tolerance
):
    settings = replace(SETTINGS, iterations=6)
    started_iterations = []
    iterate = als.BlockedMatrix._iterate

    def interrupt_once(matrix, messages, fits, iteration, *args):
        started_iterations.append(iteration)
        if started_iterations == [1, 2, 3, 4, 5, 6] * 2:
            raise InterruptedError
        return iterate(matrix, messages, fits, iteration, *args)

    monkeypatch.setattr(als, "_ITERATIONS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(als.BlockedMatrix, "_iterate", interrupt_once)
    with make_blocked_matrix(spark, cells, 3) as matrix:
        uninterrupted = matrix.factorize(settings)
        with pytest.raises(InterruptedError):
            matrix.factorize(settings, str(tmp_path))
    if n_blocks_later != 3:
        monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 1)
    with make_blocked_matrix(spark, cells, n_blocks_later) as matrix:
        resumed = matrix.factorize(settings, str(tmp_path))

    assert started_iterations[12:] == [5, 6]
    for side, vectors in uninterrupted.vectors.items():
        assert_rows_equal(resumed.vectors[side], to_tuples(vectors), tolerance)
    assert_rows_equal(resumed.losses, to_tuples(uninterrupted.losses), tolerance=1e-5)


def test_large_fit_retains_files_for_only_one_iteration(spark, cells, monkeypatch):
    settings = replace(SETTINGS, iterations=4)
    file_counts = []
    iterate = als.BlockedMatrix._iterate

    def spy_iterate(*args):
        new_files = (
            disk.list_shuffle_ids(spark) - shuffles,
            disk.list_checkpoints(spark) - checkpoints,
        )
        file_counts.append(tuple(map(len, new_files)))
        return iterate(*args)

    with make_blocked_matrix(spark, cells, 2) as matrix:
        baseline = matrix.factorize(settings)
        monkeypatch.setattr(als, "_MAX_SHUFFLE_BYTES", 1)
        monkeypatch.setattr(als.BlockedMatrix, "_iterate", spy_iterate)
        shuffles = disk.list_shuffle_ids(spark)
        checkpoints = disk.list_checkpoints(spark)
        stepwise = matrix.factorize(settings)
    assert file_counts == [(0, 0), (0, 1), (0, 1), (0, 1)]
    for side, vectors in baseline.vectors.items():
        assert_rows_equal(stepwise.vectors[side], to_tuples(vectors), tolerance=0)
    assert_rows_equal(stepwise.losses, to_tuples(baseline.losses))


def test_partitioning_high_degree_keys_by_partner_shuffles_fewer_vectors(
    spark, medium_folder, monkeypatch
):
    """The thresholds for split and high-degree keys are scaled down to match the test data."""
    ratings = filter_valid_ratings(Tables(spark, medium_folder).ratings)
    cells = (
        fit_biases(ratings)
        .with_effects(ratings)
        .selectExpr("*", "rating AS value", "0 AS fold")
    )
    monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 250)

    def measure_replication_and_max_partition_size():
        assignments = als_placement.assign_partitions(
            cells, ratings.count(), 141, "row_id"
        ).toPandas()
        return (
            len(assignments.drop_duplicates(["pile", "partner_id"])),
            assignments.pile.value_counts().max(),
        )

    by_hash = measure_replication_and_max_partition_size()
    monkeypatch.setattr(als_placement, "_WIDE_CELLS_PER_BLOCK", 2)
    by_degree = measure_replication_and_max_partition_size()
    assert by_degree[0] < 0.9 * by_hash[0] and by_degree[1] < 1.05 * by_hash[1]


def test_folds_are_scored_by_separate_fits(cells, matrix):
    expected = 0.0
    zero_vector = np.zeros(SETTINGS.rank)
    for fold, held_out in cells.groupby("fold"):
        users, items = reference_als(cells[cells["fold"] != fold]).values()
        for cell in held_out.itertuples():
            predicted = users.get(cell.user_id, zero_vector) @ items.get(
                cell.item_id, zero_vector
            )
            expected += (cell.value - predicted) ** 2
    assert matrix.held_out_squares(SETTINGS, N_FOLDS) == pytest.approx(
        expected, rel=1e-5
    )
    assert matrix.sum_of_squares == pytest.approx(
        (cells["value"] ** 2).sum(), rel=1e-12
    )


def test_large_matrix_is_scored_per_fold_and_cleans_up_files(spark, cells, monkeypatch):
    folds_per_run = []
    initial_messages = als.BlockedMatrix._first_parcels

    def spy_initial_messages(matrix, fits):
        folds_per_run.append(list(fits.held_out))
        return initial_messages(matrix, fits)

    with make_blocked_matrix(spark, cells, 2) as matrix:
        joint_sse = matrix.held_out_squares(SETTINGS, N_FOLDS)
        monkeypatch.setattr(als, "_MAX_CELLS_FOR_JOINT_FOLDS", len(cells) - 1)
        monkeypatch.setattr(als, "_MAX_SHUFFLE_BYTES", 1)
        monkeypatch.setattr(als.BlockedMatrix, "_first_parcels", spy_initial_messages)
        shuffles = disk.list_shuffle_ids(spark)
        checkpoints = disk.list_checkpoints(spark)
        assert matrix.held_out_squares(SETTINGS, N_FOLDS) == pytest.approx(
            joint_sse, rel=1e-12
        )
        assert (
            disk.list_shuffle_ids(spark) <= shuffles
            and disk.list_checkpoints(spark) <= checkpoints
        )
    assert sorted(folds_per_run) == [[0], [1], [2]]


def test_hot_keys_are_balanced_across_blocks_and_cache_is_released(
    spark, cells, monkeypatch
):
    monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 1)
    with make_blocked_matrix(spark, cells, 10) as matrix:
        for blocks in matrix.blocks.values():
            unpacked_blocks = map(als_blocks.unpack, blocks.toArrow()["arrays"])
            sizes = [np.count_nonzero(block["targets"]) for block in unpacked_blocks]
            assert sum(sizes) == len(cells) and max(sizes) < len(cells) / 5
    assert not any(blocks.is_cached for blocks in matrix.blocks.values())


def test_checkpointed_blocks_are_deleted_on_context_exit(spark, cells):
    checkpoints = disk.list_checkpoints(spark)
    with make_blocked_matrix(spark, cells, 2) as matrix:
        matrix.held_out_squares(replace(SETTINGS, iterations=1), N_FOLDS)
        assert len(disk.list_checkpoints(spark) - checkpoints) == 1
    assert disk.list_checkpoints(spark) <= checkpoints


def test_only_split_key_moments_are_shuffled_to_relays(spark, cells, monkeypatch):
    relay, (n_rows, n_moments) = als._relay, (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def spy_relay(step, batches):
        batches = list(batches)
        n_rows.add(sum(map(len, batches)))
        n_moments.add(sum(len(batch["moments"].drop_null()) for batch in batches))
        return relay(step, batches)

    monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 1)
    monkeypatch.setattr(als, "_relay", spy_relay)
    with make_blocked_matrix(spark, cells, 3) as matrix:
        shuffles = disk.list_shuffle_ids(spark)
        checkpoints = disk.list_checkpoints(spark)
        matrix.held_out_squares(SETTINGS, N_FOLDS)
        assert (
            disk.list_shuffle_ids(spark) <= shuffles
            and disk.list_checkpoints(spark) <= checkpoints
        )
    assert n_rows.value == n_moments.value > 0


def test_long_fit_retains_only_final_checkpoint(spark, cells, tmp_path, monkeypatch):
    monkeypatch.setattr(als, "_ITERATIONS_PER_CHECKPOINT", 1)
    with make_blocked_matrix(spark, cells, 2) as matrix:
        checkpoints = disk.list_checkpoints(spark)
        fitted = matrix.factorize(SETTINGS, str(tmp_path))
        assert len(disk.list_checkpoints(spark) - checkpoints) == 1
    assert fitted.losses.count() == SETTINGS.iterations
    assert fitted.vectors["user"].count() == cells["user_id"].nunique()


def test_cells_with_extreme_ids_round_trip_across_multiple_bundles(
    spark, cells, monkeypatch
):
    monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 1)
    monkeypatch.setattr(als, "_CELLS_BUNDLED_AT_ONCE", 500)
    df = spark.createDataFrame(pa.table(cells))
    assignments = als_placement.assign_partitions(df, len(cells), 3, "row_id").toArrow()
    bundles = pa.Table.from_batches(
        als._bundle_cells(assignments.to_batches(70))
    ).sort_by("pile")
    actual = als_blocks.unbundle(bundles["cells"])
    assert len(bundles) == 4 * 6
    assert actual == assignments.sort_by("pile").select(actual.schema.names).cast(
        actual.schema
    )


def test_messages_respect_size_limit_and_preserve_vectors(spark, cells, monkeypatch):
    monkeypatch.setattr(als, "_MAX_PARCEL_BYTES", 50)
    with make_blocked_matrix(spark, cells, 2) as matrix:
        block = als_blocks.unpack(matrix.blocks["user"].toArrow()["arrays"][0])
    vectors = als_blocks.random_vectors(block["ids"], 1, SETTINGS.rank, SETTINGS.seed)
    messages = als._build_vector_messages(block, vectors)[::-1]
    fits = als._FitGroup(SETTINGS, [0])
    assert max(map(len, messages["vectors"].to_pylist())) <= 50
    for receiver in range(2):
        received = messages.filter(messages["block"].to_numpy() == receiver)
        expected = vectors[block["outgoing"][block["receivers"] == receiver]]
        assert np.array_equal(
            als._gather_partner_vectors(block, received, fits), expected
        )


def test_block_size_stays_bounded_as_data_grows():
    assert als.block_count(8, 0, 0, 10) == 1
    assert als.block_count(8, 10**7, 10**5, 150) == 8
    n_blocks = als.block_count(4000, 10**12, 10**10, 150)
    assert 10**12 / n_blocks * 150 * 4 <= 2**28


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        als.FactorSettings(penalty=0)
