"""Tests for saved factor models: immutable versions, lineage, serving and rollback."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from halfstar import cli
from halfstar.models.factors import FactorModel
from halfstar.models.store import ModelIntegrityError, ModelStore
from halfstar.models.training import ModelTrainer
from halfstar.operators.als import FactorSettings
from halfstar.operators.entities import filter_valid_ratings
from halfstar.plans import saved_models
from halfstar.queries import factorization
from halfstar.session import create_small_dataframe
from halfstar.sources.fingerprints import fingerprint
from halfstar.sources.named_tables import TABLE_PREFIX_SETTING
from halfstar.sources.storage import (
    JOB_FOLDER_SETTING,
    mark_complete,
    read_table,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples
from tests.samples import write_tables

FAST_SETTINGS = FactorSettings(rank=2, iterations=1)


@pytest.fixture(scope="module")
def model(awkward, tmp_path_factory):
    fits_dir = str(tmp_path_factory.mktemp("fits"))
    return ModelTrainer(
        filter_valid_ratings(awkward.ratings), awkward.movies, fits_dir
    ).fit(FAST_SETTINGS)


@pytest.fixture
def store(spark, model, tmp_path):
    """A store whose only version, ``trained``, is live."""
    store = ModelStore(spark, str(tmp_path / "my [models]"))
    store.set_live(
        store.add_trained("trained", "some input", FAST_SETTINGS, lambda: model).name
    )
    return store


def make_session(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def interrupt(*_):
    raise InterruptedError


def test_fingerprint_ignores_row_order_but_detects_values_duplicates_and_null_positions(
    spark,
):
    def hash_rows(*rows):
        return fingerprint(
            create_small_dataframe(spark, rows, "a BIGINT, b BIGINT").repartition(3)
        )

    assert hash_rows((1, 2), (3, None)) == hash_rows((3, None), (1, 2))
    hashes = [
        hash_rows(),
        hash_rows((1, 2)),
        hash_rows((2, 1)),
        hash_rows((1, 2), (1, 2)),
        hash_rows((1, None)),
        hash_rows((None, 1)),
    ]
    assert len({*hashes, hash_rows((3, 4), (3, 4))}) == 7


def test_same_input_reuses_version_and_new_input_adds_version(store, model):
    first = store.live
    assert store.add_trained("trained", "some input", FAST_SETTINGS, interrupt) == first
    second = store.add_trained("trained", "other input", FAST_SETTINGS, lambda: model)
    assert store.versions() == [first, second] and store.live == first
    assert_rows_equal(
        store.history()["version", "is_live"], [("trained", True), ("trained-2", False)]
    )
    assert ModelStore.locate(store.spark, store.path("trained-2")) == (store, second)
    with pytest.raises(LookupError, match="no version streamed"):
        store.set_live("streamed")


def test_partially_saved_version_is_ignored(store, model, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("halfstar.models.factors.save_settings", interrupt)
        store.add_copy("copied", replace(model, biases=replace(model.biases, mu=0.0)))
    assert [version.name for version in store.versions()] == ["trained"]
    assert store.load(store.add_copy("copied", model).name).biases.mu == model.biases.mu


@pytest.mark.parametrize(
    "damage",
    [
        Path.unlink,
        lambda file: file.write_bytes(b""),
        lambda file: shutil.copy(file, file.with_name("stray.parquet")),
        lambda file: shutil.copytree(file.parent, file.parent.with_name("v2")),
    ],
    ids=["lost", "emptied", "doubled", "replaced"],
)
def test_corrupted_version_is_rejected_and_can_be_rebuilt(store, model, damage):
    damage(next(Path(store.path("trained"), "users", "v1").glob("*.parquet")))
    for operation in (store.load, store.set_live):
        with pytest.raises(ModelIntegrityError, match="changed since it was saved"):
            operation("trained")
    store.set_live(
        store.add_trained("trained", "some input", FAST_SETTINGS, lambda: model).name
    )
    history = store.history()["version", "is_live", "is_intact"]
    assert_rows_equal(history, [("trained", False, False), ("trained-2", True, True)])


def test_store_stays_intact_when_copied_without_checksum_files(store, model, tmp_path):
    backup_dir = shutil.copytree(
        store.folder, tmp_path / "backup", ignore=shutil.ignore_patterns(".*")
    )
    restored = ModelStore(store.spark, f"{backup_dir.as_uri()}/").load("trained")
    assert_rows_equal(restored.users.frame, to_tuples(model.users.frame), tolerance=0)


def test_cli_lists_versions_and_sets_live_version(store, model, capsys):
    store.add_copy("copied", model)
    cli.main(["versions", store.folder, "--set-live", "copied"])
    assert store.live.name == "copied" and "trained" in capsys.readouterr().out


def test_model_trained_on_other_ratings_is_rejected_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved_models, "tuned_settings", lambda _: FAST_SETTINGS)
    ratings = [(0, 1, 1, 4.0, 0), (1, 2, 2, 2.0, 0)]
    initial_dir = write_tables(
        tmp_path / "first", ratings=ratings[:1], probe_ratings=ratings
    )
    extended_dir = write_tables(
        tmp_path / "grown", ratings=ratings, probe_ratings=ratings
    )
    job_conf = {JOB_FOLDER_SETTING: tmp_path / "job"}
    store_dir = tmp_path / "job" / "factor-model"

    def count_scored(folder, model_path=None):
        session = make_session(
            spark,
            job_conf | ({saved_models.MODEL_SETTING: model_path} if model_path else {}),
        )
        return factorization.final_validation(session, folder).first().n_scored

    assert count_scored(initial_dir) == 1
    with pytest.raises(saved_models.ModelInputMismatchError, match="other ratings"):
        count_scored(extended_dir)
    assert count_scored(extended_dir, model_path=store_dir) == 1

    factorization.mf_train(make_session(spark, job_conf), extended_dir)
    assert count_scored(extended_dir) == 2
    assert (
        count_scored(extended_dir, model_path=store_dir / "versions" / "trained") == 1
    )

    FactorModel.load(spark, f"{store_dir}/versions/trained").save(f"{tmp_path}/stage")
    mark_complete(spark, f"{tmp_path}/stage")
    assert (
        count_scored(extended_dir, model_path=tmp_path / "stage") == 1
        and count_scored(extended_dir) == 2
    )


def test_version_history_has_three_versions_and_is_idempotent(
    spark, medium_folder, tmp_path
):
    session = make_session(
        spark, {JOB_FOLDER_SETTING: tmp_path, TABLE_PREFIX_SETTING: "history_"}
    )
    history = factorization.mf_version_history(session, medium_folder)
    sizes = history.drop("rmse_effects", "rmse")
    assert_matches_sql(sizes, factorization.VERSION_SIZES_SQL, medium_folder)
    assert all(row.rmse < 0.97 * row.rmse_effects for row in history.collect())
    live_metrics_sql = "SELECT count(*), sqrt(avg(pow(pred - rating, 2))) FROM history_live_predictions"
    assert_rows_equal(
        session.sql(live_metrics_sql),
        to_tuples(history.filter("is_live")["n_scored", "rmse"]),
    )

    mtimes_before = get_file_mtimes(tmp_path / "model-history" / "versions")
    assert_rows_equal(
        factorization.mf_version_history(session, medium_folder), to_tuples(history)
    )
    assert get_file_mtimes(tmp_path / "model-history" / "versions") == mtimes_before


def test_version_history_counts_match_sql_on_edge_cases(
    shuffling_spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(saved_models, "tuned_settings", lambda _: FAST_SETTINGS)
    history = factorization.mf_version_history(shuffling_spark, awkward_folder)
    sizes = history.drop("rmse_effects", "rmse")
    assert_matches_sql(sizes, factorization.VERSION_SIZES_SQL, awkward_folder)
