"""Locate models and settings saved by earlier runs, so that jobs can share them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import BiasModel
from halfstar.models.factors import FactorModel, load_settings
from halfstar.models.store import ModelStore, ModelVersion
from halfstar.models.training import ModelTrainer
from halfstar.operators.als import FactorSettings
from halfstar.operators.entities import filter_valid_ratings
from halfstar.sources.storage import (
    JOB_FOLDER_SETTING,
    current_version_path,
    is_complete,
    job_folder,
    mark_complete,
    next_version_path,
)
from halfstar.sources.tables import Tables

MODEL_SETTING = "spark.halfstar.model"
TUNING_SETTING = "spark.halfstar.tuning"


class ModelInputMismatchError(ValueError):
    """Raised when a saved model was not fitted on the current input data."""


def save_atomically(
    spark: SparkSession, folder: str, save: Callable[[str], None]
) -> str:
    """Write the next ``model`` version with ``save``. Readers see it only once it is complete."""
    path = next_version_path(spark, folder, "model")
    save(path)
    mark_complete(spark, path)
    return path


def load_or_fit_bias_model(
    spark: SparkSession, folder: str, fit: Callable[[], BiasModel]
) -> BiasModel:
    """Load the job's bias model, fitting and saving it only on the first run."""
    path = current_version_path(spark, folder, "model") or save_atomically(
        spark, folder, fit().save
    )
    return BiasModel.load(spark, path)


def tuning_folder(spark: SparkSession) -> str:
    """Return the tuning path from ``spark.halfstar.tuning``, or the default in the job folder."""
    return spark.conf.get(TUNING_SETTING, None) or job_folder(spark, "tuning")


def model_folder(spark: SparkSession) -> str:
    """Return the model path from ``spark.halfstar.model``, or the default in the job folder."""
    return spark.conf.get(MODEL_SETTING, None) or job_folder(spark, "factor-model")


def create_trainer(tables: Tables) -> ModelTrainer:
    """Create a trainer for the rating log. Trainers in the same job folder share cached fits."""
    return ModelTrainer(
        filter_valid_ratings(tables.ratings),
        tables.movies,
        job_folder(tables.spark, "fits"),
    )


def tuned_settings(spark: SparkSession) -> FactorSettings:
    """Return the tuned settings, or the defaults if there are none.

    An explicitly configured tuning folder must contain settings.
    """
    if configured_folder := spark.conf.get(TUNING_SETTING, None):
        return load_settings(spark, configured_folder)
    if spark.conf.get(JOB_FOLDER_SETTING, None):
        if current_version_path(spark, tuning_folder(spark), "settings"):
            return load_settings(spark, tuning_folder(spark))
    return FactorSettings()


def train_live_model(tables: Tables) -> FactorModel:
    """Train a model on the current ratings and promote it to live in :func:`model_folder`.

    Earlier versions are retained. A version with the same input and settings is reused.
    """
    store, _ = _open_store(tables.spark)
    version = create_trainer(tables).save_in(store, tuned_settings(tables.spark))
    store.set_live(version.name)
    return store.load(version.name)


def resolve_model_version(tables: Tables) -> tuple[ModelStore, ModelVersion]:
    """Return the store and pinned or live version for :func:`model_folder`, training if needed."""
    (store, version), trainer = _open_store(tables.spark), create_trainer(tables)
    if version is None:
        version = trainer.save_in(store, tuned_settings(tables.spark))
        store.set_live(version.name)
    elif not tables.spark.conf.get(MODEL_SETTING, None):
        validate_training_input(store, version, trainer)
    return store, version


def factor_model(tables: Tables) -> FactorModel:
    """Load the model selected by :func:`resolve_model_version`."""
    store, version = resolve_model_version(tables)
    return store.load(version.name)


def rated_pairs(tables: Tables, store: ModelStore, version: ModelVersion) -> DataFrame:
    """Return ``(user_id, item_id)`` for valid ratings and the events ``version`` was trained on."""
    events = store.learned_events(version.name).frame
    return filter_valid_ratings(tables.ratings)["user_id", "item_id"].union(
        events["user_id", "item_id"]
    )


def validate_training_input(
    store: ModelStore, version: ModelVersion, trainer: ModelTrainer
) -> None:
    """Refuse a version that goes back to other ratings or genres than those at hand."""
    if version.training_input != trainer.fingerprint:
        raise ModelInputMismatchError(
            f"{store.path(version.name)} was fitted on other ratings or genres. Train a new model, "
            f"choose another job folder, or name this model in --model ({MODEL_SETTING})"
        )


def _open_store(spark: SparkSession) -> tuple[ModelStore, ModelVersion | None]:
    """Open the model store and return it with the selected version, if any.

    A complete standalone model, such as one from a study, is copied into the job folder's store.
    """
    folder = model_folder(spark)
    if not is_complete(spark, folder):
        return ModelStore.locate(spark, folder)
    store = ModelStore(spark, job_folder(spark, "factor-model"))
    return store, store.add_copy("imported", FactorModel.load(spark, folder))
