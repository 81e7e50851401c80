"""Resumable tuning and training that persist intermediate results to avoid recomputation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from halfstar.models.bias import BiasModel, fit_genre_model
from halfstar.models.factors import FactorModel, add_factors
from halfstar.models.store import ModelStore, ModelVersion
from halfstar.models.tuning import TuningResult, tune_factors
from halfstar.operators.als import FactorSettings
from halfstar.sources.fingerprints import fingerprint


@dataclass(frozen=True)
class ModelTrainer:
    """Tunes and trains factor models on valid ratings and their movie catalog.

    Candidate scores and training checkpoints are stored under ``root``, keyed by the input's
    fingerprint. Any job on the same input resumes from them; jobs on other inputs cannot.
    """

    ratings: DataFrame
    movies: DataFrame
    root: str
    row_key: str = "row_id"

    @cached_property
    def fingerprint(self) -> str:
        """The fingerprint of the input columns that a factor model depends on."""
        ratings = self.ratings.select(self.row_key, "user_id", "item_id", "rating")
        return fingerprint(ratings, self.movies.select("item_id", "genres"))

    @property
    def memory(self) -> str:
        """The checkpoint directory for this input."""
        return f"{self.root}/{self.fingerprint}"

    @cached_property
    def biases(self) -> BiasModel:
        """The bias model whose residuals are factorized."""
        return fit_genre_model(self.ratings, self.movies)

    def tune(self) -> TuningResult:
        """Cross-validate the default parameter grid, skipping candidates with a cached score."""
        return tune_factors(
            self.biases, self.ratings, row_key=self.row_key, memory=self.memory
        )

    def fit(self, settings: FactorSettings) -> FactorModel:
        """Train a model, resuming from the latest checkpoint for these settings, if any."""
        return add_factors(
            self.biases, self.ratings, settings, self.row_key, self.memory
        )

    def save_in(
        self, store: ModelStore, settings: FactorSettings, step: str = "trained"
    ) -> ModelVersion:
        """Return the stored version for this input and these settings, training it if needed."""
        return store.add_trained(
            step, self.fingerprint, settings, lambda: self.fit(settings)
        )
