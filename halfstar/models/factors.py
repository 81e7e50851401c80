"""Latent factor model: bias effects plus the dot product of user and item factors.

The factors are learned from the bias model's residuals, so they capture only user-item
interactions.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.vectors import dot
from halfstar.models.bias import BiasModel, ColdStartStrategy, fit_genre_model
from halfstar.operators.als import (
    BlockedMatrix,
    FactorSettings,
    block_count,
    blocked_matrix,
)
from halfstar.operators.lookup import Lookup
from halfstar.session import run_in_parallel, create_small_dataframe
from halfstar.sources.storage import read_table, write_table


@dataclass(frozen=True)
class FactorModel:
    """A bias model whose user and item tables also hold ``user_factors`` and ``item_factors``.

    ``losses`` is the training loss history, as in :class:`~halfstar.operators.als.Factorization`.
    """

    biases: BiasModel
    settings: FactorSettings
    losses: DataFrame

    @property
    def users(self) -> Lookup:
        """The user lookup table: ``(user_id, user_n, user_effect, user_factors)``."""
        return self.biases.users

    @property
    def items(self) -> Lookup:
        """The item lookup table: ``(item_id, item_n, item_effect, genres_effect, item_factors)``."""
        return self.biases.items

    def predict(
        self, rows: DataFrame, cold_start_strategy: ColdStartStrategy = "null"
    ) -> DataFrame:
        """Add the bias prediction ``base`` and the full, unclipped ``pred``."""
        return self.with_entries(rows, cold_start_strategy).select(
            *rows.columns, "base", "pred"
        )

    def with_entries(
        self, rows: DataFrame, cold_start_strategy: ColdStartStrategy = "null"
    ) -> DataFrame:
        """Like :meth:`predict`, but also keep the columns of the user and item tables."""
        interaction = F.zeroifnull(
            dot("user_factors", "item_factors", self.settings.rank)
        )
        base_predictions = self.biases.predict(
            rows, cold_start_strategy
        ).withColumnRenamed("pred", "base")
        return base_predictions.withColumn("pred", F.col("base") + interaction)

    def save(self, path: str) -> None:
        """Write the mean, effects, factors, settings and losses as tables."""
        spark = self.users.frame.sparkSession
        run_in_parallel(
            spark,
            lambda: self.biases.save(path),
            lambda: save_settings(spark, self.settings, path),
            lambda: write_table(self.losses, path, "losses"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Read a model written by :meth:`save`."""
        loaders = (
            partial(load, spark, path) for load in (BiasModel.load, load_settings)
        )
        return cls(
            *run_in_parallel(spark, *loaders, lambda: read_table(spark, path, "losses"))
        )


def save_settings(spark: SparkSession, settings: FactorSettings, path: str) -> None:
    """Write the one-row table ``settings``."""
    schema = "rank INT, penalty DOUBLE, iterations INT, seed BIGINT"
    write_table(
        create_small_dataframe(spark, [astuple(settings)], schema), path, "settings"
    )


def load_settings(spark: SparkSession, path: str) -> FactorSettings:
    """Read the settings written by :func:`save_settings`."""
    return FactorSettings(**read_table(spark, path, "settings").first().asDict())


def fit_factor_model(
    ratings: DataFrame, movies: DataFrame, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Fit the item, user and genre effects, then factorize the residuals."""
    return add_factors(fit_genre_model(ratings, movies), ratings, settings)


def add_factors(
    biases: BiasModel,
    ratings: DataFrame,
    settings: FactorSettings = FactorSettings(),
    row_key: str = "row_id",
    memory: str | None = None,
) -> FactorModel:
    """Learn latent factors for every user and item of a bias model fitted on ``ratings``.

    ``row_key`` names a unique integer column used to salt hot keys.
    ``memory`` is a checkpoint directory for resuming an interrupted fit. It must not be reused
    for other residuals.
    """
    single_fold = ratings.withColumn("fold", F.lit(0))
    n_blocks = choose_num_blocks(biases, settings.rank)
    with blocked_residuals(
        biases, single_fold, n_blocks, row_key, settings.rank
    ) as matrix:
        factorization = matrix.factorize(settings, memory)

        def join_factors(side: str, table: Lookup) -> Lookup:
            key, factors_col = f"{side}_id", f"{side}_factors"
            # The factors were solved in single precision, so shuffling them as floats is lossless.
            float_factors = factorization.vectors[side].select(
                "id", F.col("factors").cast("array<float>")
            )
            joined = table.frame.join(float_factors.toDF(key, factors_col), key)
            widened = joined.withColumn(
                factors_col, F.col(factors_col).cast("array<double>")
            )
            return Lookup.materialize(widened, key)

        users, items = run_in_parallel(
            ratings.sparkSession,
            lambda: join_factors("user", biases.users),
            lambda: join_factors("item", biases.items),
        )
    biases_with_factors = replace(biases, users=users, items=items, slots=None)
    return FactorModel(biases_with_factors, settings, factorization.losses)


def choose_num_blocks(
    biases: BiasModel, values_per_key: int, concurrent_runs: int = 1
) -> int:
    """Choose the number of ALS blocks for the residuals of the model's training ratings."""
    cores = biases.users.frame.sparkSession.sparkContext.defaultParallelism
    n_keys = max(biases.users.n_rows, biases.items.n_rows)
    return block_count(cores, biases.n_rows, n_keys, values_per_key, concurrent_runs)


def blocked_residuals(
    biases: BiasModel,
    ratings: DataFrame,
    n_blocks: int,
    row_key: str,
    values_per_key: int = FactorSettings.rank,
    concurrent_runs: int = 1,
) -> AbstractContextManager[BlockedMatrix]:
    """Partition the residuals into ALS blocks. ``ratings`` must have a ``fold`` column."""
    residuals = biases.fitted_values(ratings).withColumn(
        "value", F.col("rating") - F.col("pred")
    )
    counts = biases.users.frame.unionByName(
        biases.items.frame, allowMissingColumns=True
    )
    return blocked_matrix(
        residuals,
        biases.n_rows,
        n_blocks,
        row_key,
        counts,
        values_per_key,
        concurrent_runs,
    )
