"""Grid search for the factor model's rank and penalty, cross-validated on the bias residuals."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import (
    FACTOR_REG_PARAMS,
    FACTOR_RANKS,
    N_FOLDS,
    SEED,
    TRAINING_ITERATIONS,
    TUNING_ITERATIONS,
)
from halfstar.functions.chance import seeded_hash
from halfstar.models.bias import BiasModel
from halfstar.models.factors import blocked_residuals, choose_num_blocks, save_settings
from halfstar.operators.als import BlockedMatrix, FactorSettings, folds_per_run
from halfstar.session import run_in_parallel, create_small_dataframe
from halfstar.sources.storage import (
    exists,
    read_text,
    write_text_atomically,
    write_table,
)

_SCORES = "rank INT, setting STRING, n_rows BIGINT, rmse_zero DOUBLE, cv_rmse DOUBLE, is_best BOOLEAN"


@dataclass(frozen=True)
class TuningResult:
    """One row of ``scores`` per candidate, and the best settings for the final training run."""

    scores: DataFrame
    best: FactorSettings

    def save(self, folder: str) -> DataFrame:
        """Write the ``settings`` and ``scores`` tables, and return the stored scores."""
        save_settings(self.scores.sparkSession, self.best, folder)
        return write_table(self.scores.coalesce(1), folder, "scores")


class _SquaredErrors(NamedTuple):
    """Sums of squared held-out errors for a candidate and for a baseline that always predicts 0."""

    held_out: float
    of_zero: float


def tune_factors(
    biases: BiasModel,
    ratings: DataFrame,
    ranks: Sequence[int] = FACTOR_RANKS,
    penalties: Sequence[float] = FACTOR_REG_PARAMS,
    folds: int = N_FOLDS,
    seed: int = SEED,
    row_key: str = "row_id",
    memory: str | None = None,
) -> TuningResult:
    """Cross-validate every combination of rank and penalty on the same seeded random folds.

    ``cv_rmse`` covers every row exactly once, predicting 0 when its user or item is missing from
    the training folds. ``rmse_zero`` is the baseline RMSE of always predicting 0.

    ``memory`` is a checkpoint directory and must be specific to these residuals. Each score is
    saved there as soon as it is computed, so a resumed, repeated or extended search fits only
    unscored candidates.
    """
    spark = ratings.sparkSession
    candidates = [
        FactorSettings(rank, penalty, TUNING_ITERATIONS, seed)
        for rank, penalty in product(ranks, penalties)
    ]
    folds_df = ratings.withColumn(
        "fold", F.pmod(seeded_hash(row_key, "folds", seed), F.lit(folds))
    )
    fold_batch_size = folds_per_run(biases.n_rows, folds)
    n_runs = len(candidates) * folds // fold_batch_size

    def get_num_blocks(settings: FactorSettings) -> int:
        return choose_num_blocks(biases, settings.rank * fold_batch_size, n_runs)

    def get_score_path(settings: FactorSettings) -> str:
        return f"{memory}/{settings.label}/{folds}-folds-{settings.iterations}-iterations.json"

    def evaluate(
        matrix: BlockedMatrix, settings: FactorSettings
    ) -> tuple[FactorSettings, _SquaredErrors]:
        errors = _SquaredErrors(
            matrix.held_out_squares(settings, folds), matrix.sum_of_squares
        )
        if memory:
            write_text_atomically(
                spark, get_score_path(settings), json.dumps(errors._asdict())
            )
        return settings, errors

    squared_errors = {
        settings: _SquaredErrors(
            **json.loads(read_text(spark, get_score_path(settings)))
        )
        for settings in candidates
        if memory and exists(spark, get_score_path(settings))
    }
    # Higher ranks may need smaller blocks. Candidates with the same block count share a matrix.
    unscored = [settings for settings in candidates if settings not in squared_errors]
    for n_blocks, group in groupby(unscored, get_num_blocks):
        batch = list(group)
        vector_size = max(settings.rank for settings in batch) * fold_batch_size
        with blocked_residuals(
            biases, folds_df, n_blocks, row_key, vector_size, n_runs
        ) as matrix:
            squared_errors.update(
                run_in_parallel(spark, *(partial(evaluate, matrix, c) for c in batch))
            )

    def compute_rmse(sse: float) -> float | None:
        return math.sqrt(sse / biases.n_rows) if biases.n_rows else None

    best = min(candidates, key=lambda settings: squared_errors[settings].held_out)
    baseline = (biases.n_rows, compute_rmse(squared_errors[best].of_zero))
    scores = [
        (
            c.rank,
            c.description,
            *baseline,
            compute_rmse(squared_errors[c].held_out),
            c is best,
        )
        for c in candidates
    ]
    training_settings = replace(best, iterations=TRAINING_ITERATIONS)
    return TuningResult(
        create_small_dataframe(spark, scores, _SCORES), training_settings
    )
