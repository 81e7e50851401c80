"""Joint fitting of user and item biases, so the result does not depend on the fit order.

Minimizes ``sum((rating - mu - u - m)^2) + lam * (sum(u^2) + sum(m^2))``. The optimal user effects
follow from the item effects, which leaves a linear system in the item effects alone. Alternating
updates converge slowly when keys have many ratings; the conjugate gradient method needs the same
two scans per iteration but far fewer iterations. No iteration shuffles the ratings. Large datasets
are partitioned into user blocks, which also avoids shuffling per-user data.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import REG_PARAM
from halfstar.models.bias import BiasModel, ResidualTotals, as_double, compute_totals
from halfstar.operators.bucketing import BucketedFacts
from halfstar.operators.gram import Block, UserBlocks, user_blocks
from halfstar.operators.lookup import Lookup
from halfstar.session import create_small_dataframe
from halfstar.sources.storage import (
    checkpoint_iteration,
    materialize_with_metrics,
    write_table,
)


@dataclass(frozen=True)
class JointFit:
    """The fitted model, its iteration count, and an upper bound on the error of any effect."""

    model: BiasModel
    iterations: int
    max_error: float
    converged: bool

    def save_report(self, folder: str) -> None:
        """Write the single-row ``convergence`` table."""
        report = create_small_dataframe(
            self.model.users.frame.sparkSession,
            [(self.iterations, self.max_error, self.converged)],
            "iterations INT, max_error DOUBLE, converged BOOLEAN",
        )
        write_table(report, folder, "convergence")


@dataclass(frozen=True)
class _RatingScans:
    """The solver's scans over the ratings, each stored as ``value`` in ``blocks`` or ``facts``."""

    totals: ResidualTotals
    lam: float
    blocks: UserBlocks | None
    facts: BucketedFacts | None

    def start(self) -> DataFrame:
        """Return the initial state ``(item_id, item_n, gap, margin)``, with item effects at 0."""
        lam, parts = self.lam, []
        if self.blocks is not None:
            schema = "item_id BIGINT, item_n BIGINT, gap DOUBLE, margin DOUBLE"
            parts.append(
                self.blocks.apply(
                    partial(_initialize_block, self.totals.mu, lam), schema
                )
            )
        if self.facts is not None:
            terms = {
                "item_n": F.lit(1),
                "gap": self._centered - F.col("user_effect"),
                "margin": lam / (F.col("user_n") + lam),
            }
            joined_df = self.facts.attach(self.totals.effects(lam))
            parts.append(joined_df.withColumns(terms).select("item_id", *terms))
        by_item = reduce(DataFrame.union, parts).groupBy("item_id")
        return by_item.agg(
            F.zeroifnull(F.sum("item_n")).alias("item_n"),
            F.sum("gap").alias("gap"),
            (lam + F.sum("margin")).alias("margin"),
        )

    def absorbed(self, items: Lookup) -> DataFrame:
        """Return ``(item_id, absorbed)``: how much of a ``direction`` step user effects offset."""
        directions, parts = items.select("direction"), []
        if self.blocks is not None:
            block_fn = partial(_compute_block_absorption, self.lam)
            parts.append(
                self.blocks.apply(
                    block_fn, "item_id BIGINT, absorbed DOUBLE", directions
                )
            )
        if self.facts is not None:
            joined_df = self.facts.attach(
                self._joined_users(directions, F.col("direction"))
            )
            parts.append(
                joined_df.select("item_id", F.col("user_effect").alias("absorbed"))
            )
        by_item = reduce(DataFrame.union, parts).groupBy("item_id")
        return by_item.agg(F.sum("absorbed").alias("absorbed"))

    def users(self, items: Lookup) -> DataFrame:
        """Return the optimal ``(user_id, user_n, user_effect)`` given each ``item_effect``."""
        effects, parts = items.select("item_effect"), []
        if self.blocks is not None:
            block_fn = partial(_fit_block_user_effects, self.totals.mu, self.lam)
            schema = "user_id BIGINT, user_n BIGINT, user_effect DOUBLE"
            parts.append(self.blocks.apply(block_fn, schema, effects))
        if self.facts is not None:
            parts.append(
                self._joined_users(effects, self._centered - F.col("item_effect")).frame
            )
        return reduce(DataFrame.union, parts)

    @property
    def _centered(self) -> Column:
        return F.col("value") - as_double(self.totals.mu)

    def _joined_users(self, items: Lookup, value: Column) -> Lookup:
        effect = (F.sum(value) / (F.count("*") + self.lam)).alias("user_effect")
        by_user = self.facts.attach(items).groupBy("user_id")
        return self.totals.table.with_frame(
            by_user.agg(F.count("*").alias("user_n"), effect)
        )


def fit_jointly(
    ratings: DataFrame,
    lam: float = REG_PARAM,
    tolerance: float = 1e-5,
    max_iterations: float = math.inf,
) -> JointFit:
    """Fit user and item biases until every effect is provably within ``tolerance`` of its optimum.

    The fit fails to converge only if it reaches ``max_iterations`` or the arithmetic overflows.
    """
    if lam <= 0:
        raise ValueError(
            "the joint fit has a unique minimum only for a positive penalty"
        )
    totals = compute_totals(ratings, "user")
    entries = ratings.select("user_id", "item_id", F.col("rating").alias("value"))
    with user_blocks(entries, totals.n_rows, totals.table.frame) as blocks:
        facts = BucketedFacts(entries) if blocks is None else blocks.hot
        return _solve_iteratively(
            _RatingScans(totals, lam, blocks, facts), tolerance, max_iterations
        )


def _solve_iteratively(
    scans: _RatingScans, tolerance: float, max_iterations: float
) -> JointFit:
    totals, lam = scans.totals, scans.lam
    residual = F.col("gap")
    direction = F.col("direction")
    diagonal = F.col("item_n") + lam

    def compute_convergence_metrics(items: Lookup) -> tuple[float, float]:
        # The system is diagonally dominant by `margin`, so max(|residual| / margin) bounds the error.
        metrics_df = items.frame.agg(
            F.sum(residual * residual / diagonal),
            F.max(F.abs(residual) / F.col("margin")),
        )
        return tuple(value or 0.0 for value in metrics_df.first())

    initial_df = scans.start().withColumns(
        {"item_effect": F.lit(0.0), "direction": residual / diagonal}
    )
    items = Lookup.materialize(initial_df, "item_id")
    residual_norm_sq, max_error = compute_convergence_metrics(items)
    iterations = 0
    while max_error > tolerance and iterations < max_iterations:
        iterations += 1
        matvec = diagonal * direction - F.col("absorbed")
        joined_df, metrics = materialize_with_metrics(
            items.frame.join(scans.absorbed(items), "item_id"),
            curvature=F.sum(direction * matvec),
        )
        step_size = residual_norm_sq / metrics["curvature"]
        updated_df = joined_df.withColumns(
            {
                "item_effect": F.col("item_effect") + step_size * direction,
                "gap": residual - step_size * matvec,
            }
        ).drop("absorbed")
        prev_residual_norm_sq = residual_norm_sq
        residual_norm_sq, max_error = compute_convergence_metrics(
            items.with_frame(updated_df)
        )
        next_direction = (
            residual / diagonal + residual_norm_sq / prev_residual_norm_sq * direction
        )
        next_state_df = updated_df.withColumn("direction", next_direction)
        items = items.with_frame(checkpoint_iteration(next_state_df, iterations))

    items = items.select("item_n", "item_effect")
    users = Lookup.materialize(scans.users(items), "user_id")
    model = BiasModel(totals.mu, float(lam), totals.n_rows, users, items)
    return JointFit(model, iterations, max_error, max_error <= tolerance)


def _user_effects(block: Block, values: np.ndarray, lam: float) -> np.ndarray:
    return np.bincount(block.users, values) / (np.bincount(block.users) + lam)


def _initialize_block(mu: float, lam: float, block: Block, items: pa.Table) -> pa.Table:
    centered = block.values - mu
    residuals = centered - _user_effects(block, centered, lam)[block.users]
    margins = lam / (np.bincount(block.users) + lam)
    return pa.table(
        {
            "item_id": items["item_id"],
            "item_n": np.bincount(block.items),
            "gap": np.bincount(block.items, residuals),
            "margin": np.bincount(block.items, margins[block.users]),
        }
    )


def _compute_block_absorption(lam: float, block: Block, items: pa.Table) -> pa.Table:
    effects = _user_effects(block, items["direction"].to_numpy()[block.items], lam)
    absorbed = np.bincount(block.items, effects[block.users])
    return pa.table({"item_id": items["item_id"], "absorbed": absorbed})


def _fit_block_user_effects(
    mu: float, lam: float, block: Block, items: pa.Table
) -> pa.Table:
    residuals = block.values - mu - items["item_effect"].to_numpy()[block.items]
    counts = np.bincount(block.users)
    effects = _user_effects(block, residuals, lam)
    return pa.table(
        {"user_id": block.user_ids, "user_n": counts, "user_effect": effects}
    )
