"""Resample sources to target token counts using entropy balancing (Hainmueller, 2012).

Among all sampling rates that satisfy the token constraints, the mix uses those that minimize the
relative entropy to sampling every token once. They have the form
``exp(source_tilt + dot(slopes, features))``, capped at a maximum rate. Tilts and slopes are found by
minimizing the convex dual with Newton's method. Tilts are kept in a DataFrame, so the solver scales
to any number of sources.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import alias_columns, unwrap_rows, wrap_rows
from halfstar.operators.lookup import Lookup, attach, materialize_and_coalesce
from halfstar.operators.ordering import top_k
from halfstar.sources.storage import checkpoint_iteration, materialize_with_metrics

_TOLERANCE = 1e-6
_MAX_EVALUATIONS = 100
# Bits resolved per radix selection pass when finding the priority cutoff for an extra copy.
_DIGIT_BITS = 12
_PRIORITY_BITS = 3 * _DIGIT_BITS


@dataclass(frozen=True)
class MomentConstraint:
    """A constraint on a feature's token-weighted mean in the mix. Nulls are treated as 0.

    ``MomentConstraint(F.col("lang") == "en", 0.5)`` requires half of all tokens to be English.
    """

    feature: Column
    mean: float


def allocate_budget(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame with ``source_size`` and ``weight``.

    The ``budget`` tokens are allocated in proportion to weight. Each target is capped at
    ``max_rate`` times the source's size, and the excess is redistributed by weight among the other
    sources until none exceeds its cap.
    """
    cap = F.col("source_size") * float(max_rate)
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= cap
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(F.col("weight") * tokens_per_weight, cap)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def plan_mix(
    docs: DataFrame,
    size: Column,
    targets: DataFrame | Callable[[DataFrame], DataFrame],
    max_rate: float,
    moments: Sequence[MomentConstraint] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling ``rate``, integer number of ``copies`` and source ``target``.

    ``size`` is the document's token count, with null treated as 0. ``targets`` has one row per
    ``source`` with its ``target`` token count. If targets depend on the sizes, pass a function that
    takes a DataFrame of per-document ``source`` and ``size``, so sizes are computed only once.

    A null source is treated as a regular source. Sources with no target or no tokens get no copies,
    and sources with an unreachable target are sampled at ``max_rate``. Infeasible moment constraints
    raise ``ValueError``. The three output columns overwrite existing columns of the same name.
    Empty input yields empty output.

    Rates are rounded up or down so that each source is within half a document of its target. The
    random draw depends only on ``doc_id`` and ``seed``. Rows with a duplicate or null id are all
    counted, and are rounded together as a single document.
    """
    features = {
        f"x{index}": F.coalesce(moment.feature.cast("double"), F.lit(0.0)) - moment.mean
        for index, moment in enumerate(moments)
    }
    wrapped = wrap_rows(
        docs,
        source=F.col("source"),
        size=F.coalesce(size, F.lit(0)).cast("bigint"),
        chance=(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5)
        / 2**52,
        **features,
    )
    doc_stats = materialize_and_coalesce(wrapped.drop("row"))
    token_count = F.sum("size").alias("tokens")
    cells = materialize_and_coalesce(
        doc_stats.groupBy("source", *features).agg(token_count)
    )
    targets_df = (
        targets
        if isinstance(targets, DataFrame)
        else targets(doc_stats.select("source", "size"))
    )
    sources, rate = _DualProblem(cells, list(features), max_rate).minimize(targets_df)

    base_copies = F.floor(rate)
    quotas = (
        attach(cells, sources, null_safe=True)
        .groupBy("source")
        .agg((F.max("target") - F.sum(base_copies * F.col("tokens"))).alias("quota"))
    )
    priority = _pareto_priority(rate - base_copies)
    candidates = attach(doc_stats, sources, null_safe=True).select(
        "source", "size", priority
    )
    plan = attach(
        wrapped,
        sources,
        _find_priority_cutoffs(candidates, quotas),
        null_safe=True,
        skewed_like=doc_stats,
    )
    extra_copy = F.when(priority <= F.col("cutoff"), 1).otherwise(0)
    return unwrap_rows(
        plan, target=F.col("target"), rate=rate, copies=base_copies + extra_copy
    )


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    sampled = plan.filter(F.col("copies") > 0)
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


@dataclass(frozen=True)
class _DualPoint:
    """The dual objective evaluated at given tilts and slopes, with the Newton step for the slopes."""

    sources: Lookup
    slopes: np.ndarray
    value: float
    violation: float
    slope_step: np.ndarray


@dataclass(frozen=True)
class _DualProblem:
    """The dual problem over ``cells``, the token counts grouped by source and feature values."""

    cells: DataFrame
    features: list[str]
    max_rate: float

    def minimize(self, targets: DataFrame) -> tuple[Lookup, Column]:
        """Solve the dual and return the source tilts and a rate expression for rows joined to them."""
        best = self._evaluate(self._untilted(targets), np.zeros(len(self.features)), 1)
        step_size = 1.0
        for iteration in range(2, _MAX_EVALUATIONS):
            if best.violation <= _TOLERANCE:
                return best.sources.select("target", "pinned", "tilt"), self._rate(
                    best.slopes
                )
            trial = self._evaluate(*self._advance(best, step_size), iteration)
            if trial.value <= best.value + 1e-12 * abs(best.value):
                best, step_size = trial, 1.0
            else:
                step_size /= 2
        raise ValueError(
            f"no rates up to {self.max_rate} meet both the targets and the moments"
        )

    def _untilted(self, targets: DataFrame) -> Lookup:
        """Initialize every source with zero tilt.

        A source whose target is zero or at its cap has no finite optimal tilt, so its rate is pinned.
        """
        source_sizes = self.cells.groupBy("source").agg(F.sum("tokens").alias("tokens"))
        target_lookup = Lookup.materialize(targets.select("source", "target"), "source")
        cap = F.col("tokens") * float(self.max_rate)
        target = F.least(F.greatest("target", F.lit(0.0)), cap)
        pinned_rate = F.when(target == 0, 0.0).when(target == cap, float(self.max_rate))
        initial_columns = alias_columns(
            target=target, pinned=pinned_rate, tilt=F.lit(0.0)
        )
        sources = attach(source_sizes, target_lookup, null_safe=True).select(
            "source", *initial_columns
        )
        return Lookup.materialize(sources, "source")

    def _evaluate(
        self, sources: Lookup, slopes: np.ndarray, iteration: int
    ) -> _DualPoint:
        """Compute the dual's value, gradient and Hessian in a single pass over the cells.

        The Hessian's tilt block is diagonal. Eliminating it leaves the Schur complement, a sum over
        sources, as a linear system with one unknown per moment. The absolute gradient is added to
        the diagonal to damp steps where rates are capped; this damping vanishes at the solution.
        """
        feature_pairs = list(product(self.features, repeat=2))
        residual, pivot = F.col("gap"), F.col("pivot")
        source_sums, metrics = materialize_with_metrics(
            self._source_sums(sources, slopes),
            value=F.sum(F.col("conjugate") - F.col("tilt") * F.col("target")),
            violation=F.max(F.try_divide(F.abs(residual), "target")),
            tokens=F.sum("target"),
            **{f"gradient_{x}": F.sum(f"moment_{x}") for x in self.features},
            **{
                f"pull_{x}": F.sum(F.col(f"cross_{x}") * residual / pivot)
                for x in self.features
            },
            **{
                f"schur_{x}_{y}": F.sum(
                    F.col(f"second_{x}_{y}")
                    - F.col(f"cross_{x}") * F.col(f"cross_{y}") / pivot
                )
                for x, y in feature_pairs
            },
        )
        metrics = {name: value or 0.0 for name, value in metrics.items()}
        gradient = np.array([metrics[f"gradient_{x}"] for x in self.features])
        tilt_correction = np.array([metrics[f"pull_{x}"] for x in self.features])
        schur = np.reshape(
            [metrics[f"schur_{x}_{y}"] for x, y in feature_pairs], (len(slopes),) * 2
        )
        slope_step = np.linalg.pinv(schur + np.diag(np.abs(gradient))) @ (
            tilt_correction - gradient
        )
        violation = max(
            [metrics["violation"], *np.abs(gradient) / (metrics["tokens"] or 1)]
        )
        checkpointed = sources.with_frame(checkpoint_iteration(source_sums, iteration))
        return _DualPoint(checkpointed, slopes, metrics["value"], violation, slope_step)

    def _source_sums(self, sources: Lookup, slopes: np.ndarray) -> DataFrame:
        exponent = self._exponent(slopes)
        is_unpinned = F.col("pinned").isNull()
        log_excess = exponent - math.log(self.max_rate)
        sampled_tokens = F.col("tokens") * self._rate(slopes)
        uncapped_tokens = F.when(
            is_unpinned & (log_excess < 0), sampled_tokens
        ).otherwise(0.0)
        conjugate = sampled_tokens * F.when(
            is_unpinned, 1 + F.greatest(log_excess, F.lit(0.0))
        ).otherwise(exponent)
        residual = F.when(
            is_unpinned, F.sum(sampled_tokens) - F.col("target")
        ).otherwise(0.0)
        aggregations = alias_columns(
            gap=residual,
            pivot=F.greatest(F.sum(uncapped_tokens) + F.abs(residual), F.lit(1e-300)),
            conjugate=F.sum(conjugate),
            **{f"moment_{x}": F.sum(sampled_tokens * F.col(x)) for x in self.features},
            **{f"cross_{x}": F.sum(uncapped_tokens * F.col(x)) for x in self.features},
            **{
                f"second_{x}_{y}": F.sum(uncapped_tokens * F.col(x) * F.col(y))
                for x, y in product(self.features, repeat=2)
            },
        )
        cells_with_tilts = attach(self.cells, sources, null_safe=True)
        return cells_with_tilts.groupBy("source", "target", "pinned", "tilt").agg(
            *aggregations
        )

    def _advance(
        self, point: _DualPoint, step_size: float
    ) -> tuple[Lookup, np.ndarray]:
        cross_term = _dot([f"cross_{x}" for x in self.features], point.slope_step)
        tilt = F.col("tilt") - step_size * (F.col("gap") + cross_term) / F.col("pivot")
        sources = point.sources.select("target", "pinned", tilt.alias("tilt"))
        return sources, point.slopes + step_size * point.slope_step

    def _exponent(self, slopes: np.ndarray) -> Column:
        return F.col("tilt") + _dot(self.features, slopes)

    def _rate(self, slopes: np.ndarray) -> Column:
        capped_rate = F.least(
            F.exp(self._exponent(slopes)), F.lit(float(self.max_rate))
        )
        return F.coalesce("pinned", capped_rate)


def _dot(columns: Sequence[str], weights: np.ndarray) -> Column:
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, F.lit(0.0))


def _pareto_priority(fraction: Column) -> Column:
    """Return the Pareto sampling priority (Rosén, 1997), or null if the rate is an integer."""
    reject_weight = F.col("chance") * (1 - fraction)
    accept_weight = (1 - F.col("chance")) * fraction
    priority = F.floor(
        reject_weight / (reject_weight + accept_weight) * (2**_PRIORITY_BITS - 1)
    )
    return F.when(fraction > 0, priority).alias("priority")


def _find_priority_cutoffs(candidates: DataFrame, quotas: DataFrame) -> Lookup:
    """Find the priority cutoff whose cumulative token count is closest to each source's quota.

    Uses radix selection: each pass aggregates sizes by one more digit of the priority, which avoids
    sorting a source's documents.
    """
    boundary = Lookup.materialize(quotas.withColumn("prefix", F.lit(0)), "source")
    prefix_window = Window.partitionBy("source").orderBy("prefix")
    for shift in reversed(range(0, _PRIORITY_BITS, _DIGIT_BITS)):
        buckets = (
            attach(
                candidates,
                boundary.select("quota", "prefix"),
                how="inner",
                null_safe=True,
            )
            .filter(F.shiftright("priority", shift + _DIGIT_BITS) == F.col("prefix"))
            .groupBy("source", "quota", F.shiftright("priority", shift).alias("prefix"))
            .agg(F.sum("size").alias("tokens"))
            .withColumn(
                "quota",
                F.col("quota") - F.sum("tokens").over(prefix_window) + F.col("tokens"),
            )
            .filter(F.col("quota") > 0)
        )
        boundary = Lookup.materialize(
            top_k(buckets, ["source"], [F.desc("prefix")], 1), "source"
        )
    overshoots_quota = F.col("tokens") > 2 * F.col("quota")
    return boundary.select(
        (F.col("prefix") - overshoots_quota.cast("int")).alias("cutoff")
    )
