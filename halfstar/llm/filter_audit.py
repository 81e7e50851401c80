"""Audit how many documents each filter removes under every possible filter order.

The corpus is scanned once and aggregated to document counts per pattern of failed filters. The
patterns form a mask matrix, with 0 where a filter fails and infinity where it passes. The orders
form a position matrix holding each filter's step. Their min-plus product gives the step at which
each order removes each pattern, and scatter-adding the pattern weights to those steps gives all
counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import DIGEST_COLUMNS, alias_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.storage import materialize

# Eight filters give 256 patterns by 40,320 orders, which still fits easily in a task's memory.
MAX_FILTERS = 8

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")
# Infinity for the min-plus product: exceeds every step, and adding a step cannot overflow int8.
_NEVER_REMOVED = np.int8(64)


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a row if any row with a smaller ``doc_id`` has the same ``value``.

    The earlier row may belong to another ``part`` or be filtered out itself. Values are compared by
    128-bit hash, with nulls treated as equal. Null ids sort last.
    """

    value: Column


@dataclass(frozen=True)
class LossCategories:
    """Document categories with separate removal counts, defined as predicates on ``labels``.

    A document belongs to a category if any label with its ``doc_id`` satisfies the predicate.
    """

    labels: DataFrame
    kinds: Mapping[str, Column]


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: Column | None = None,
    loss_categories: LossCategories | None = None,
    separator: str = ",",
) -> DataFrame:
    """Return one row per corpus ``part``, ``filter_order`` and ``step``, including zero counts.

    Each filter is a predicate that is true for failing rows. ``filter_order`` is the filter names
    joined by ``separator``. Row counts are computed within each part:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail the step's ``filter`` but were removed earlier;
    - ``unique_fails``: rows that fail only that filter;
    - one column per category in ``loss_categories``: rows in that category removed by the step;
    - ``shapley``: the filter's removals summed over all orders. Divide by the number of orders to
      get its Shapley value.

    A null predicate counts as a pass, and a null part becomes the empty string. Duplicate rows are
    all counted, and rows tied for the smallest id are not duplicates of each other. Texts are never
    truncated. Unreferenced columns are ignored, whatever their names. Empty input yields no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, got {len(filters)}"
        )
    filter_names = list(filters)
    categories = list(loss_categories.kinds) if loss_categories else []
    rows = _compute_failure_masks(
        docs, list(filters.values()), F.lit("") if part is None else part
    )
    if categories:
        rows = attach(
            rows,
            _build_category_lookup(loss_categories),
            skewed_like=docs.select("doc_id"),
        )
    weights = F.array(
        F.count("*"), *(F.count_if(f"kind{i}") for i in range(len(categories)))
    )
    counts_schema = ", ".join(
        f"`{name}` BIGINT" for name in (*_COUNT_COLUMNS, *categories, "shapley")
    )
    return (
        rows.groupBy("part", "mask")
        .agg(weights.alias("weights"))
        .groupBy("part")
        .applyInArrow(
            lambda patterns: _audit_part(filter_names, categories, separator, patterns),
            f"part STRING, filter_order STRING, step INT, {counts_schema}, filter STRING",
        )
    )


def _compute_failure_masks(
    docs: DataFrame, filters: Sequence[Column | DuplicateFilter], part: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``mask``, with bit i set if it fails filter i."""
    columns, digests = {}, {}
    for bit, rule in enumerate(filters):
        if isinstance(rule, DuplicateFilter):
            digests[bit] = [f"{prefix}{bit}" for prefix in DIGEST_COLUMNS]
            columns |= {
                name: F.xxhash64(F.lit(name), rule.value) for name in digests[bit]
            }
        else:
            columns[f"fails{bit}"] = rule
    part = F.coalesce(part.cast("string"), F.lit(""))
    rows = evaluated = materialize(
        docs.select("doc_id", *alias_columns(part=part, **columns))
    )

    for bit, digest in digests.items():
        digest_groups = evaluated.groupBy(*digest).agg(
            *alias_columns(first_id=F.min("doc_id"), n=F.count("*"))
        )
        duplicate_groups = Lookup.materialize(
            digest_groups.filter(F.col("n") > 1).drop("n"), *digest
        )
        is_duplicate = F.isnotnull("first_id") & ~F.col("doc_id").eqNullSafe(
            F.col("first_id")
        )
        rows = attach(rows, duplicate_groups, skewed_like=evaluated)
        rows = rows.withColumn(f"fails{bit}", is_duplicate).drop("first_id")
    mask = sum(
        F.when(F.col(f"fails{bit}"), 1 << bit).otherwise(0)
        for bit in range(len(filters))
    )
    return rows.select("doc_id", "part", mask.alias("mask"))


def _build_category_lookup(loss_categories: LossCategories) -> Lookup:
    flags = {
        f"kind{i}": F.bool_or(predicate)
        for i, predicate in enumerate(loss_categories.kinds.values())
    }
    return Lookup.materialize(
        loss_categories.labels.groupBy("doc_id").agg(*alias_columns(**flags)), "doc_id"
    )


def compute_removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the zero-based step at which each order removes each pattern.

    This is the min-plus product of the (pattern, filter) and (filter, order) matrices. A pattern
    that passes every filter gets the step after the last.
    """
    masks = np.where(failures, np.int8(0), _NEVER_REMOVED)
    steps = np.full((len(masks), positions.shape[1]), len(positions), np.int8)
    for mask, position in zip(masks.T, positions.astype(np.int8), strict=True):
        np.minimum(steps, np.add.outer(mask, position), out=steps)
    return steps


def _audit_part(
    filter_names: Sequence[str],
    categories: Sequence[str],
    separator: str,
    patterns: pa.Table,
) -> pa.Table:
    n_filters = len(filter_names)
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders).T
    order_indices = np.arange(len(orders))
    failures = patterns["mask"].to_numpy()[:, None] >> np.arange(n_filters) & 1 == 1
    weights = np.array(patterns["weights"].to_pylist(), np.int64)
    n_docs = weights[:, 0]
    steps = compute_removal_steps(failures, positions)

    removal_counts = np.zeros((len(orders), n_filters + 1, weights.shape[1]), np.int64)
    redundant = np.zeros(orders.shape, np.int64)
    for failed, weight, step in zip(failures, weights, steps, strict=True):
        removal_counts[order_indices, step] += weight
        redundant[order_indices, positions[failed]] += weight[0] * (
            positions[failed] > step
        )
    removed, *removed_by_category = np.moveaxis(removal_counts[:, :n_filters], 2, 0)

    counts = {
        "kept": n_docs.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": redundant,
        "unique_fails": (n_docs * (failures.sum(axis=1) == 1) @ failures)[orders],
        **dict(zip(categories, removed_by_category, strict=True)),
        "shapley": removed[order_indices, positions].sum(axis=1)[orders],
    }
    ordered_names = np.array(filter_names)[orders]
    return pa.table(
        {
            "part": pa.repeat(patterns["part"][0], orders.size),
            "filter_order": np.repeat(
                [separator.join(order) for order in ordered_names], n_filters
            ),
            "step": np.tile(np.arange(1, n_filters + 1, dtype=np.int32), len(orders)),
            **{name: matrix.ravel() for name, matrix in counts.items()},
            "filter": ordered_names.ravel(),
        }
    )
