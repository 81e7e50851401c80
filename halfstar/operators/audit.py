"""Data-quality rules for a rating log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import has_both_ids, is_missing_rating, is_on_scale
from halfstar.functions.reshape import explode_rows
from halfstar.functions.times import is_valid_time
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import run_in_parallel
from halfstar.sources.storage import materialize

RULES = (
    "missing_id",
    "missing_rating",
    "off_scale",
    "bad_time",
    "unlisted_item",
    "repeated_row",
    "repeated_pair",
)

_PAIR_KEYS = ("user_id", "item_id")
_CONTENT_COLUMNS = (*_PAIR_KEYS, "rating", "ts")


def find_violations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings that violate at least one rule, with a boolean column per rule.

    Among duplicate rows, or multiple ratings for the same user-item pair, the row with the lowest
    ``row_id`` is treated as the original.
    """
    unlisted_items = (
        ratings.select("item_id")
        .dropna()
        .distinct()
        .join(movies, "item_id", "left_anti")
    )
    lookups = run_in_parallel(
        ratings.sparkSession,
        lambda: Lookup.materialize(
            unlisted_items.withColumn("unlisted", F.lit(True)), "item_id"
        ),
        lambda: _first_occurrences(ratings, _PAIR_KEYS, "first_of_pair"),
    )
    conditions = {
        "missing_id": ~has_both_ids(),
        "missing_rating": is_missing_rating(),
        "off_scale": ~is_missing_rating() & ~is_on_scale(),
        "bad_time": ~is_valid_time(),
        "unlisted_item": F.col("unlisted").isNotNull(),
    }
    # Exact duplicates share a user-item pair, so only these few candidates need a full-row comparison.
    is_candidate = F.greatest(F.col("first_of_pair").isNotNull(), *conditions.values())
    candidates = materialize(
        attach(ratings, *lookups, null_safe=True).filter(is_candidate)
    )
    joined = attach(
        candidates,
        _first_occurrences(candidates, _CONTENT_COLUMNS, "first_copy"),
        null_safe=True,
    )

    conditions["repeated_row"] = F.col("row_id") > F.col("first_copy")
    conditions["repeated_pair"] = has_both_ids() & (
        F.col("row_id") > F.col("first_of_pair")
    )
    flags = [F.coalesce(conditions[rule], F.lit(False)).alias(rule) for rule in RULES]
    return joined.select(*ratings.columns, *flags).filter(" OR ".join(RULES))


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Return the violation count and first violating ``row_id`` per rule, including passing rules."""
    rule_summaries = []
    for rule in RULES:
        row_id = F.when(F.col(rule), F.col("row_id"))
        rule_summaries.append(
            {"rule": rule, "n_rows": F.count(row_id), "first_row_id": F.min(row_id)}
        )
    return violations.agg(explode_rows(rule_summaries))


def _first_occurrences(
    ratings: DataFrame, keys: tuple[str, ...], output_col: str
) -> Lookup:
    """Return the lowest ``row_id`` for each duplicated key."""
    row_id_bounds = ratings.groupBy(*keys).agg(
        F.min("row_id").alias(output_col), F.max("row_id").alias("last")
    )
    return Lookup.materialize(
        row_id_bounds.filter(F.col(output_col) < F.col("last")).drop("last"), *keys
    )
