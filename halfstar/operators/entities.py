"""User and item operators: validity filters, cold-start detection and contiguous indexing."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_for_training
from halfstar.functions.reshape import explode_rows
from halfstar.operators.id_sets import IdSet, build_bitmaps, with_membership
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import with_row_number
from halfstar.session import run_in_parallel

SIDES = ("user", "item")
OTHER_SIDE = {"user": "item", "item": "user"}
# Schema of the event columns used for training.
EVENT_COLUMNS = "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE"


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a user, an item and a finite rating. Duplicates are kept."""
    return ratings.filter(is_valid_for_training())


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the ids and rating of each distinct valid event. Redeliveries are exact duplicates."""
    return (
        filter_valid_ratings(events)
        .select("event_id", "user_id", "item_id", "rating")
        .distinct()
    )


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union per-user and per-item tables, replacing the column prefixes with a ``side`` column."""

    def with_side_column(df: DataFrame, side: str) -> DataFrame:
        columns = [
            F.col(name).alias(name.removeprefix(f"{side}_")) for name in df.columns
        ]
        return df.select(F.lit(side).alias("side"), *columns)

    return with_side_column(users, "user").unionByName(with_side_column(items, "item"))


def filter_known_rows(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Return the held-out rows whose user and item both appear in ``train``, not necessarily as a pair."""
    flagged = _with_seen_flags(held_out, train)
    return flagged.filter(F.col("seen_user") & F.col("seen_item")).select(
        *held_out.columns
    )


def filter_cold_start_rows(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Return the rows :func:`filter_known_rows` drops, with ``cold_user`` and ``cold_item`` flags."""
    flags = [(~F.col(f"seen_{side}")).alias(f"cold_{side}") for side in SIDES]
    flagged = _with_seen_flags(held_out, train).select(*held_out.columns, *flags)
    return flagged.filter(F.col("cold_user") | F.col("cold_item"))


def _with_seen_flags(held_out: DataFrame, train: DataFrame) -> DataFrame:
    id_set_jobs = (partial(IdSet.of, train, f"{side}_id") for side in SIDES)
    users, items = run_in_parallel(train.sparkSession, *id_set_jobs)
    return with_membership(held_out, seen_user=users, seen_item=items)


def compute_turnover(ratings: DataFrame, period: Column) -> DataFrame:
    """Exactly how many users and items come and go, per ``side`` and integer ``period`` with any.

    Of a period's ``n_active`` ids, ``n_new`` occur for the first time, so that no earlier model can
    know them, ``n_retained`` were active in the period just before, and ``n_last`` never occur
    again. ``n_seen`` counts all ids up to then. Rows without a period or an id are skipped.
    """
    keys = explode_rows({"side": side, "id": F.col(f"{side}_id")} for side in SIDES)
    activity = ratings.select(period.alias("period"), keys).filter(
        F.isnotnull("period")
    )
    # Each bitmap word has at most one row per period, as does each side after aggregating the words.
    word_window = Window.partitionBy("side", "word")
    windows = {
        "earlier": word_window.orderBy("period").rangeBetween(
            Window.unboundedPreceding, -1
        ),
        "previous": word_window.orderBy("period").rangeBetween(-1, -1),
        "later": word_window.orderBy(F.desc("period")).rangeBetween(
            Window.unboundedPreceding, -1
        ),
    }
    bitmap_unions = {
        name: F.zeroifnull(F.bit_or("bits").over(window))
        for name, window in windows.items()
    }
    bitmap_exprs = {
        "n_active": "bits",
        "n_new": "bits & ~earlier",
        "n_retained": "bits & previous",
        "n_last": "bits & ~later",
    }
    return (
        build_bitmaps(activity, "id", "side", "period")
        .withColumns(bitmap_unions)
        .groupBy("side", "period")
        .agg(
            *(
                F.sum(F.bit_count(F.expr(expr))).alias(name)
                for name, expr in bitmap_exprs.items()
            )
        )
        .withColumn(
            "n_seen", F.sum("n_new").over(Window.partitionBy("side").orderBy("period"))
        )
    )


@dataclass(frozen=True)
class InteractionMatrix:
    """A sparse user-by-item matrix, and the tables that map its indexes back to ids."""

    triplets: DataFrame
    users: DataFrame
    items: DataFrame


def interaction_matrix(ratings: DataFrame) -> InteractionMatrix:
    """Add ``user_index`` and ``item_index`` to valid ratings: 1-based, contiguous and ordered by id."""

    def build_index(side: str) -> Lookup:
        key = f"{side}_id"
        numbered, n_keys = with_row_number(ratings.select(key).distinct(), [key])
        return Lookup(numbered, (key,), n_keys).select(
            F.col("position").cast("int").alias(f"{side}_index")
        )

    users, items = run_in_parallel(
        ratings.sparkSession, *(partial(build_index, side) for side in SIDES)
    )
    return InteractionMatrix(attach(ratings, users, items), users.frame, items.frame)
