"""Additive bias models: a rating is the global mean plus one effect per key.

Effects are fitted sequentially, once each, on the residuals of the earlier ones:
``sum(rating - mu - earlier effects) / (count + lam)``. With ``lam`` 0 that is the mean residual;
a positive ``lam`` shrinks the effects of keys with few ratings towards zero. Each effect costs one
scan of the ratings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import REG_PARAM
from halfstar.functions.times import calendar_columns
from halfstar.operators.entities import OTHER_SIDE
from halfstar.operators.lookup import Lookup, attach, attach_with_counts, attach_pair
from halfstar.session import run_in_parallel, create_small_dataframe
from halfstar.sources.storage import (
    materialize,
    materialize_with_metrics,
    read_table,
    write_tables,
)

# Number of slots per calendar term, including one for unknown timestamps.
TIME_TERMS = {"hour": 25, "weekday": 8}

Side = Literal["user", "item"]
ColdStartStrategy = Literal["null", "zero", "drop"]


@dataclass(frozen=True)
class ResidualTotals:
    """The global mean, with the count ``SIDE_n`` and residual sum ``SIDE_sum`` per user or item."""

    side: Side
    mu: float | None
    n_rows: int
    table: Lookup

    @property
    def centered(self) -> Column:
        """The mean-centered rating."""
        return F.col("rating") - as_double(self.mu)

    def beside(self, ratings: DataFrame) -> DataFrame:
        """Join the per-key totals back to the ratings they were computed from."""
        return attach_with_counts(ratings, self.table, f"{self.side}_n", self.n_rows)

    def effects(self, lam: float = 0.0) -> Lookup:
        """Compute this side's effects, assuming it is fitted first."""
        n = F.col(f"{self.side}_n")
        effect = F.col(f"{self.side}_sum") / (n + lam)
        return self.table.select(n, effect.alias(f"{self.side}_effect"))


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. ``mu`` is None if the training set was empty.

    ``users`` has ``(user_id, user_n, user_effect)`` and ``items`` likewise. The optional
    ``genres`` has ``(genres, n, effect)`` and ``slots`` has ``(unit, slot, n, effect)``. Genre
    effects are denormalized onto ``items`` as ``genres_effect``, so scoring avoids a string join.
    """

    mu: float | None
    lam: float
    n_rows: int
    users: Lookup
    items: Lookup
    genres: DataFrame | None = None
    slots: DataFrame | None = None

    @property
    def terms(self) -> tuple[str, ...]:
        """The effects in the default prediction. Calendar terms must be requested explicitly."""
        return ("item", "user") if self.genres is None else ("item", "user", "genres")

    def narrowed_to(self, batch: DataFrame) -> BiasModel:
        """Prune the lookup tables for cheaper joins to a small batch, with the same predictions."""
        users = self.users.narrowed_to(batch)
        items = self.items.narrowed_to(batch)
        return replace(self, users=users, items=items)

    def with_effects(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the model's columns to ``df``. An ``inner`` join drops unseen users and items."""
        df = attach_pair(df, how, item_n=self.items, user_n=self.users)
        if self.slots is None:
            return df
        lookups = [
            Lookup(self.slots.filter(F.col("unit") == unit), ("slot",), n_slots)
            .select("effect")
            .renamed(slot=unit, effect=f"{unit}_effect")
            for unit, n_slots in TIME_TERMS.items()
        ]
        return attach(
            df.select("*", *calendar_columns(*TIME_TERMS)), *lookups, null_safe=True
        )

    def prediction(self, terms: Sequence[str] | None = None) -> Column:
        """Return ``mu`` plus the named effects from :meth:`with_effects`; null if one is null."""
        names = self.terms if terms is None else terms
        return sum((F.col(f"{name}_effect") for name in names), as_double(self.mu))

    def predict(
        self, df: DataFrame, cold_start_strategy: ColdStartStrategy = "null"
    ) -> DataFrame:
        """Add the model's columns and the unclipped ``pred``.

        ``cold_start_strategy`` handles rows with an unseen user or item: ``null`` predicts null,
        ``zero`` treats the missing effects as 0, and ``drop`` removes the row.
        """
        scored = self.with_effects(
            df, "inner" if cold_start_strategy == "drop" else "left"
        )
        if cold_start_strategy == "zero":
            scored = scored.fillna(0.0, [f"{name}_effect" for name in self.terms])
        return scored.withColumn("pred", self.prediction())

    def fitted_values(self, ratings: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but for the training ratings, whose hot keys are already known."""
        df = ratings
        tables = {"item_n": self.items, "user_n": self.users}
        # Join the larger table first, so a broadcast table's columns stay out of the shuffle.
        for count_col, table in sorted(
            tables.items(), key=lambda entry: -entry[1].n_bytes
        ):
            df = attach_with_counts(df, table, count_col, self.n_rows)
        model_cols = (
            table.frame.drop(*table.keys).columns for table in tables.values()
        )
        return df.select(*ratings.columns, *chain(*model_cols)).withColumn(
            "pred", self.prediction()
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Add ``resid`` (rating minus prediction), dropping rows with an unseen user or item."""
        resid = (F.col("rating") - F.col("pred")).alias("resid")
        return self.predict(ratings, "drop").select(*ratings.columns, resid)

    def residual_matrix(self, ratings: DataFrame) -> DataFrame:
        """Return the mean residual of each rated pair as ``(user_id, item_id, value)``."""
        pairs = self.residuals(ratings).groupBy("user_id", "item_id")
        return pairs.agg(F.avg("resid").alias("value"))

    def save(self, path: str) -> None:
        """Write the Parquet tables ``mean``, ``users``, ``items`` and any optional tables."""
        optional_tables = {"genres": self.genres, "slots": self.slots}
        fitted = {
            name: table for name, table in optional_tables.items() if table is not None
        }
        metadata = create_small_dataframe(
            self.users.frame.sparkSession,
            [(self.mu, self.lam, self.n_rows, list(fitted))],
            "mu DOUBLE, lam DOUBLE, n_rows BIGINT, optional_tables ARRAY<STRING>",
        )
        write_tables(
            path,
            mean=metadata,
            users=self.users.frame,
            items=self.items.frame,
            **fitted,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BiasModel:
        """Read a model written by :meth:`save`."""
        metadata, users, items = run_in_parallel(
            spark,
            lambda: read_table(spark, path, "mean").first(),
            lambda: Lookup.measure(read_table(spark, path, "users"), "user_id"),
            lambda: Lookup.measure(read_table(spark, path, "items"), "item_id"),
        )
        optional_tables = {
            name: read_table(spark, path, name) for name in metadata["optional_tables"]
        }
        return cls(
            metadata["mu"],
            metadata["lam"],
            metadata["n_rows"],
            users,
            items,
            **optional_tables,
        )


def as_double(value: float | None) -> Column:
    """Return a literal of type double, even if ``value`` is None."""
    return F.lit(value).cast("double")


def compute_totals(ratings: DataFrame, side: Side) -> ResidualTotals:
    """Compute the global mean and the per-user or per-item totals in a single scan."""
    key, count_col = f"{side}_id", f"{side}_n"
    per_key, metrics = materialize_with_metrics(
        ratings.groupBy(key).agg(
            F.count("*").alias(count_col), F.sum("rating").alias("total")
        ),
        n_keys=F.count("*"),
        n_rows=F.sum(count_col),
        mu=F.sum("total") / F.sum(count_col),
    )
    resid_sum = (F.col("total") - F.col(count_col) * as_double(metrics["mu"])).alias(
        f"{side}_sum"
    )
    table = Lookup(per_key.select(key, count_col, resid_sum), (key,), metrics["n_keys"])
    return ResidualTotals(side, metrics["mu"], metrics["n_rows"] or 0, table)


def compute_group_effects(
    residuals: DataFrame, *keys: str | Column, lam: float = 0.0
) -> DataFrame:
    """Return ``(*keys, n, effect)``, where each group's effect is ``sum(resid) / (n + lam)``."""
    n = F.count("*")
    return residuals.groupBy(*keys).agg(
        n.alias("n"), (F.sum("resid") / (n + lam)).alias("effect")
    )


def fit_biases(ratings: DataFrame, first: Side = "item", lam: float = 0.0) -> BiasModel:
    """Fit the mean, the ``first`` side's effects and then the other side's."""
    second = OTHER_SIDE[first]
    totals = compute_totals(ratings, first)
    effects = {first: totals.effects(lam)}
    residuals = attach_with_counts(
        ratings, effects[first], f"{first}_n", totals.n_rows
    ).withColumn("resid", totals.centered - F.col(f"{first}_effect"))
    fitted = Lookup.materialize(
        compute_group_effects(residuals, f"{second}_id", lam=lam), f"{second}_id"
    )
    effects[second] = fitted.renamed(n=f"{second}_n", effect=f"{second}_effect")
    return BiasModel(
        totals.mu, float(lam), totals.n_rows, effects["user"], effects["item"]
    )


def fit_regularized(ratings: DataFrame, lam: float = REG_PARAM) -> BiasModel:
    """Fit regularized user effects, then regularized item effects."""
    return fit_biases(ratings, "user", lam)


def fit_genre_model(
    ratings: DataFrame, movies: DataFrame, lam: float = 0.0
) -> BiasModel:
    """Fit item effects, user effects and then one effect per genre string.

    Items that are missing from ``movies`` or have no genres form one group. Residuals are
    pre-aggregated per item, so ``movies`` is joined to the items rather than to the ratings.
    """
    model = fit_biases(ratings, "item", lam)
    # Recomputing the item effect in this aggregation is cheaper than joining it.
    item_n = F.count("*")
    centered = F.col("rating") - as_double(model.mu)
    item_effect = F.sum(centered) / (item_n + lam)
    items = materialize(
        attach_with_counts(ratings, model.users, "user_n", model.n_rows)
        .groupBy("item_id")
        .agg(
            item_n.alias("item_n"),
            item_effect.alias("item_effect"),
            (F.sum(centered - F.col("user_effect")) - item_n * item_effect).alias(
                "left_over"
            ),
        )
        .join(movies.select("item_id", "genres"), "item_id", "left")
    )
    n = F.sum("item_n")
    genres = Lookup.materialize(
        items.groupBy("genres").agg(
            n.alias("n"), (F.sum("left_over") / (n + lam)).alias("effect")
        ),
        "genres",
    )
    joined = attach(items, genres.renamed(effect="genres_effect"), null_safe=True)
    enriched_items = joined.select(*model.items.frame.columns, "genres_effect")
    return replace(
        model, items=model.items.with_frame(enriched_items), genres=genres.frame
    )


def add_time_effects(model: BiasModel, ratings: DataFrame) -> BiasModel:
    """Add hour and weekday effects. They are alternatives: neither is adjusted for the other."""
    units = list(TIME_TERMS)
    n = F.sum("n")
    slots = (
        model.residuals(ratings)
        .groupBy(*calendar_columns(*units))
        .agg(F.count("*").alias("n"), F.sum("resid").alias("left_over"))
        .unpivot(["n", "left_over"], units, "unit", "slot")
        .groupBy("unit", "slot")
        .agg(n.alias("n"), (F.sum("left_over") / (n + model.lam)).alias("effect"))
    )
    return replace(model, slots=materialize(slots))
