"""Incremental updates to fitted models from the rating feed."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.models.factors import FactorModel
from halfstar.models.updates import evidence_per_rating, update_effects, update_vectors
from halfstar.operators.entities import EVENT_COLUMNS, SIDES, union_sides
from halfstar.operators.lookup import Lookup, attach, distinct_keys
from halfstar.session import run_in_parallel
from halfstar.sources.incremental import AppendTable, UpsertTable
from halfstar.sources.storage import materialize
from halfstar.streaming.job import StreamJob, get_valid_ratings


def track_user_effects(model: BiasModel, feed: DataFrame, folder: str) -> StreamJob:
    """Incrementally update ``user_effects``, holding the global mean and item effects fixed.

    ``model`` must have been fitted with item effects first. Events for items not in the model are
    skipped. The result contains only the users updated by the feed.
    """
    effects = UpsertTable(
        feed.sparkSession,
        f"{folder}/user_effects",
        "user_id BIGINT, n BIGINT, n_new BIGINT, left_over DOUBLE, effect DOUBLE",
        keys=["user_id"],
    )

    def get_initial_effects() -> DataFrame:
        return model.users.frame.select(
            "user_id",
            F.col("user_n").alias("n"),
            F.lit(0).alias("n_new"),
            (F.col("user_effect") * (F.col("user_n") + model.lam)).alias("left_over"),
            F.col("user_effect").alias("effect"),
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        increments = (
            attach(events, model.items.narrowed_to(events), how="inner")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n"),
                F.count("*").alias("n_new"),
                F.sum(F.col("rating") - model.prediction(["item"])).alias("left_over"),
            )
        )
        effects.add(
            increments,
            batch_id,
            {"effect": F.col("left_over") / (F.col("n") + model.lam)},
        )

    def read_updated_users() -> DataFrame:
        return effects.read().filter(F.col("n_new") > 0).drop("left_over")

    effects.start_from(get_initial_effects)
    return StreamJob(get_valid_ratings(feed), folder, process_batch, read_updated_users)


@dataclass(frozen=True)
class LiveFactorModel:
    """A trained factor model whose current user and item parameters are stored in ``folder``.

    The global mean and genre effects stay fixed at their trained values. ``known_events`` holds
    the ``event_id`` of any events the model has already been trained on.
    """

    trained: FactorModel
    folder: str
    known_events: Lookup | None = None

    def events(self) -> DataFrame:
        """Return the deduplicated stream events applied to the model so far."""
        return self._events.read()

    def current(self) -> FactorModel:
        """Return the model with all updates so far applied, ready for prediction."""
        users, items = (
            Lookup.materialize(
                self._table(side).read().drop(f"{side}_n_new"), f"{side}_id"
            )
            for side in SIDES
        )
        return replace(
            self.trained, biases=replace(self.trained.biases, users=users, items=items)
        )

    def follow(self, feed: DataFrame, movies: DataFrame) -> StreamJob:
        """Update the effects and vectors of the new and existing users and items in each batch.

        The result has ``(side, id, n, n_new, effect, factors)`` for every user and item.

        Each micro-batch is one training step, so effects and vectors depend somewhat on batch
        boundaries; the counts don't. Use the same batching to reproduce a run exactly.
        """
        spark = feed.sparkSession
        trained_tables = {"user": self.trained.users, "item": self.trained.items}

        def initialize_side(side: str) -> float:
            params = trained_tables[side].frame
            self._table(side).start_from(
                lambda: params.withColumn(f"{side}_n_new", F.lit(0))
            )
            return evidence_per_rating(self.trained, side)

        def read_result() -> DataFrame:
            return union_sides(
                *(self._table(side).read().drop("genres_effect") for side in SIDES)
            )

        evidence = run_in_parallel(
            spark, *(partial(initialize_side, side) for side in SIDES)
        )
        process_batch = partial(
            self._learn, movies, dict(zip(SIDES, evidence, strict=True))
        )
        return StreamJob(
            get_valid_ratings(feed), self.folder, process_batch, read_result
        )

    def _learn(
        self,
        movies: DataFrame,
        evidence: dict[str, float],
        events: DataFrame,
        batch_id: int,
    ) -> None:
        """Fit a batch in training order: item effects, user effects, user vectors, item vectors."""
        biases = self.trained.biases
        settings = self.trained.settings
        if self.known_events and self.known_events.n_rows:
            known_ids = self.known_events.select().narrowed_to(events)
            events = materialize(attach(events, known_ids, how="left_anti"))

        def update_side_effects(
            side: str, df: DataFrame, fitted_terms: list[str]
        ) -> DataFrame:
            # Read the state from before this batch so that a replay produces the same parameters.
            params = self._table(side).read(
                batch_id, matching=distinct_keys(events, f"{side}_id")
            )
            df = df.withColumn(
                "left_over", F.col("rating") - biases.prediction(fitted_terms)
            )
            n_new = F.coalesce(f"{side}_n_new", F.lit(0)) + F.col(f"{side}_fresh")
            updated = update_effects(params, df, side, settings.rank)
            return updated.withColumn(f"{side}_n_new", n_new)

        items = self._with_genre_effects(
            update_side_effects("item", events, []), movies
        )
        users = update_side_effects("user", attach(events, items), ["item"])
        lookups = {"user": Lookup.materialize(users, "user_id"), "item": items}
        for side in SIDES:
            joined = attach(events, *lookups.values())
            joined = joined.withColumn("resid", F.col("rating") - biases.prediction())
            lookups[side] = update_vectors(
                lookups[side], joined, side, settings, evidence[side]
            )

        upserts = [
            partial(self._table(side).upsert, lookups[side].frame, batch_id)
            for side in SIDES
        ]
        run_in_parallel(
            events.sparkSession, *upserts, lambda: self._events.append(events, batch_id)
        )

    def _with_genre_effects(self, items: DataFrame, movies: DataFrame) -> Lookup:
        """Fill in the trained genre effect for new items, defaulting to 0 for unseen genres."""
        genres = Lookup.measure(self.trained.biases.genres, "genres").select("effect")
        items_with_genres = items.join(
            movies.select("item_id", "genres"), "item_id", "left"
        )
        enriched = attach(items_with_genres, genres, null_safe=True).withColumn(
            "genres_effect", F.coalesce("genres_effect", "effect", F.lit(0.0))
        )
        return Lookup.materialize(enriched.select(*items.columns), "item_id")

    @property
    def _events(self) -> AppendTable:
        spark = self.trained.users.frame.sparkSession
        return AppendTable(spark, f"{self.folder}/events", EVENT_COLUMNS)

    def _table(self, side: str) -> UpsertTable:
        schema = (
            f"{side}_id BIGINT, {side}_n BIGINT, {side}_n_new BIGINT, "
            f"{side}_effect DOUBLE, {side}_factors ARRAY<DOUBLE>"
        )
        if side == "item":
            schema += ", genres_effect DOUBLE"
        spark = self.trained.users.frame.sparkSession
        return UpsertTable(spark, f"{self.folder}/{side}s", schema, [f"{side}_id"])
