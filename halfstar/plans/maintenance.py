"""Scheduled jobs that use and update stored models between full refits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel, as_double
from halfstar.operators.entities import deduplicate_events, filter_valid_ratings
from halfstar.sources.incremental import AppendTable, UpsertTable
from halfstar.sources.named_tables import publish_table
from halfstar.sources.storage import materialize, materialize_with_metrics


def store_predictions(model: BiasModel, requests: DataFrame, output: str) -> DataFrame:
    """Publish ``predictions``: one per request, null for users or items not seen in training."""
    pairs = requests.select("request_id", "user_id", "item_id").distinct()
    return publish_table(
        model.predict(pairs).select(*pairs.columns, "pred"), output, "predictions"
    )


def split_by_arrival_time(events: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of events into equal-length ``received_at`` intervals, oldest first."""
    received_micros = F.unix_micros("received_at")
    min_ts, max_ts = (
        ts or 0
        for ts in events.agg(F.min(received_micros), F.max(received_micros)).first()
    )
    interval = (max_ts - min_ts) // n_batches + 1
    starts = range(min_ts, min_ts + n_batches * interval, interval)
    return [
        events.filter(received_micros.between(start, start + interval - 1))
        for start in starts
    ]


@dataclass(frozen=True)
class RunningItemEffects:
    """The global mean and item effects, maintained incrementally in ``folder``.

    Each item's count and sum are stored, so old ratings are never reread. A batch updates only its
    own items' totals. The effects all depend on the global mean, so they are computed on read.
    """

    spark: SparkSession
    folder: str

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the item totals from the rating log, unless they already exist."""
        self._totals.start_from(
            lambda: _aggregate_by_item(filter_valid_ratings(ratings)).withColumn(
                "n_new", F.lit(0)
            )
        )

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch into the item totals, skipping events seen in earlier batches."""
        if batch_id < self._totals.next_batch():
            return
        seen_events = AppendTable(
            self.spark, f"{self.folder}/seen", "event_id BIGINT", ["event_id"]
        )
        new_events = materialize(
            seen_events.not_yet_stored(deduplicate_events(events), batch_id)
        )
        seen_events.append(new_events, batch_id)
        self._totals.add(
            _aggregate_by_item(new_events).withColumn("n_new", F.col("n")), batch_id
        )

    def effects(self) -> DataFrame:
        """Return ``(item_id, n, n_new, mu, effect)``, matching a full refit on all ingested data."""
        totals, metrics = materialize_with_metrics(
            self._totals.read(), mu=F.sum("total") / F.sum("n")
        )
        mu = as_double(metrics["mu"])
        effect = F.col("total") / F.col("n") - mu
        return totals.select(
            "item_id", "n", "n_new", mu.alias("mu"), effect.alias("effect")
        )

    @property
    def _totals(self) -> UpsertTable:
        schema = "item_id BIGINT, n BIGINT, n_new BIGINT, total DOUBLE"
        return UpsertTable(
            self.spark, f"{self.folder}/item_totals", schema, ["item_id"]
        )


def _aggregate_by_item(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
