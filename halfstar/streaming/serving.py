"""Streaming jobs that serve predictions and join requests to subsequent ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import has_both_ids
from halfstar.functions.times import SECONDS_PER_DAY, is_valid_time, period_number
from halfstar.models.bias import BiasModel
from halfstar.operators.entities import SIDES
from halfstar.operators.lookup import distinct_keys, tiled_skew_join
from halfstar.session import run_in_parallel
from halfstar.sources.incremental import AppendTable
from halfstar.sources.storage import materialize
from halfstar.streaming.job import StreamJob, deduplicate_events, get_valid_ratings

_USER_ITEM_KEY = ("user_id", "item_id")


def serve_predictions(model: BiasModel, requests: DataFrame, folder: str) -> StreamJob:
    """Append one prediction per request to ``answers``. Unknown users and items get effect 0."""
    predictions = AppendTable(
        requests.sparkSession,
        f"{folder}/answers",
        "request_id BIGINT, user_id BIGINT, item_id BIGINT, "
        "known_user BOOLEAN, known_item BOOLEAN, pred DOUBLE",
    )
    known_flags = {f"known_{side}": F.col(f"{side}_n").isNotNull() for side in SIDES}

    def process_batch(new_requests: DataFrame, batch_id: int) -> None:
        scored = model.narrowed_to(new_requests).predict(new_requests, "zero")
        predictions.append(scored.withColumns(known_flags), batch_id)

    return StreamJob(
        deduplicate_events(requests, "request_id", *_USER_ITEM_KEY),
        folder,
        process_batch,
        predictions.read,
    )


def match_outcomes(
    model: BiasModel,
    requests: DataFrame,
    feed: DataFrame,
    folder: str,
    max_wait: int = SECONDS_PER_DAY,
) -> StreamJob:
    """Join requests to ratings given up to ``max_wait`` seconds later and append to ``outcomes``.

    Event time is bucketed into periods of ``max_wait``, and each request is assigned to its own
    period and the next. Either side may arrive arbitrarily late, so both are stored in tables
    partitioned by period. Each batch is joined only to the periods it contains, and hot user-item
    keys are spread across tasks. Old requests are never rejoined with old ratings.
    """
    spark = requests.sparkSession
    join_keys = (*_USER_ITEM_KEY, "period")
    key_schema = "user_id BIGINT, item_id BIGINT, period BIGINT"
    requests_table, ratings_table = (
        AppendTable(spark, f"{folder}/{name}", f"{key_schema}, {columns}", ["period"])
        for name, columns in (
            ("requests", "request_id BIGINT, asked_at BIGINT"),
            ("ratings", "event_id BIGINT, rating DOUBLE, ts BIGINT"),
        )
    )
    outcomes_table = AppendTable(
        spark,
        f"{folder}/outcomes",
        "request_id BIGINT, event_id BIGINT, wait_seconds BIGINT, rating DOUBLE, pred DOUBLE",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_side(table: AppendTable, id_col: str) -> tuple[DataFrame, DataFrame]:
            """Append one join side's new rows and return ``(new rows, old rows)``.

            Old rows are limited to those that may match the other side's new rows.
            """
            new_df = batch_df.filter(F.isnotnull(id_col))
            other_df = batch_df.filter(F.isnull(id_col))
            old_df = materialize(
                table.read(batch_id, matching=distinct_keys(other_df, *join_keys))
            )
            table.append(new_df, batch_id)
            return new_df.select(*old_df.columns), old_df

        (new_requests, old_requests), (new_events, old_events) = run_in_parallel(
            spark,
            lambda: update_side(requests_table, "request_id"),
            lambda: update_side(ratings_table, "event_id"),
        )
        joined_dfs = run_in_parallel(
            spark,
            lambda: tiled_skew_join(
                new_requests, new_events.union(old_events), *join_keys
            ),
            lambda: tiled_skew_join(old_requests, new_events, *join_keys),
        )
        matches = materialize(
            DataFrame.union(*joined_dfs)
            .withColumn("wait_seconds", F.col("ts") - F.col("asked_at"))
            .filter(F.col("wait_seconds").between(0, max_wait))
        )
        outcomes_table.append(
            model.narrowed_to(matches).predict(matches, "zero"), batch_id
        )

    period = period_number(max_wait)
    valid_requests = requests.filter(has_both_ids() & is_valid_time())
    request_events = deduplicate_events(
        valid_requests, "request_id", *_USER_ITEM_KEY, "ts"
    )
    request_events = request_events.withColumn(
        "period", F.explode(F.array(period, period + 1))
    )
    rating_events = get_valid_ratings(feed.filter(is_valid_time()), "ts").withColumn(
        "period", period
    )
    combined = request_events.withColumnRenamed("ts", "asked_at").unionByName(
        rating_events, allowMissingColumns=True
    )
    return StreamJob(combined, folder, process_batch, outcomes_table.read)
