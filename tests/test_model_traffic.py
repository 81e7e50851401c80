"""Tests for shuffle volume during fitting and scoring when a model is too large to broadcast."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from halfstar.functions.vectors import elementwise
from halfstar.models import factors
from halfstar.models.bias import fit_biases
from halfstar.models.evaluation import gain_by_segment, ranking_quality
from halfstar.models.factors import FactorModel, add_factors
from halfstar.operators.als import BlockedMatrix, FactorSettings
from halfstar.operators.lookup import BROADCAST_LIMIT_SETTING, SALT, Lookup
from tests.comparison import assert_rows_equal, to_tuples

N_RATINGS = 20_000
SETTINGS = FactorSettings(rank=3, iterations=2)


def make_size_limited_session(spark, max_broadcast_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(max_broadcast_bytes))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_skewed_ratings(session):
    """Build ratings with 90% of rows from 101 of 2,101 users and 90% for 13 of 1,013 items."""
    return session.range(0, N_RATINGS, 1, 4).selectExpr(
        "id AS row_id",
        "if(id % 10 = 0, 1000 + id, id % 101) AS user_id",
        "if(id div 7 % 10 = 0, 1000 + (id div 70 * 7 + id % 7) % 1000, id % 13) AS item_id",
        "double(pmod(hash(id), 5)) AS rating",
    )


def make_model(session):
    """Build a model with fitted biases and synthetic factors derived only from the IDs."""

    def add_synthetic_factors(side, lookup):
        vector = elementwise(f"sin({side}_id + {{i}})", SETTINGS.rank)
        return Lookup.materialize(
            lookup.frame.withColumn(f"{side}_factors", vector), *lookup.keys
        )

    biases = fit_biases(make_skewed_ratings(session))
    users = add_synthetic_factors("user", biases.users)
    items = add_synthetic_factors("item", biases.items)
    return FactorModel(replace(biases, users=users, items=items), SETTINGS, None)


@pytest.fixture(scope="module")
def broadcast_model(spark):
    return make_model(spark)


def make_probe_ratings(session):
    """Build probe ratings with known, unknown and null keys, and no user skew."""
    return make_skewed_ratings(session).selectExpr(
        "row_id",
        "nullif(row_id % 700 * 10, 50) AS user_id",
        "CASE row_id % 97 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE item_id END AS item_id",
        "rating",
    )


def collect_exchange_stats(df, exchange_type="ShuffleExchangeExec"):
    """Execute the DataFrame and return (schema string, row count) for each matching exchange."""
    df.collect()
    metric = (
        "shuffleRecordsWritten"
        if exchange_type.startswith("Shuffle")
        else "numOutputRows"
    )
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    stats = []
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == exchange_type:
            stats.append(
                (node.schema().simpleString(), node.metrics().apply(metric).value())
            )
        stack += (
            [node.plan()]
            if "QueryStage" in node_type
            else map(children.apply, range(children.size()))
        )
    return stats


@pytest.mark.parametrize(
    "limit", [40_000, 8_000], ids=["many users", "many users and items"]
)
def test_fit_shuffles_only_ratings_with_rare_keys(spark, limit):
    ratings = make_skewed_ratings(make_size_limited_session(spark, limit))
    fitted = fit_biases(ratings).fitted_values(ratings)
    assert (
        0
        < sum(n for schema, n in collect_exchange_stats(fitted) if "rating" in schema)
        < N_RATINGS / 4
    )
    for side in ("user", "item"):
        broadcasts = [
            stats
            for stats in collect_exchange_stats(fitted, "BroadcastExchangeExec")
            if side in stats[0]
        ]
        assert (
            0
            < sum(8 * (schema.count(":") + 1) * n for schema, n in broadcasts)
            <= limit
        )
    assert_rows_equal(
        fitted,
        to_tuples(
            fit_biases(make_skewed_ratings(spark)).predict(make_skewed_ratings(spark))
        ),
    )


def test_ranking_quality_reuses_user_join_partitioning(spark, broadcast_model):
    session = make_size_limited_session(spark, 100_000)
    quality = ranking_quality(
        make_model(session).predict(make_probe_ratings(session), "drop")
    )
    [shuffle_schema] = [
        schema for schema, _ in collect_exchange_stats(quality) if "rating" in schema
    ]
    assert "factors" not in shuffle_schema
    expected = ranking_quality(
        broadcast_model.predict(make_probe_ratings(spark), "drop")
    )
    assert_rows_equal(quality, to_tuples(expected))


@pytest.mark.parametrize("unfitted", ["drop", "null"])
def test_only_rare_item_factors_are_shuffled_with_ratings(
    spark, broadcast_model, unfitted
):
    session = make_size_limited_session(spark, 8_000)
    joined = make_model(session).with_entries(make_probe_ratings(session), unfitted)
    item_shuffle_rows, user_shuffle_rows = sorted(
        n for schema, n in collect_exchange_stats(joined) if "rating" in schema
    )
    assert item_shuffle_rows < N_RATINGS / 8 and user_shuffle_rows <= N_RATINGS
    expected = broadcast_model.with_entries(make_probe_ratings(spark), unfitted)
    assert joined.dtypes == expected.dtypes
    assert_rows_equal(joined, to_tuples(expected))


def test_scoring_supports_large_lookups_without_count_columns(spark, broadcast_model):
    session = make_size_limited_session(spark, 8_000)
    biases = fit_biases(make_skewed_ratings(session))
    users = biases.users.select("user_effect")
    items = biases.items.select("item_effect")
    residuals = replace(biases, users=users, items=items).residuals(
        make_probe_ratings(session)
    )
    assert_rows_equal(
        residuals,
        to_tuples(broadcast_model.biases.residuals(make_probe_ratings(spark))),
    )


def test_gain_by_segment_handles_unknown_keys_and_hot_user_in_one_full_shuffle(
    spark, broadcast_model
):
    session = make_size_limited_session(spark, 8_000)
    skewed_user_id = F.expr("if(row_id % 3 = 0, -7, user_id)")
    gains = gain_by_segment(
        make_model(session),
        make_probe_ratings(session).withColumn("user_id", skewed_user_id),
    )
    rating_shuffles = {
        schema: n for schema, n in collect_exchange_stats(gains) if "rating" in schema
    }
    assert sum(rating_shuffles.values()) < 1.2 * N_RATINGS
    assert all(SALT in schema for schema in rating_shuffles)
    expected = gain_by_segment(
        broadcast_model, make_probe_ratings(spark).withColumn("user_id", skewed_user_id)
    )
    assert_rows_equal(gains, to_tuples(expected))


def test_trained_factors_are_shuffled_losslessly_in_single_precision(
    spark, monkeypatch
):
    fit_results, materialized_dfs = [], []

    def spy_factorize(*args, original=BlockedMatrix.factorize):
        fit_results.append(original(*args))
        return fit_results[-1]

    def spy_materialize(df, *keys, original=Lookup.materialize):
        materialized_dfs.append(df)
        return original(df, *keys)

    ratings = make_skewed_ratings(make_size_limited_session(spark, 10**6))
    biases = fit_biases(ratings)
    monkeypatch.setattr(BlockedMatrix, "factorize", spy_factorize)
    monkeypatch.setattr(Lookup, "materialize", spy_materialize)
    model = add_factors(biases, ratings, SETTINGS)
    shuffle_schemas = [
        schema
        for df in materialized_dfs
        for schema, _ in collect_exchange_stats(df)
        if "factors" in schema
    ]
    assert len(shuffle_schemas) == 2 and all(
        "array<float>" in schema for schema in shuffle_schemas
    )
    for side, lookup in {"user": model.users, "item": model.items}.items():
        vectors = lookup.select(f"{side}_factors").frame
        assert vectors.dtypes[1][1] == "array<double>"
        assert_rows_equal(vectors, to_tuples(fit_results[0].vectors[side]), tolerance=0)


def test_partial_shuffle_preserves_training_curve(spark, monkeypatch):
    shuffled_row_counts = []

    def spy_blocked_matrix(cells, *args, original=factors.blocked_matrix):
        shuffled_row_counts.append(
            sum(n for schema, n in collect_exchange_stats(cells) if "rating" in schema)
        )
        return original(cells, *args)

    def compute_losses(ratings):
        return add_factors(fit_biases(ratings), ratings, SETTINGS).losses

    monkeypatch.setattr(factors, "blocked_matrix", spy_blocked_matrix)
    expected = to_tuples(compute_losses(make_skewed_ratings(spark)))
    assert_rows_equal(
        compute_losses(make_skewed_ratings(make_size_limited_session(spark, 8_000))),
        expected,
        tolerance=1e-6,
    )
    assert shuffled_row_counts[0] == 0 < shuffled_row_counts[1] < N_RATINGS / 4
