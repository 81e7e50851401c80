"""High-cardinality aggregations return the same rows when run on small range partitions."""

import pytest

from halfstar.operators import ordering
from halfstar.queries import evaluation, titles
from tests.comparison import assert_matches_sql


@pytest.fixture
def ranges(spark, monkeypatch):
    """Target 100 rows per range partition and record the partition count for each leading key."""
    dataframe_cls = type(spark.range(0))
    partition_counts = {}

    def repartition_spy(
        df, num_partitions, key, *other_keys, original=dataframe_cls.repartitionByRange
    ):
        partition_counts[key] = num_partitions
        return original(df, num_partitions, key, *other_keys)

    monkeypatch.setattr(ordering, "_ROWS_PER_RANGE", 100)
    monkeypatch.setattr(dataframe_cls, "repartitionByRange", repartition_spy)
    return partition_counts


def test_genre_user_counts_use_small_range_partitions(spark, small_folder, ranges):
    result_df = titles.single_genre_stats(spark, small_folder)
    assert_matches_sql(result_df, titles.SINGLE_GENRE_STATS_SQL, small_folder)
    assert ranges["user_id"] > 50


def test_per_fold_item_effects_use_small_range_partitions(spark, small_folder, ranges):
    result_df = evaluation.lambda_cross_validation(spark, small_folder)
    assert_matches_sql(result_df, evaluation.LAMBDA_CROSS_VALIDATION_SQL, small_folder)
    assert ranges["item_id"] > 50


def test_user_genre_effects_use_small_range_partitions(spark, small_folder, ranges):
    result_df = evaluation.single_genre_model(spark, small_folder)
    assert_matches_sql(result_df, evaluation.SINGLE_GENRE_MODEL_SQL, small_folder)
    assert ranges["user_id"] > 50


def test_per_penalty_item_effects_use_small_range_partitions(
    spark, small_folder, ranges
):
    result_df = evaluation.bias_model_comparison(spark, small_folder)
    assert_matches_sql(result_df, evaluation.BIAS_MODEL_COMPARISON_SQL, small_folder)
    assert ranges["item_id"] > 50
