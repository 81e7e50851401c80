"""Test bucketed joins, which avoid reshuffling ratings when a lookup is too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from halfstar.models.joint import fit_jointly
from halfstar.operators import bucketing
from halfstar.operators.bucketing import BucketedFacts
from halfstar.operators.entities import filter_valid_ratings
from halfstar.operators.lookup import Lookup
from halfstar.operators.spectrum import singular_values
from halfstar.sources.tables import Tables
from tests.comparison import assert_rows_equal, to_tuples


def get_fact_side_plan(joined_df, capsys):
    """Return the section of the physical plan from the join down to its left-side scan."""
    joined_df.select("*").explain()
    plan = capsys.readouterr().out
    return re.search(r"SortMergeJoin.*?FileScan parquet \S*buckets_", plan, re.DOTALL)[
        0
    ]


@pytest.fixture
def facts(shuffling_spark):
    """Build a skewed fact table where half the rows share one join key and some keys are null."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 99 > 0 THEN id % 1000 END AS item_id"
    )
    return shuffling_spark.range(0, 60_000, 1, 48).selectExpr("id", key_expr)


@pytest.fixture
def lookup(shuffling_spark):
    lookup_df = shuffling_spark.range(900).selectExpr(
        "id AS item_id", "id * id AS value"
    )
    return Lookup.materialize(lookup_df, "item_id")


def test_bucketed_joins_match_regular_joins_and_leave_catalog_unchanged(facts, lookup):
    bucketed = BucketedFacts(facts)
    tables_before = facts.sparkSession.catalog.listTables()
    for how in ("inner", "left", "left_anti"):
        actual = bucketed.attach(lookup, how)
        assert_rows_equal(
            actual,
            to_tuples(facts.join(lookup.frame, "item_id", how).select(actual.columns)),
        )
    assert facts.sparkSession.catalog.listTables() == tables_before


def test_bucketed_join_splits_hot_key_without_shuffling_facts(facts, lookup, capsys):
    joined_df = BucketedFacts(facts).attach(lookup)
    assert "Exchange" not in get_fact_side_plan(joined_df, capsys)
    hot_key_counts = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("value") == 49)
    )
    assert max(n_hot for _, n_hot in hot_key_counts.collect()) < 30_000 / 2


@pytest.mark.parametrize(
    "fit",
    [
        lambda ratings: fit_jointly(ratings, max_iterations=3).max_error,
        lambda ratings: singular_values(
            ratings.groupBy("user_id", "item_id").agg(F.avg("rating").alias("value")),
            count=2,
        ),
    ],
    ids=["joint effects", "spectrum"],
)
def test_iterative_fits_bucket_ratings_twice_and_never_reshuffle_them(
    spark, shuffling_spark, small_folder, monkeypatch, capsys, fit
):
    expected = fit(filter_valid_ratings(Tables(spark, small_folder).ratings))
    attach = BucketedFacts.attach
    store = bucketing.store_in_buckets
    joins = []
    layouts = []

    def make_spy(results, func):
        def wrapper(*args):
            results.append(func(*args))
            return results[-1]

        return wrapper

    monkeypatch.setattr(BucketedFacts, "attach", make_spy(joins, attach))
    monkeypatch.setattr(bucketing, "store_in_buckets", make_spy(layouts, store))
    assert fit(
        filter_valid_ratings(Tables(shuffling_spark, small_folder).ratings)
    ) == pytest.approx(expected)
    assert len(layouts) == 2 and len(joins) >= 6
    assert not any(
        "Exchange" in get_fact_side_plan(joined_df, capsys) for joined_df in joins
    )
