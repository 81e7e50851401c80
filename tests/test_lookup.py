import pytest
from pyspark.sql import functions as F

from halfstar.models.bias import fit_biases
from halfstar.models.factors import blocked_residuals, fit_factor_model
from halfstar.operators import als_placement, lookup
from halfstar.operators.als import FactorSettings
from halfstar.operators.entities import filter_valid_ratings
from halfstar.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    attach,
    attach_with_counts,
)
from halfstar.sources.tables import Tables
from tests.comparison import assert_rows_equal, to_tuples


def make_skewed_facts(spark, hot_key):
    """Build a fact table with the hot key in a third of rows and nulls in a tenth of the rest."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 10 != 1 THEN id % 1009 END AS key"
    return spark.range(0, 60_000, 1, 48).selectExpr(key_expr)


def labels(spark):
    df = spark.range(-1, 900).selectExpr(
        "nullif(id, -1) AS key", "concat('n', id) AS label"
    )
    return Lookup.materialize(df, "key")


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize(
    ("how", "null_safe"),
    [
        ("left", False),
        ("left", True),
        ("inner", False),
        ("left_semi", False),
        ("left_anti", False),
    ],
)
def test_attach_matches_standard_join(request, session, how, null_safe):
    spark = request.getfixturevalue(session)
    facts = make_skewed_facts(spark, 7).coalesce(4)
    label_lookup = labels(spark)
    join_condition = "key <=> other" if null_safe else "key = other"
    reference = facts.join(
        label_lookup.frame.withColumnRenamed("key", "other"),
        F.expr(join_condition),
        how,
    )
    joined = attach(facts, label_lookup, how=how, null_safe=null_safe)
    expected = reference.groupBy(*joined.columns).count()
    assert_rows_equal(joined.groupBy(*joined.columns).count(), to_tuples(expected))


@pytest.mark.parametrize("hot_key", ["7", "5000", "NULL"])
def test_attach_distributes_hot_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined = attach(make_skewed_facts(session, hot_key), labels(session))
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("label")
    )
    assert max(n for _, n, _ in to_tuples(partition_stats)) < 60_000 / 8


def test_attach_with_counts_distributes_hot_key_without_sampling(spark, monkeypatch):
    monkeypatch.delattr(lookup.Salting, "of")
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts = make_skewed_facts(session, 7)
    counts = Lookup.materialize(
        facts.groupBy("key").agg(F.count("*").alias("n")), "key"
    )
    joined = attach_with_counts(facts, counts, "n", 60_000)
    assert_rows_equal(joined.groupBy("key").count(), to_tuples(counts.frame.dropna()))
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("n")
    )
    assert max(n for _, n, _ in to_tuples(partition_stats)) < 60_000 / 8


def test_fit_needs_no_extra_ratings_scans_when_broadcast_is_disabled(
    spark, shuffling_spark, awkward_folder
):
    def fit(session):
        tables = Tables(session, awkward_folder)
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        ratings = filter_valid_ratings(tables.ratings).mapInArrow(
            count_rows, tables.ratings.schema
        )
        model = fit_factor_model(
            ratings, tables.movies, FactorSettings(rank=2, iterations=1)
        )
        return model.users.frame, rows_read.value / model.biases.n_rows

    (users, n_scans), (shuffled_users, n_shuffled_scans) = fit(spark), fit(
        shuffling_spark
    )
    assert_rows_equal(shuffled_users, to_tuples(users), tolerance=1e-5)
    assert n_shuffled_scans == n_scans == 4


def test_hot_key_placement_scans_ratings_once(shuffling_spark, monkeypatch):
    rows_read = shuffling_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    key_exprs = (
        "id AS row_id",
        "id % 301 AS user_id",
        "if(id % 2 = 0, 0, id % 50) AS item_id",
    )
    ratings = shuffling_spark.range(900).selectExpr(
        *key_exprs, "double(id % 5) AS rating", "0 AS fold"
    )
    biases = fit_biases(ratings)
    monkeypatch.setattr(als_placement, "_MIN_SHARE_CELLS", 100)
    monkeypatch.setattr(als_placement, "_WIDE_CELLS_PER_BLOCK", 5)
    with blocked_residuals(
        biases, ratings.mapInArrow(count_rows, ratings.schema), 16, "row_id"
    ):
        assert rows_read.value == 900


def test_attach_matches_int_keys_to_bigint_keys(shuffling_spark):
    facts = (
        make_skewed_facts(shuffling_spark, 7)
        .coalesce(4)
        .select(F.col("key").cast("int"))
    )
    joined = attach(facts, labels(shuffling_spark), how="inner")
    assert joined.count() == facts.filter("key < 900").count()


def test_broadcast_requires_measured_size_within_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    df = session.range(100).selectExpr(
        "id",
        "repeat('x', 200) AS text",
        "array_repeat(id, 50) AS numbers",
        "array('a') AS names",
    )
    lookup = Lookup.measure(df, "id")
    assert lookup.n_rows == 100
    assert lookup.select("names").renamed(names="others").fits_broadcast
    assert not lookup.select("text").fits_broadcast
    assert not lookup.select("numbers").fits_broadcast
    assert not lookup.select(F.lit("never measured")).fits_broadcast


def test_filtering_to_batch_keys_makes_large_lookup_broadcastable(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    label_lookup = labels(session)
    batch = session.range(8).selectExpr("898 + id % 4 AS key")
    filtered_lookup = label_lookup.narrowed_to(batch)
    assert filtered_lookup.fits_broadcast and not label_lookup.fits_broadcast
    assert_rows_equal(filtered_lookup.frame, [(898, "n898"), (899, "n899")])


def test_skew_join_splits_key_skewed_on_both_sides_into_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(lookup, "TILE_ROWS", 20)
    left = spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS a")
    right = spark.range(180).selectExpr("if(id % 3 < 2, id % 3, id) AS key", "id AS b")
    joined = lookup.tiled_skew_join(left, right, "key")
    assert_rows_equal(joined.drop("tile"), to_tuples(left.join(right, "key")))
    tile_sizes = [
        row["count"]
        for row in joined.filter("key = 0").groupBy("tile").count().collect()
    ]
    assert len(tile_sizes) == 5 * 3 and max(tile_sizes) < 2 * 20**2
