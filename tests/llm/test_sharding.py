import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.llm.sharding import (
    Exchange,
    sample_hypergeometric,
    build_read_plan,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def round_robin_slots(n_rows, n_shards):
    return [(row % n_shards, row // n_shards) for row in range(n_rows)]


def assert_goodness_of_fit(observed, expected):
    """Run a two-sided chi-squared test, which also rejects counts that fit too well to be random."""
    statistic = np.sum(np.subtract(observed, expected) ** 2 / expected)
    dof = len(observed) - 1
    assert abs(statistic - dof) < 4 * math.sqrt(2 * dof)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    group_sizes = np.array([4, 0, 3, 5])
    sample_counts = Counter(
        tuple(sample_hypergeometric(rng, group_sizes, 5)) for _ in range(10_000)
    )
    probabilities = [
        math.prod(map(math.comb, group_sizes, sample)) / math.comb(12, 5)
        for sample in sample_counts
    ]
    assert sum(probabilities) == pytest.approx(1)
    assert_goodness_of_fit(
        list(sample_counts.values()), np.multiply(probabilities, 10_000)
    )


def test_separately_sampled_counts_match_marginals_for_a_trillion_documents():
    sizes = np.array(
        [10**12, 0, 1, *np.random.default_rng(1).integers(10**10, size=34)]
    )
    exchange = Exchange(sizes, n_shards=24, n_pieces=50, seed=-3)
    matrix = np.array([exchange.counts_from(source) for source in range(len(sizes))])
    assert matrix.min() == 0 and (matrix.sum(axis=1) == sizes).all()
    assert (matrix.sum(axis=0) == exchange.piece_sizes()).all()
    assert np.ptp(matrix.sum(axis=0).reshape(24, 50).sum(axis=1)) <= 1


def test_shard_assignments_are_uniformly_distributed():
    exchanges = (Exchange(np.array([3, 0, 2]), 3, 1, seed) for seed in range(3000))
    assignment_counts = Counter(
        tuple(np.hstack([*map(exchange.destinations, range(3))]))
        for exchange in exchanges
    )
    assert len(assignment_counts) == 30
    assert_goodness_of_fit(list(assignment_counts.values()), 100)


def test_shards_have_exact_sizes_and_are_uncorrelated_with_input_order(spark, capsys):
    input_df = spark.range(0, 4000, 1, 1).union(spark.range(4000, 10_001, 1, 9))
    sharded_df = shuffle_into_shards(input_df, 3)
    assert_rows_equal(sharded_df.select("shard", "slot"), round_robin_slots(10_001, 3))
    ids, shards, slots = np.array(sorted(to_tuples(sharded_df))).T
    assert ids.tolist() == list(range(10_001))
    assert_goodness_of_fit(
        np.histogram2d(ids, shards * 3334 + slots, bins=20)[0].ravel(), 10_001 / 400
    )
    is_ascending = np.diff(ids[np.lexsort((slots, shards))]) > 0
    assert is_ascending.mean() == pytest.approx(0.5, abs=0.02)

    sharded_df.select("*").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_shuffle_is_deterministic_per_seed_regardless_of_read_partitioning(spark):
    session = spark.newSession()
    input_df = session.range(0, 500, 1, 6)
    sharded_df = shuffle_into_shards(input_df, 4, seed=1)
    baseline = to_tuples(sharded_df)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    assert_rows_equal(sharded_df.select("*"), baseline)
    assert_rows_equal(shuffle_into_shards(input_df, 4, seed=1), baseline)
    assert (
        len(set(to_tuples(shuffle_into_shards(input_df, 4, seed=2))) & set(baseline))
        < 10
    )


@pytest.mark.parametrize("n_shards", [1, 7, 60])
def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark, n_shards):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), *[(3, "a copy")] * 30]
    docs = with_conflicting_columns(
        documents(spark, rows), "origin", "piece", "Shard", "slot"
    )
    sharded_rows = shuffle_into_shards(docs, n_shards).collect()
    assert_columns_preserved(sharded_rows)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert sorted((row.shard, row.slot) for row in sharded_rows) == sorted(
        round_robin_slots(41, n_shards)
    )
    assert shuffle_into_shards(docs.limit(0), n_shards).count() == 0


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    assert write_shards(spark.range(101), str(tmp_path), 2).count() == 101
    files = sorted((tmp_path / "shards" / "v1" / "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(51))
    with pytest.raises(ValueError, match="at least one shard"):
        write_shards(spark.range(1), str(tmp_path), 0)


def test_read_plan_resumes_from_any_slot_of_latest_shuffle(spark, tmp_path):
    folder = tmp_path / "epoch [1] 100%"
    input_df = spark.range(101).withColumn("_metadata", F.lit(1))
    write_shards(input_df.limit(0), str(folder), 2)
    assert build_read_plan(spark, str(folder)).count() == 0

    stored_rows = sorted(
        to_tuples(write_shards(input_df, str(folder), 2)["shard", "slot", "id"])
    )
    for from_slot in (0, 12, 30, 50, 51):
        actual = []
        for entry in build_read_plan(spark, str(folder), from_slot).collect():
            assert (folder / entry.file).stat().st_size == entry.n_bytes
            remaining_rows = (
                pq.ParquetFile(folder / entry.file)
                .read(["slot", "id"])
                .slice(entry.skip)
            )
            actual += [(entry.shard, *row) for row in to_tuples(remaining_rows)]
        assert actual == [row for row in stored_rows if row[1] >= from_slot]
