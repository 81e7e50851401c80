import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.llm import search
from halfstar.llm.integer_vectors import quantize
from halfstar.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(int(a) * int(b) for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def generate_vectors(distribution):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(1500, 8))
    if distribution == "varied lengths":
        return noise * rng.lognormal(4, 1, (1500, 1))
    if distribution == "tight clusters":
        return np.eye(8)[rng.integers(8, size=1500)] * 1000 + noise * 10
    return np.where(np.arange(1500)[:, None] % 3 == 0, 2, noise)


@pytest.mark.parametrize("shape", ["varied lengths", "tight clusters", "many ties"])
def test_sharded_search_matches_brute_force(spark, shape):
    vectors = dict(enumerate(generate_vectors(shape).astype(int).tolist()))
    vectors_df = create_small_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = search.find_top_inner_products(
        vectors_df.filter("vec_id % 25 = 0"), vectors_df, 10, 280, 25
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, range(0, 1500, 25), 10))


def test_high_thresholds_prune_most_candidates_without_false_negatives():
    vectors = generate_vectors("tight clusters").astype(np.int64)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    norms = np.linalg.norm(vectors, axis=1)
    scores = vectors[:50] @ vectors.T
    thresholds = np.sort(scores)[:, -10]
    rows, columns, _ = search._search_bucket(
        vectors[:50], norms[:50], thresholds, vectors, norms
    )
    assert set(zip(rows, columns)) >= set(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )
    assert len(rows) < scores.size / 5


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [3, 4], 2: [0, 0], 3: [], 4: [-5]}
    valid_vectors |= {5: [2**40, 2**31 + 1], 6: [2**22, 1], 7: [1, 2**31]}
    invalid_rows = [(8, None), (9, [1, None]), (None, [9, 9]), (1, [3, 4]), (1, [2, 9])]
    vectors_df = create_small_dataframe(
        spark, [*valid_vectors.items(), *invalid_rows], VECTORS_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "length")
    assert_rows_equal(
        search.find_top_inner_products(vectors_df, vectors_df, 10, 2),
        brute_force_top_k(valid_vectors, valid_vectors, 10),
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = F.lit([0.5, -0.0001, float("nan"), float("-inf"), 1e30])
    quantized = spark.range(1).select(quantize(vector, 1024)).first()[0]
    assert quantized == [512, -1, None, None, 1024 * 1e30]


def test_accepts_large_components_but_raises_on_score_overflow(spark):
    vectors = {
        1: [1.0, 1.0, 3.0],
        2: [1e30, -1e30, 5.0],
        3: [-1e30, 0.0, 0.0],
        4: [0.0, 0.0, 1.0],
    }
    vectors_df = create_small_dataframe(
        spark, vectors.items(), "vec_id BIGINT, vector ARRAY<DOUBLE>"
    )
    assert_rows_equal(
        search.find_top_inner_products(vectors_df.limit(1), vectors_df, 2),
        [(1, 1, 2, 15), (1, 2, 4, 3)],
    )
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        search.find_top_inner_products(vectors_df.limit(1), vectors_df, 3).collect()
