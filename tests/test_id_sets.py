import pytest
from pyspark.sql import functions as F

from halfstar.operators.entities import compute_turnover
from halfstar.operators.id_sets import IdSet, with_membership
from halfstar.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.samples import HIGHEST, LOWEST, make_ratings_df

BOUNDARY_IDS = [
    LOWEST,
    LOWEST + 63,
    -65,
    -64,
    -1,
    0,
    31,
    32,
    63,
    64,
    2**32,
    HIGHEST - 64,
    HIGHEST,
]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_membership_is_exact_for_negative_and_large_ids(request, session):
    def make_ids_df(ids):
        return create_small_dataframe(
            request.getfixturevalue(session), [(key,) for key in ids], "id BIGINT"
        )

    query_ids = [
        *BOUNDARY_IDS,
        *BOUNDARY_IDS,
        *(key - 1 for key in BOUNDARY_IDS[1:]),
        *(key + 1 for key in BOUNDARY_IDS[:-1]),
    ]
    id_sets = {
        "is_edge": [*BOUNDARY_IDS, *BOUNDARY_IDS, None],
        "is_other": BOUNDARY_IDS[::2],
        "is_none": [],
    }
    actual = with_membership(
        make_ids_df([*query_ids, None]),
        **{name: IdSet.of(make_ids_df(ids), "id") for name, ids in id_sets.items()}
    )
    expected = [(key, *(key in ids for ids in id_sets.values())) for key in query_ids]
    assert_rows_equal(actual, [*expected, (None, False, False, False)])


def test_bitmap_compresses_dense_ids_without_expanding_sparse_ids(spark, small):
    assert IdSet.of(spark.range(-6400, 6400), "id").words.n_rows == 200
    sparse_ids = spark.range(1000).select(F.xxhash64("id").alias("id"))
    assert IdSet.of(sparse_ids, "id").words.n_rows == 1000
    n_users = small.ratings.select("user_id").distinct().count()
    assert IdSet.of(small.ratings, "user_id").words.n_rows < n_users / 10


def test_reactivated_id_is_neither_new_nor_retained(spark):
    visits = [
        (1, 1),
        (1, 1),
        (2, 1),
        (1, 2),
        (-3, 2),
        (1, 4),
        (2, 4),
        (9, None),
        (None, 5),
    ]
    ratings = make_ratings_df(
        spark, [(user, None, 3.0, period) for user, period in visits]
    )
    expected = [
        ("user", 1, 2, 2, 0, 0, 2),
        ("user", 2, 2, 1, 1, 1, 3),
        ("user", 4, 2, 0, 0, 2, 3),
    ]
    assert_rows_equal(compute_turnover(ratings, F.col("ts")), expected)
