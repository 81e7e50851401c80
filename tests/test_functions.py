import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.functions import ratings, times, vectors
from halfstar.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.samples import HIGHEST, LOWEST


def assert_expression_results(spark, schema, cases, *expressions):
    """Assert that the expressions return the expected results for each input value in `cases`."""
    inputs = create_small_dataframe(spark, [(value,) for value in cases], schema)
    expected = [(value, *results) for value, results in cases.items()]
    assert_rows_equal(inputs.select("*", *expressions), expected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_calendar_columns_use_utc_regardless_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    cases = {
        0: (datetime(1970, 1, 1), 1970, 0, 5),
        -1: (datetime(1969, 12, 31, 23, 59, 59), 1969, 23, 4),
        259_200: (datetime(1970, 1, 4), 1970, 0, 1),
        946_684_799: (datetime(1999, 12, 31, 23, 59, 59), 1999, 23, 6),
        1_678_588_200: (datetime(2023, 3, 12, 2, 30), 2023, 2, 1),
        times.MIN_EPOCH_SECONDS: (datetime(1, 1, 1), 1, 0, 2),
        times.MAX_EPOCH_SECONDS: (datetime(9999, 12, 31, 23, 59, 59), 9999, 23, 6),
    }
    invalid_timestamps = [
        None,
        times.MIN_EPOCH_SECONDS - 1,
        times.MAX_EPOCH_SECONDS + 1,
        LOWEST,
        HIGHEST,
    ]
    cases |= dict.fromkeys(invalid_timestamps, (None,) * 4)
    calendar_cols = times.calendar_columns("year", "hour", "weekday")
    assert_expression_results(
        session, "ts BIGINT", cases, times.utc_datetime(), *calendar_cols
    )


def test_dates_and_periods_round_down_before_epoch(spark):
    cases = {
        -1: (date(1969, 12, 31), -1),
        3599: (date(1970, 1, 1), 0),
        None: (None, None),
    }
    assert_expression_results(
        spark,
        "ts BIGINT",
        cases,
        times.utc_date(),
        times.period_number(times.SECONDS_PER_HOUR),
    )


def test_rating_predicates_and_clipping(spark):
    cases = {
        0.5: (False, True, True, 0.5),
        3.25: (False, True, False, 3.25),
        0.0: (False, True, False, 0.5),
        math.inf: (False, False, False, 5.0),
        None: (True, False, None, None),
    }
    predicates = [
        ratings.is_missing_rating(),
        ratings.is_finite_rating(),
        ratings.is_on_scale(),
    ]
    assert_expression_results(
        spark,
        "rating DOUBLE",
        cases,
        *predicates,
        ratings.clip_to_scale(F.col("rating")),
    )
    assert_expression_results(
        spark, "rating DOUBLE", {math.nan: (True, False, False)}, *predicates
    )


def test_vector_expressions(spark):
    pairs = create_small_dataframe(
        spark,
        [([1.0, 2.0], [3.0, -4.0]), ([1.0, 0.0], None)],
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>",
    )
    results = pairs.select(
        vectors.dot("a", "b", 2),
        vectors.elementwise("a[{i}] + {i}", 2),
        vectors.constant_array([1 / 3, None]),
    )
    expected = [(-5.0, [1.0, 3.0], [1 / 3, None]), (None, [1.0, 1.0], [1 / 3, None])]
    assert_rows_equal(results, expected, tolerance=0)


def test_matrix_round_trips_through_sliced_arrow_list_array():
    matrix = np.arange(12.0).reshape(3, 4).T
    assert (
        vectors.to_matrix(vectors.to_list_array(matrix).slice(1, 2)) == matrix[1:3]
    ).all()
