"""Tests for joining a bias model to its training ratings."""

from halfstar.models.bias import fit_biases
from halfstar.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_rows_equal, to_tuples


def test_broadcast_join_runs_after_shuffle_join(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "2000")
    key_exprs = "id AS row_id", "id % 301 AS user_id", "id % 20 AS item_id"
    ratings = session.range(900).selectExpr(*key_exprs, "double(id % 7) AS rating")
    model = fit_biases(ratings)
    assert model.items.fits_broadcast and not model.users.fits_broadcast

    fitted = model.fitted_values(ratings)
    predicted = model.predict(ratings)
    physical_plan = fitted._jdf.queryExecution().executedPlan().toString()
    assert physical_plan.index("BroadcastHashJoin") < physical_plan.index(
        "SortMergeJoin"
    )
    assert fitted.columns == predicted.columns
    assert_rows_equal(fitted, to_tuples(predicted))
