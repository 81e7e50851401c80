"""Expanding-window yearly backtest of the regularized model.

All years are fitted in the same few scans. Each rating is exploded only to the later years in
which its item is rated again, because item effects for other years are never used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.defaults import REG_PARAM
from halfstar.functions.ratings import rmse
from halfstar.functions.times import is_valid_time, utc_year
from halfstar.functions.vectors import constant_array
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import run_in_parallel
from halfstar.sources.storage import materialize


def yearly_backtest(ratings: DataFrame, lam: float = REG_PARAM) -> DataFrame:
    """Score every year but the first with a model fitted on all earlier years.

    Returns ``(year, n_train, n_test, n_scored, rmse_mean, rmse)``, where ``rmse_mean`` is the
    RMSE of predicting the training mean. Ratings without a valid timestamp are excluded.
    """
    dated_ratings = ratings.filter(is_valid_time()).withColumn("year", utc_year())
    item_year_totals = materialize(_totals(dated_ratings, "item_id", "year"))
    years = _build_training_windows(item_year_totals)
    # A period is a year's zero-based index among the distinct years in the data (at most 9,999).
    periods = years.select("period")
    means = constant_array(
        mu for _, mu in sorted(years.frame.select("period", "mu").collect())
    )
    period_ratings = attach(dated_ratings, periods, how="inner")

    item_periods = (
        attach(item_year_totals, periods)
        .groupBy("item_id")
        .agg(F.collect_list("period").alias("rated_in"))
    )
    items, users = run_in_parallel(
        ratings.sparkSession,
        lambda: Lookup.materialize(item_periods, "item_id"),
        lambda: _build_user_histories(period_ratings),
    )

    target = F.col("target")
    mu = means[target]
    user_n, user_total = (
        _value_before_period(column, target) for column in ("counts", "totals")
    )
    baseline = mu + (user_total - user_n * mu) / (user_n + lam)
    item_effects = Lookup.materialize(
        attach(period_ratings, items, users, how="inner")
        .withColumn("target", F.explode("rated_in"))
        .filter(target > F.col("period"))
        .groupBy("item_id", "target")
        .agg(
            (F.sum(F.col("rating") - baseline) / (F.count("*") + lam)).alias(
                "item_effect"
            )
        ),
        "item_id",
        "target",
    )
    scores = (
        attach(
            period_ratings.withColumnRenamed("period", "target"),
            item_effects,
            users,
            how="inner",
        )
        .filter(target > F.col("first_period"))
        .groupBy("year")
        .agg(
            F.count("*").alias("n_scored"),
            rmse(mu).alias("rmse_mean"),
            rmse(baseline + F.col("item_effect")).alias("rmse"),
        )
    )
    return (
        years.frame.filter(F.col("period") > 0)
        .join(scores, "year", "left")
        .fillna({"n_scored": 0})
        .select("year", "n_train", "n_test", "n_scored", "rmse_mean", "rmse")
    )


def _totals(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def _build_training_windows(item_year_totals: DataFrame) -> Lookup:
    """Return each year's period and rating count, and the count and mean over all earlier years."""
    # An unpartitioned window is safe here, as there is only one row per year.
    year_window = Window.orderBy("year")
    prior_years = year_window.rowsBetween(Window.unboundedPreceding, -1)
    yearly = item_year_totals.groupBy("year").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    training_windows = yearly.select(
        "year",
        (F.row_number().over(year_window) - 1).alias("period"),
        F.col("n").alias("n_test"),
        F.sum("n").over(prior_years).alias("n_train"),
        (F.sum("total").over(prior_years) / F.sum("n").over(prior_years)).alias("mu"),
    )
    return Lookup.materialize(training_windows, "year")


def _build_user_histories(period_ratings: DataFrame) -> Lookup:
    """Return each user's cumulative ``counts`` and ``totals`` from their first to last period."""
    user_window = Window.partitionBy("user_id").orderBy("period")
    n_periods = F.coalesce(
        F.lead("period").over(user_window) - F.col("period"), F.lit(1)
    )
    forward_filled = _totals(period_ratings, "user_id", "period").select(
        "user_id",
        "period",
        F.array_repeat(F.sum("n").over(user_window), n_periods).alias("counts"),
        F.array_repeat(F.sum("total").over(user_window), n_periods).alias("totals"),
    )
    history = F.sort_array(F.collect_list(F.struct("period", "counts", "totals")))
    histories = forward_filled.groupBy("user_id").agg(
        F.min("period").alias("first_period"),
        F.flatten(history["counts"]).alias("counts"),
        F.flatten(history["totals"]).alias("totals"),
    )
    return Lookup.materialize(histories, "user_id")


def _value_before_period(history_col: str, period: Column) -> Column:
    """Return a user's cumulative value before ``period``, which must be after their first."""
    return F.get(
        history_col, F.least(period - F.col("first_period"), F.size(history_col)) - 1
    )
