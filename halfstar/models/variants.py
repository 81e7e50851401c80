"""Comparison of bias model variants on the same test rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import REG_PARAM
from halfstar.functions.ratings import root_mean_square
from halfstar.functions.reshape import explode_rows
from halfstar.models.bias import fit_regularized, compute_totals
from halfstar.operators.genres import genre_lists
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import partition_into_small_ranges
from halfstar.session import run_in_parallel
from halfstar.sources.storage import materialize


def compare_fit_orders(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalties: Sequence[float] = (0.0, REG_PARAM),
) -> DataFrame:
    """Evaluate item-first and user-first fits, with and without genre effects.

    Returns ``(fit_order, lam, n_scored, rmse)``. The variants are fitted together as elements of
    array columns, so in total they need three scans of the training set and one of the test set.
    """
    variants = list(product(("item_user", "user_item"), map(float, penalties)))
    totals = compute_totals(train, "item")
    centered, n = totals.centered, F.count("*")

    user_effects = []
    item_effects = []
    residual_sums = []
    genre_effects = []
    for index, (order, lam) in enumerate(variants):
        user_adjusted_sum = F.sum(centered - F.col("user_effects")[index])
        if order == "item_user":
            user_effect = F.sum(
                centered - F.col("item_sum") / (F.col("item_n") + lam)
            ) / (n + lam)
            item_effect = F.sum(centered) / (n + lam)
        else:
            user_effect = F.sum(centered) / (n + lam)
            item_effect = user_adjusted_sum / (n + lam)
        user_effects.append(user_effect)
        item_effects.append(item_effect)
        residual_sums.append(user_adjusted_sum - n * item_effect)
        genre_effects.append(
            F.sum(F.col("left_overs")[index]) / (F.sum("item_n") + lam)
        )

    users = Lookup.materialize(
        totals.beside(train)
        .groupBy("user_id")
        .agg(F.array(*user_effects).alias("user_effects")),
        "user_id",
    )
    items = Lookup.materialize(
        attach(train, users, how="inner")
        .groupBy("item_id")
        .agg(
            n.alias("item_n"),
            F.array(*item_effects).alias("item_effects"),
            F.array(*residual_sums).alias("left_overs"),
        )
        .join(movies.select("item_id", "genres"), "item_id", "left"),
        "item_id",
    )
    genres = Lookup.materialize(
        items.frame.groupBy("genres").agg(
            F.array(*genre_effects).alias("genre_effects")
        ),
        "genres",
    )
    items = items.with_frame(attach(items.frame, genres, null_safe=True))
    items = Lookup.materialize(
        items.select("item_effects", "genre_effects").frame, "item_id"
    )

    scores = []
    for index, (order, lam) in enumerate(variants):
        error = centered - F.col("user_effects")[index] - F.col("item_effects")[index]
        errors = {
            order: error,
            f"{order}_genres": error - F.col("genre_effects")[index],
        }
        scores += [
            {
                "fit_order": name,
                "lam": lam,
                "n_scored": n,
                "rmse": root_mean_square(value),
            }
            for name, value in errors.items()
        ]
    return attach(test, users, items, how="inner").agg(explode_rows(scores))


def compare_single_genre_models(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    lam: float = REG_PARAM,
    row_key: str = "row_id",
) -> DataFrame:
    """Return ``(model, n_scored, rmse)`` for the regularized model and two per-genre extensions.

    ``genre`` adds the mean effect of the movie's genres; ``user_genre`` adds the mean of the
    user-specific effects for those genres. Effects not seen in training default to 0.
    """
    spark = train.sparkSession
    model, item_genres = run_in_parallel(
        spark, lambda: fit_regularized(train, lam), lambda: genre_lists(movies)
    )
    items = Lookup.materialize(attach(model.items.frame, item_genres), "item_id")
    residual = (F.col("rating") - model.prediction()).alias("resid")

    train_residuals = attach(train, model.users, items, how="inner").withColumn(
        "resid", residual
    )
    user_genres = Lookup.materialize(
        partition_into_small_ranges(train_residuals, model.n_rows, "user_id", "item_id")
        .select("user_id", "resid", F.explode("genre_list").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n"), F.sum("resid").alias("left_over")),
        "user_id",
        "genre",
    )
    genre_effect = (F.sum("left_over") / (F.sum("n") + lam)).alias("overall")
    genres = Lookup.materialize(
        user_genres.frame.groupBy("genre").agg(genre_effect), "genre"
    )
    user_genres = user_genres.select(
        (F.col("left_over") / (F.col("n") + lam)).alias("taste")
    )

    test_residuals = attach(test, model.users, items, how="inner")
    test_residuals = materialize(
        test_residuals.select(row_key, "user_id", residual, "genre_list")
    )
    exploded_df = test_residuals.withColumn("genre", F.explode_outer("genre_list"))
    mean_effects_df = (
        attach(exploded_df, genres, user_genres)
        .fillna(0.0, ["overall", "taste"])
        .groupBy(row_key, "resid")
        .agg(F.avg("overall").alias("overall"), F.avg("taste").alias("taste"))
    )
    errors = {
        "base": "resid",
        "genre": "resid - overall",
        "user_genre": "resid - taste",
    }
    return mean_effects_df.agg(
        explode_rows(
            {
                "model": name,
                "n_scored": F.count("*"),
                "rmse": root_mean_square(F.expr(error)),
            }
            for name, error in errors.items()
        )
    )
