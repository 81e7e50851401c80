"""Model evaluation: overall error, error by segment and confidence intervals."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import RATING_STEP, SEED, TOP_K
from halfstar.functions.ratings import clip_to_scale, rmse, root_mean_square
from halfstar.functions.reshape import explode_rows
from halfstar.functions.text import release_year
from halfstar.functions.times import calendar_columns, utc_year
from halfstar.functions.vectors import dot, elementwise
from halfstar.models.bias import TIME_TERMS, BiasModel, compute_group_effects
from halfstar.models.factors import FactorModel
from halfstar.operators.bootstrap import resampled_sums
from halfstar.operators.entities import SIDES, union_sides
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import top_k
from halfstar.sources.storage import materialize, materialize_with_metrics

# The nested predictors within one fitted model: each is named after the last effect it adds.
NESTED_TERMS = {
    "mean": (),
    "item": ("item",),
    "user": ("item", "user"),
    "genres": ("item", "user", "genres"),
    "hour": ("item", "user", "genres", "hour"),
    "weekday": ("item", "user", "genres", "weekday"),
}

# Predictions that agree to this many decimals count as equal when they are binned or ranked.
_DECIMALS = 9


def add_nested_predictions(model: BiasModel, df: DataFrame) -> DataFrame:
    """Add ``pred_mean`` through ``pred_weekday``. A prediction is null if an effect is missing."""
    predictions = [
        model.prediction(terms).alias(f"pred_{name}")
        for name, terms in NESTED_TERMS.items()
    ]
    return model.with_effects(df).select(*df.columns, *predictions)


def score_terms(
    model: BiasModel, test: DataFrame, predictors: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``(model, n_test, n_scored, rmse)`` for each named set of effects in one scan.

    Only test rows with a known user and item are counted. Rows with an unseen hour or weekday are
    not scored by the predictors that use that term.
    """
    scores = [
        {
            "model": name,
            "n_test": F.count("*"),
            "n_scored": F.count(pred),
            "rmse": rmse(pred),
        }
        for name, pred in zip(
            predictors, map(model.prediction, predictors.values()), strict=True
        )
    ]
    return model.with_effects(test, "inner").agg(explode_rows(scores))


def score_all_term_subsets(model: BiasModel, test: DataFrame) -> DataFrame:
    """Run :func:`score_terms` on every subset of the fitted effects, as an ablation study."""
    terms = (*model.terms, *(() if model.slots is None else TIME_TERMS))
    subsets = [
        subset for size in range(len(terms) + 1) for subset in combinations(terms, size)
    ]
    return score_terms(
        model, test, {"+".join(("mean", *subset)): subset for subset in subsets}
    )


def error_by_segment(model: BiasModel, test: DataFrame) -> DataFrame:
    """Compute the mean error and RMSE by user and item rating-count band.

    A band is the number of digits in the key's training rating count, or 0 for an unseen key.
    """
    return (
        model.predict(test, "zero")
        .groupBy(*_count_bands())
        .agg(
            F.count("*").alias("n"),
            F.avg(F.col("pred") - F.col("rating")).alias("mean_error"),
            rmse(F.col("pred")).alias("rmse"),
        )
    )


def gain_by_segment(model: FactorModel, test: DataFrame) -> DataFrame:
    """Compare RMSE without and with latent factors, in the bands of :func:`error_by_segment`."""
    bias_rmse = rmse(F.col("base"))
    factor_rmse = rmse(F.col("pred"))
    return (
        model.with_entries(test, "zero")
        .groupBy(*_count_bands())
        .agg(
            F.count("*").alias("n"),
            bias_rmse.alias("rmse_effects"),
            factor_rmse.alias("rmse"),
            (bias_rmse - factor_rmse).alias("gain"),
        )
    )


def compute_drift(old_model: FactorModel, new_model: FactorModel) -> DataFrame:
    """Measure parameter drift between a model and an updated version, per ``side`` and ``band``.

    A ``band`` is the number of digits in a key's rating count in the old model; new keys are in
    band 0 and are compared with zero. Of a band's ``n_keys``, ``n_updated`` received a total of
    ``n_ratings`` new ratings. ``effect_shift`` and ``vector_shift`` are the root mean square
    distances between the old and new parameters of those updated keys.
    """
    before, after = (
        union_sides(model.users.frame, model.items.frame.drop("genres_effect"))
        for model in (old_model, new_model)
    )
    before = before.withColumnsRenamed(
        {name: f"old_{name}" for name in ("n", "effect", "factors")}
    )
    rank = new_model.settings.rank
    n_added = F.col("n") - F.zeroifnull("old_n")
    shifts = {
        "effect_shift": F.col("effect") - F.zeroifnull("old_effect"),
        "vector_shift": F.sqrt(dot("step", "step", rank)),
    }
    return (
        after.join(before, ["side", "id"], "left")
        .withColumn(
            "step", elementwise("factors[{i}] - zeroifnull(old_factors[{i}])", rank)
        )
        .groupBy("side", _digit_count("old_n").alias("band"))
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if(n_added > 0).alias("n_updated"),
            F.sum(n_added).alias("n_ratings"),
            *(
                root_mean_square(F.when(n_added > 0, shift)).alias(name)
                for name, shift in shifts.items()
            ),
        )
    )


def _digit_count(count_col: str) -> Column:
    return F.zeroifnull(F.length(F.col(count_col).cast("string")))


def _count_bands() -> list[Column]:
    return [_digit_count(f"{side}_n").alias(f"{side}_band") for side in SIDES]


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Bin predictions by rating step and report mean prediction, mean rating and (clipped) RMSE."""
    pred = F.col("pred")
    stars = F.floor(pred / RATING_STEP + 0.5 + 10.0**-_DECIMALS) * RATING_STEP
    return scored.groupBy(stars.alias("stars")).agg(
        F.count("*").alias("n"),
        F.avg(pred).alias("avg_pred"),
        F.avg("rating").alias("avg_rating"),
        rmse(pred).alias("rmse"),
        rmse(clip_to_scale(pred)).alias("rmse_clipped"),
    )


def decompose_yearly_means(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Decompose each year's mean rating into item, user and genre contributions.

    ``remainder`` is the unexplained part of the year's deviation from the global mean.
    """
    return (
        model.predict(ratings, "drop")
        .groupBy(*calendar_columns("year"))
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("avg_rating"),
            *(F.avg(f"{term}_effect").alias(f"{term}_part") for term in model.terms),
            F.avg(F.col("rating") - F.col("pred")).alias("remainder"),
        )
    )


def compute_age_effects(
    model: BiasModel, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``(age, n, effect)``: the mean residual by movie age in years at rating time.

    The age is null if the title has no release year or the rating has no valid timestamp.
    """
    release_years = Lookup.measure(
        movies.select("item_id", release_year().alias("released")), "item_id"
    )
    residuals = attach(model.residuals(ratings), release_years, skewed_like=ratings)
    return compute_group_effects(
        residuals, (utc_year() - F.col("released")).alias("age")
    )


def rmse_interval(
    scored: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Return one row ``(n_scored, rmse, low, high)``: RMSE with a bootstrap percentile interval.

    Resampling is by user (a cluster bootstrap), since a user's errors are not independent.
    """
    per_user = scored.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.sum((F.col("pred") - F.col("rating")) ** 2).alias("squares"),
    )
    per_user, metrics = materialize_with_metrics(
        per_user, n=F.sum("n"), rmse=F.sqrt(F.sum("squares") / F.sum("n"))
    )
    resamples = resampled_sums(per_user, "user_id", ["n", "squares"], n_resamples, seed)
    return resamples.agg(
        F.lit(metrics["n"] or 0).cast("bigint").alias("n_scored"),
        F.lit(metrics["rmse"]).cast("double").alias("rmse"),
        *_percentile_interval(F.sqrt(F.col("squares") / F.col("n")), confidence),
    )


def gain_intervals(
    model: BiasModel,
    test: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(term, gain, low, high)``: each effect's RMSE reduction over the preceding terms.

    Both predictors are scored on the same user resamples (a paired bootstrap), so the interval of
    their difference is far narrower than that of either RMSE. If it contains 0, the gain is not
    statistically significant. An unseen hour or weekday has an effect of 0.
    """
    df = model.with_effects(test, "inner").fillna(
        0.0, [f"{unit}_effect" for unit in TIME_TERMS]
    )
    squared_errors = [
        F.sum((model.prediction(terms) - F.col("rating")) ** 2).alias(name)
        for name, terms in NESTED_TERMS.items()
    ]
    name_by_terms = {terms: name for name, terms in NESTED_TERMS.items()}
    gains = {
        name: F.expr(f"sqrt(`{name_by_terms[terms[:-1]]}` / n) - sqrt(`{name}` / n)")
        for name, terms in NESTED_TERMS.items()
        if terms
    }
    measures = ["n", *NESTED_TERMS]
    per_user = materialize(
        df.groupBy("user_id").agg(F.count("*").alias("n"), *squared_errors)
    )
    observed = per_user.agg(*(F.sum(name).alias(name) for name in measures))
    resamples = resampled_sums(per_user, "user_id", measures, n_resamples, seed)

    is_resample = F.col("resample").isNotNull()
    gain = F.col("gain")
    return (
        resamples.unionByName(observed, allowMissingColumns=True)
        .select(
            "resample",
            explode_rows(
                {"term": name, "gain": value} for name, value in gains.items()
            ),
        )
        .groupBy("term")
        .agg(
            F.max(F.when(~is_resample, gain)).alias("gain"),
            *_percentile_interval(F.when(is_resample, gain), confidence),
        )
    )


def ranking_quality(
    scored: DataFrame, k: int = TOP_K, row_key: str = "row_id"
) -> DataFrame:
    """Compute the mean rating of users' top ``k`` rows ranked by ``base``, ``pred`` and ``rating``.

    Users with at most ``k`` rows are excluded, since every ranking selects the same rows for them.
    """
    rankers = {
        "top_effects": F.round("base", _DECIMALS),
        "top_hybrid": F.col("pred"),
        "top_ideal": F.col("rating"),
    }
    candidates = scored.select(
        "user_id",
        row_key,
        "rating",
        F.posexplode(F.array(*rankers.values())).alias("ranker", "score"),
    )
    # Keep k + 1 rows to detect which users have more than k.
    top_k_means = (
        top_k(candidates, ["user_id", "ranker"], [F.desc("score"), row_key], k + 1)
        .groupBy("user_id", "ranker")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.when(F.col("position") <= k, F.col("rating"))).alias("liking"),
        )
        .filter(F.col("n") > k)
    )
    return top_k_means.agg(
        F.count_if(F.col("ranker") == 0).alias("n_users"),
        *(
            F.avg(F.when(F.col("ranker") == index, F.col("liking"))).alias(name)
            for index, name in enumerate(rankers)
        ),
    )


def _percentile_interval(value: Column, confidence: float) -> list[Column]:
    tail = (1 - confidence) / 2
    return [
        F.percentile(value, tail).alias("low"),
        F.percentile(value, 1 - tail).alias("high"),
    ]
