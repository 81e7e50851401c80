"""Cold-start estimation of a movie's effect and latent factors from its genres.

A ridge regression maps individual genres to the factor model's effects and factors for rated movies
(Gantner et al., 2010). An estimate is an intercept plus one term per genre. The most common genres
are fitted jointly, from normal equations accumulated per partition. Each remaining genre is fitted
independently on the residuals, so the number of genres is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import REG_PARAM
from halfstar.functions.ratings import rmse
from halfstar.functions.text import single_genres
from halfstar.functions.vectors import constant_array, dot, elementwise, to_matrix
from halfstar.models.factors import FactorModel
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import create_small_dataframe
from halfstar.sources.storage import materialize, read_table, write_tables

MAX_JOINT_GENRES = 256
# Ridge penalty on genre terms, equivalent to the weight of this many heavily rated movies.
GENRE_PENALTY = 5.0


@dataclass(frozen=True)
class GenreEstimator:
    """An intercept (``baseline``) and a ``term`` per ``genre``, each as ``[effect, *factors]``."""

    baseline: list[float]
    terms: Lookup

    def estimate(self, movies: DataFrame) -> DataFrame:
        """Estimate ``(item_id, effect, factors)`` for each movie, rated or not, from ``genres``.

        Genres unseen in training contribute zero. Identical genre sets get identical estimates.
        """
        estimate = F.col("estimate")
        return self.with_estimates(_genre_sets(movies)).select(
            "item_id",
            estimate[0].alias("effect"),
            F.slice(estimate, 2, len(self.baseline) - 1).alias("factors"),
        )

    def save(self, path: str) -> None:
        """Write the tables ``genre_baseline`` and ``genre_terms``."""
        spark = self.terms.frame.sparkSession
        baseline = create_small_dataframe(
            spark, [(self.baseline,)], "term ARRAY<DOUBLE>"
        )
        write_tables(path, genre_baseline=baseline, genre_terms=self.terms.frame)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenreEstimator:
        """Read an estimator written by :meth:`save`."""
        terms = Lookup.measure(read_table(spark, path, "genre_terms"), "genre")
        return cls(read_table(spark, path, "genre_baseline").first()["term"], terms)

    def with_estimates(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column, computed once per distinct ``genre_set``."""
        exploded = df.select("genre_set").distinct().select("*", _explode_genres())
        total = elementwise(
            "baseline[{i}] + zeroifnull(sum(term[{i}]))", len(self.baseline)
        )
        estimates = (
            attach(exploded, self.terms)
            .withColumn("baseline", constant_array(self.baseline))
            .groupBy("genre_set", "baseline")
            .agg(total.alias("estimate"))
        )
        return attach(df, Lookup.materialize(estimates.drop("baseline"), "genre_set"))


def fit_genre_estimator(
    model: FactorModel,
    movies: DataFrame,
    penalty: float = GENRE_PENALTY,
    joint_genres: int = MAX_JOINT_GENRES,
) -> GenreEstimator:
    """Fit an estimator on the model's items that appear in ``movies``. The model is not modified.

    Parameters of movies with few ratings are noisy, so a movie with ``n`` ratings is weighted by
    ``n / (n + 14)``. If there are no rated movies, all estimates are zero.
    """
    n_targets = model.settings.rank + 1
    weight = F.col("item_n") / (F.col("item_n") + REG_PARAM)
    item_params = F.array_prepend(
        "item_factors", F.col("item_effect") + F.col("genres_effect")
    )
    genre_sets = materialize(
        model.items.frame.join(_genre_sets(movies), "item_id")
        .withColumns({"share": weight, "learned": item_params})
        .groupBy("genre_set")
        .agg(
            F.sum("share").alias("weight"),
            elementwise("sum(share * learned[{i}]) / sum(share)", n_targets).alias(
                "target"
            ),
        )
    )
    genre_weights = (
        genre_sets.select("weight", _explode_genres())
        .groupBy("genre")
        .agg(F.sum("weight").alias("n"))
    )
    top_genres = [
        row.genre
        for row in genre_weights.orderBy(F.desc("n"), "genre").take(joint_genres)
    ]
    baseline, *terms = _solve_jointly(
        genre_sets, top_genres, n_targets, penalty
    ).tolist()
    joint_terms = create_small_dataframe(
        movies.sparkSession, zip(top_genres, terms), "genre STRING, term ARRAY<DOUBLE>"
    )
    joint_estimator = GenreEstimator(baseline, Lookup.measure(joint_terms, "genre"))

    rare_term_expr = (
        f"sum(weight * (target[{{i}}] - estimate[{{i}}])) / (sum(weight) + {penalty}D)"
    )
    rare_terms = (
        joint_estimator.with_estimates(genre_sets)
        .select("*", _explode_genres())
        .filter(~F.col("genre").isin(top_genres))
        .groupBy("genre")
        .agg(elementwise(rare_term_expr, n_targets).alias("term"))
    )
    return replace(
        joint_estimator,
        terms=Lookup.materialize(joint_terms.union(rare_terms), "genre"),
    )


def evaluate_estimates(
    model: FactorModel, estimates: DataFrame, test: DataFrame
) -> DataFrame:
    """Add each movie's training rating count ``n`` and its RMSEs on test ratings by known users.

    ``rmse_user`` uses the mean plus the user effect. ``rmse_effects`` adds the estimated effect,
    and ``rmse`` also adds the dot product of the estimated factors and the user factors.
    """
    user_pred = model.biases.prediction(["user"])
    effects_pred = user_pred + F.col("effect")
    errors = (
        attach(test, model.users, Lookup.measure(estimates, "item_id"), how="inner")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_test"),
            rmse(user_pred).alias("rmse_user"),
            rmse(effects_pred).alias("rmse_effects"),
            rmse(
                effects_pred + dot("user_factors", "factors", model.settings.rank)
            ).alias("rmse"),
        )
    )
    counts = model.items.frame.select("item_id", F.col("item_n").alias("n"))
    evaluated = estimates.join(counts, "item_id", "left").join(
        errors, "item_id", "left"
    )
    columns = "item_id", "n", "effect", "factors", *errors.columns[1:]
    return evaluated.fillna(0, ["n", "n_test"]).select(*columns)


def _genre_sets(movies: DataFrame) -> DataFrame:
    sorted_genres = F.concat_ws("|", F.sort_array(single_genres()))
    return movies.select("item_id", sorted_genres.alias("genre_set"))


def _explode_genres() -> Column:
    """Explode ``genre_set`` to one row per genre. An empty set yields an empty-string genre."""
    return F.explode(F.split("genre_set", r"\|")).alias("genre")


def _solve_jointly(
    genre_sets: DataFrame, genres: list[str], n_targets: int, penalty: float
) -> np.ndarray:
    """Solve the ridge regression, returning the unpenalized intercept, then one term per genre."""
    n_features = len(genres) + 1

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((n_features, n_features + n_targets))
        for batch in batches:
            genre_lists = pc.split_pattern(batch["genre_set"], "|")
            indices = pc.index_in(
                genre_lists.flatten(), pa.array(genres, pa.string())
            ).fill_null(-1)
            features = np.zeros((batch.num_rows, n_features))
            features[:, 0] = features[
                genre_lists.value_parent_indices(), indices.to_numpy() + 1
            ] = 1
            weighted = features.T * batch["weight"].to_numpy()
            equations += weighted @ np.hstack((features, to_matrix(batch["target"])))
        yield pa.record_batch(
            {"place": np.arange(equations.size), "value": equations.ravel()}
        )

    partial_sums = genre_sets.mapInArrow(
        accumulate_normal_equations, "place BIGINT, value DOUBLE"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    flat = np.bincount(
        sums["place"].to_numpy(),
        sums["value"].to_numpy(),
        n_features * (n_features + n_targets),
    )
    gram, rhs = np.hsplit(flat.reshape(n_features, -1), [n_features])
    return np.linalg.lstsq(gram + penalty * np.diag(np.arange(n_features) > 0), rhs)[0]
