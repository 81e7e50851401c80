"""Queries that tune, train and evaluate the factor model, including the end-to-end study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import fit_genre_model
from halfstar.models.blend import Blend, blend_errors
from halfstar.models.cold_start import (
    GenreEstimator,
    fit_genre_estimator,
    evaluate_estimates,
)
from halfstar.models.evaluation import gain_by_segment, ranking_quality
from halfstar.models.store import ModelStore
from halfstar.operators.entities import union_sides, filter_valid_ratings
from halfstar.operators.spectrum import singular_values
from halfstar.plans.lifecycle import Releases, admit_new_users, learn_from_stream
from halfstar.plans.modelling import rank_models, validate
from halfstar.plans.saved_models import (
    resolve_model_version,
    factor_model,
    save_atomically,
    train_live_model,
    create_trainer,
    tuning_folder,
)
from halfstar.plans.service import ModelService, retrain_and_compare
from halfstar.plans.stages import Stages
from halfstar.plans.study import run_study
from halfstar.queries.shared_sql import EVENTS, GENRE_MODEL, VALID_RATING
from halfstar.session import run_in_parallel, create_small_dataframe
from halfstar.sources.named_tables import catalog_table_name
from halfstar.sources.storage import job_folder, write_table
from halfstar.sources.tables import Tables


def residual_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 30 largest singular values of the bias residuals to guide rank selection."""
    tables = Tables(spark, sf_dir)
    ratings = filter_valid_ratings(tables.ratings)
    values = singular_values(
        fit_genre_model(ratings, tables.movies).residual_matrix(ratings)
    )
    return create_small_dataframe(
        spark, enumerate(values, start=1), "position INT, singular_value DOUBLE"
    )


def mf_tune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the factor model's rank and penalty and save the best hyperparameters."""
    return create_trainer(Tables(spark, sf_dir)).tune().save(tuning_folder(spark))


def mf_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Factorize the bias residuals into user and movie latent factors and save the model."""
    model = train_live_model(Tables(spark, sf_dir))
    return union_sides(
        model.users.select("user_n", "user_factors").frame,
        model.items.select("item_n", "item_factors").frame,
    )


def mf_training_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved factor model's training error and loss after each iteration."""
    return factor_model(Tables(spark, sf_dir)).losses.orderBy("iteration")


def mf_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each held-out rating as the bias prediction plus the learned interaction."""
    tables = Tables(spark, sf_dir)
    return factor_model(tables).predict(
        filter_valid_ratings(tables.probe_ratings).drop("ts"), "drop"
    )


def mf_ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the relevance of the factor model's top-ranked movies against two baselines."""
    return ranking_quality(mf_predict(spark, sf_dir))


def mf_fold_in_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold in users who joined after training and save the result as a new model version."""
    tables = Tables(spark, sf_dir)
    store, parent_version = resolve_model_version(tables)
    fold_in_version = admit_new_users(store, parent_version, tables.read("rating_feed"))
    return store.table(fold_in_version.name, "newcomers").withColumnsRenamed(
        {"user_n": "n", "user_effect": "effect", "user_factors": "factors"}
    )


def mf_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deploy the trained, fold-in and streamed versions in order, roll back, and compare them.

    The catalog table ``live_predictions`` always holds the live version's predictions for
    ``later_ratings``.
    """
    tables = Tables(spark, sf_dir)
    source_store, selected_version = resolve_model_version(tables)
    root_version = source_store.lineage(selected_version.name)[0]
    store = ModelStore(spark, job_folder(spark, "model-history"))
    later_ratings = filter_valid_ratings(tables.read("later_ratings"))
    releases = Releases(
        store, later_ratings, catalog_table_name(spark, "live_predictions")
    )

    trained_version = store.add_trained(
        "trained",
        root_version.training_input,
        root_version.recipe,
        lambda: source_store.load(root_version.name),
    )
    releases.put_live(trained_version.name)
    fold_in_version = admit_new_users(
        store, trained_version, tables.read("rating_feed")
    )
    releases.put_live(fold_in_version.name)
    feed = tables.stream("rating_feed")
    checkpoint_folder = f"{store.folder}/streams"
    streamed_version, _ = learn_from_stream(
        store, fold_in_version, feed, tables.movies, checkpoint_folder
    )
    releases.put_live(streamed_version.name)

    releases.put_live(trained_version.name)
    return releases.measure([trained_version, fold_in_version, streamed_version])


# The columns of mf_version_history that don't depend on the learned factors.
VERSION_SIZES_SQL = f"""
WITH {GENRE_MODEL}, {EVENTS},
versions(number, version, parent) AS (
    VALUES (1, 'trained', NULL), (2, 'folded', 'trained'), (3, 'streamed', 'folded')),
learned AS (
    SELECT 1 AS first_by, user_id, item_id FROM train
    UNION ALL SELECT if(user_n IS NULL AND item_n IS NOT NULL, 2, 3), user_id, item_id
    FROM events LEFT JOIN by_user USING (user_id) LEFT JOIN by_item USING (item_id) WHERE {VALID_RATING}),
scored AS (
    SELECT greatest(u.first_by, i.first_by) AS first_by FROM later_ratings
    JOIN (SELECT user_id, min(first_by) AS first_by FROM learned GROUP BY ALL) u USING (user_id)
    JOIN (SELECT item_id, min(first_by) AS first_by FROM learned GROUP BY ALL) i USING (item_id)
    WHERE {VALID_RATING})
SELECT version, parent, number = 1 AS is_live, count(*) FILTER (first_by = number) AS n_added,
    count(first_by) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items,
    (SELECT count(*) FROM scored WHERE scored.first_by <= number) AS n_scored
FROM versions LEFT JOIN learned ON first_by <= number GROUP BY number, version, parent"""


def final_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the saved factor model on held-out ratings and compare its error to the target."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "validation")
    return validate(
        factor_model(tables), filter_valid_ratings(tables.probe_ratings), folder
    )


def mf_rmse_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare factor model and bias-only RMSE, segmented by user and movie rating counts."""
    tables = Tables(spark, sf_dir)
    return gain_by_segment(
        factor_model(tables), filter_valid_ratings(tables.probe_ratings)
    )


def mf_tune_train_serve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and train one model, score probe ratings and requests, and generate recommendations."""
    return ModelService(Tables(spark, sf_dir), job_folder(spark, "service")).run_all()


def retrain_and_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain with the rating feed and promote the model with the lower error on later ratings."""
    tables = Tables(spark, sf_dir)
    return retrain_and_compare(
        factor_model(tables), tables, job_folder(spark, "promotion")
    )


def cold_start_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each movie's bias and latent factors from its genres and evaluate the estimates."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "cold-start")
    model = factor_model(tables)
    fitted_estimator = fit_genre_estimator(model, tables.movies)

    def save_models(path: str) -> None:
        run_in_parallel(
            spark, lambda: model.save(path), lambda: fitted_estimator.save(path)
        )

    estimator = GenreEstimator.load(spark, save_atomically(spark, folder, save_models))
    estimates = write_table(estimator.estimate(tables.movies), folder, "estimates")
    return evaluate_estimates(
        model, estimates, filter_valid_ratings(tables.probe_ratings)
    )


def blend_predictors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a blend of the eight predictors on probe ratings, then score probe and later ratings."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "blend")
    probe_ratings = filter_valid_ratings(tables.probe_ratings)
    later_ratings = filter_valid_ratings(tables.read("later_ratings"))
    fitted_blend = Blend.around(
        factor_model(tables), filter_valid_ratings(tables.ratings)
    ).weighted_for(probe_ratings)
    blend = Blend.load(spark, save_atomically(spark, folder, fitted_blend.save))

    eval_ratings = probe_ratings.withColumn("stage", F.lit("probe")).union(
        later_ratings.select("*", F.lit("later"))
    )
    predictions = write_table(blend.predict(eval_ratings), folder, "predictions")
    write_table(blend_errors(predictions, "stage"), folder, "errors")
    return predictions.select(
        "stage", "row_id", "user_id", "item_id", "rating", "pred_factors", "pred"
    )


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and train the factor model, then rank all eight predictors by error, worst first."""
    tables = Tables(spark, sf_dir)
    stages = Stages(spark, job_folder(spark, "leaderboard"))
    leaderboard, _ = rank_models(
        create_trainer(tables), filter_valid_ratings(tables.probe_ratings), stages
    )
    return leaderboard


def run_rating_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the study end to end: ingest, split, profile, fit eight models and validate."""
    return run_study(spark, sf_dir, job_folder(spark, "study"))
