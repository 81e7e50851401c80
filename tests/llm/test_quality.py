import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.quality import (
    TrainingConfig,
    _compute_gradient,
    fit_quality_model,
    predict,
)
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.text_features import WORD_OFFSET, extract_features
from halfstar.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    features = extract_features(
        pa.array(["Some words, some more"]), pa.array([[5, -7]]), 64
    )
    parameters = np.random.default_rng(0).normal(0, 0.1, (WORD_OFFSET + 64, 4))
    terms = parameters[features.indexes[0]] * features.amounts[0][:, None]
    log_odds = terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    assert predict(parameters, features)[0] == pytest.approx(
        [1 / (1 + np.exp(-log_odds))]
    )


def test_gradient_matches_finite_differences():
    features = extract_features(
        pa.array(["Some words", "more"]), pa.array([[5], [-7]]), 64
    )
    parameters = np.random.default_rng(0).normal(0, 0.1, (WORD_OFFSET + 64, 3))
    labels = np.eye(2)[0]

    def compute_loss(feature, column, delta):
        perturbed = parameters.copy()
        perturbed[feature, column] += delta
        return -np.log(np.abs(predict(perturbed, features)[0] - 1 + labels)).mean()

    active_features, gradient = _compute_gradient(parameters, features, labels)
    for (row, column), derivative in np.ndenumerate(gradient):
        loss_diff = compute_loss(active_features[row], column, 1e-6) - compute_loss(
            active_features[row], column, -1e-6
        )
        assert derivative == pytest.approx(loss_diff / 2e-6, abs=1e-6)


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'apple', 'melon') AS text",
        "id % 4 < 2 AS is_recipe",
    )
    docs = docs.withColumn("quality", F.expr("int((text = 'apple') = is_recipe)"))
    config = TrainingConfig(max_examples=200, examples_per_shard=100, passes=2)
    model = fit_quality_model(docs, docs, [F.col("is_recipe")], config)
    assert docs.where(F.abs(model.score() - F.col("quality")) > 0.3).count() == 0

    refitted_model = fit_quality_model(
        docs.repartition(5), docs, [F.col("is_recipe")], config
    )
    assert np.array_equal(refitted_model.parameters, model.parameters)


def test_held_out_recall_meets_thresholds(spark, medium_folder):
    labels = read_corpus_table(spark, medium_folder, "labels")
    scored = (
        queries.quality_scores(spark, medium_folder).join(labels, "doc_id").toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    recall = (
        (scored.predicted == scored.quality)[scored.held_out]
        .groupby(scored.quality)
        .mean()
    )
    assert recall[1] >= 0.99 and recall[0] >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark, small_folder):
    docs = read_corpus_table(spark, small_folder, "documents")
    labels = read_corpus_table(spark, small_folder, "labels")
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    scores = docs.select(
        *(
            queries.quality_score(docs, labels_df)
            for labels_df in (labels, flipped_labels)
        )
    )
    assert all(original == flipped for original, flipped in scores.collect())


def test_scores_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "another"), (None, "one")]
    docs = with_conflicting_columns(documents(spark, rows), "ticket", "features")
    labels = create_small_dataframe(
        spark, [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (5, 0)], LABELS_SCHEMA
    )
    scores = docs.select("text", fit_quality_model(docs, labels).score()).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]

    untrained_model = fit_quality_model(docs, labels.limit(0))
    assert {row[0] for row in docs.select(untrained_model.score()).collect()} == {0.5}
