"""A quality classifier: a factorization machine (Rendle, 2010) over document-level features.

Each feature has a linear weight and a latent vector, and each feature pair adds the dot product of
its vectors to the log-odds. The pairwise interactions sum to half of (square of the sum - sum of
the squares), so scoring is linear in the number of features.

Training runs Adagrad locally on each shard of the examples and averages the models every epoch.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.text_features import (
    FEATURES_TYPE,
    WORD_OFFSET,
    SparseFeatures,
    extract_features,
)
from halfstar.llm.words import text_udf
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.storage import materialize, materialize_with_metrics


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used."""

    max_examples: int = 40_000
    examples_per_shard: int = 5_000
    word_buckets: int = 2**16
    rank: int = 8
    passes: int = 4
    steps_per_pass: int = 100
    batch_size: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-3
    word_penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``parameters`` has a row per feature: its weight, then its latent vector."""

    parameters: np.ndarray
    metadata: Sequence[Column] = ()

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. Null is scored as empty text."""
        return text_udf(partial(_score, self.parameters), "DOUBLE")(
            "text", _hash_metadata(self.metadata)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    ``metadata`` holds categorical expressions on ``docs``; null is its own category. If there are
    too many labelled documents, they are sampled by id hash. Null ids and labels are ignored.
    Multiple labels for an id are averaged, and documents are deduplicated by id. With no training
    examples, every score is 0.5. The model is independent of the input partitioning.
    """
    parameters = np.zeros(
        (WORD_OFFSET + config.word_buckets, 1 + config.rank), np.float32
    )
    examples, metrics = materialize_with_metrics(
        _sample_training_examples(docs, labels, metadata, config), n=F.count("*")
    )
    if metrics["n"] == 0:
        return QualityModel(parameters, metadata)

    factors = parameters[:, 1:]
    factors[:] = np.random.default_rng(config.seed).normal(0, 0.01, factors.shape)
    n_shards = math.ceil(metrics["n"] / config.examples_per_shard)
    assigned_df = examples.withColumn(
        "shard", F.pmod("ticket", F.lit(n_shards)).cast("int")
    )
    shards = materialize(assigned_df.repartitionById(n_shards, "shard"))
    for epoch in range(config.passes):
        parameters = _train_averaged_epoch(shards, parameters, config, epoch)
    return QualityModel(parameters, metadata)


def _train_averaged_epoch(
    shards: DataFrame, initial_params: np.ndarray, config: TrainingConfig, epoch: int
) -> np.ndarray:
    """Train one epoch per shard and average the models. Each partition must be one shard."""

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            model_bytes = _run_adagrad_epoch(
                initial_params, config, epoch, pa.Table.from_batches(batches)
            ).tobytes()
            yield pa.record_batch(
                {"shard": batches[0]["shard"][:1], "parameters": [model_bytes]}
            )

    models_df = shards.mapInArrow(train_shard, "shard INT, parameters BINARY")
    models = [
        np.frombuffer(row.parameters, np.float32) for row in sorted(models_df.collect())
    ]
    return np.mean(models, axis=0).reshape(initial_params.shape)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column],
    config: TrainingConfig,
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("ticket", F.xxhash64(F.lit(config.seed), "doc_id"))
        .orderBy("ticket")
        .limit(config.max_examples)
    )
    tagged_docs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("tags"))
    features_udf = text_udf(
        partial(_extract_arrow_features, config.word_buckets), FEATURES_TYPE
    )
    return (
        attach(tagged_docs, Lookup.materialize(sampled_labels, "doc_id"), how="inner")
        .select("ticket", "label", features_udf("text", "tags").alias("features"))
        .groupBy("ticket", "label")
        .agg(F.min("features").alias("features"))
    )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    tags = (F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    return F.array(*tags).cast("array<bigint>")


def _extract_arrow_features(
    word_buckets: int, texts: pa.Array, tags: pa.Array
) -> pa.Array:
    return extract_features(texts, tags, word_buckets).to_arrow()


def _score(parameters: np.ndarray, texts: pa.Array, tags: pa.Array) -> pa.Array:
    features = extract_features(texts, tags, len(parameters) - WORD_OFFSET)
    return pa.array(predict(parameters, features)[0])


def predict(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row probabilities, each entry's parameters scaled by its value, and their row sums."""
    terms = parameters[features.indexes.values] * features.amounts.values[:, None]
    row_offsets = features.indexes.bounds[:-1]
    sums = np.add.reduceat(terms, row_offsets, dtype=np.float64)
    sum_squares = np.add.reduceat(terms[:, 1:] ** 2, row_offsets, dtype=np.float64)
    log_odds = sums[:, 0] + (sums[:, 1:] ** 2 - sum_squares).sum(axis=1) / 2
    return (1 + np.tanh(log_odds / 2)) / 2, terms, sums


def _run_adagrad_epoch(
    initial_params: np.ndarray, config: TrainingConfig, epoch: int, shard: pa.Table
) -> np.ndarray:
    """Run one epoch of Adagrad on the logistic loss and return the updated parameters."""
    examples = SparseFeatures.from_arrow(shard["features"].combine_chunks())
    labels = shard["label"].to_numpy()
    sorted_indices = np.argsort(shard["ticket"].to_numpy())
    parameters = initial_params.copy()
    accumulator = np.full_like(initial_params, 0.01)
    shuffled_indices = np.random.default_rng([config.seed, epoch]).permutation(
        sorted_indices
    )
    for batch in np.resize(
        shuffled_indices, (config.steps_per_pass, config.batch_size)
    ):
        batch = batch[: len(labels)]
        feature_ids, gradient = _compute_gradient(
            parameters, examples.take(batch), labels[batch]
        )
        penalties = np.where(
            feature_ids < WORD_OFFSET, config.penalty, config.word_penalty
        )
        gradient += penalties[:, None] * parameters[feature_ids]
        accumulator[feature_ids] += gradient**2
        parameters[feature_ids] -= (
            config.learning_rate
            / (1 + epoch)
            * gradient
            / accumulator[feature_ids] ** 0.5
        )
    return parameters


def _compute_gradient(
    parameters: np.ndarray, features: SparseFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature ids and the gradient of the mean loss for their parameters."""
    probabilities, terms, sums = predict(parameters, features)
    row_indices = features.indexes.owners
    gradients = sums[row_indices] - terms
    gradients[:, 0] = 1
    gradients *= (
        (probabilities - labels)[row_indices] * features.amounts.values / len(labels)
    )[:, None]
    feature_ids, inverse = np.unique(features.indexes.values, return_inverse=True)
    return feature_ids, np.column_stack(
        [np.bincount(inverse, column) for column in gradients.T]
    )
