"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A negative is useful if it scores nearly as high as the positive, but may be mislabeled if it scores
even higher. Each positive therefore defines a score window, and its negatives are the top-scoring
rows in that window with a different label.

Candidates are hash-partitioned into shards and anchors into blocks. Each task runs the threshold
algorithm on one (block, shard) tile and emits only the top k rows per window. Positives use the
same search with a single unbounded window, restricted to the shards of the anchor's label.

The search has two phases. The first covers about sqrt(S) of the S shards. Each window's k-th score
then becomes its lower bound for the remaining shards, which terminate earlier and emit only rows
that can still reach the top k. This shuffles about 2 k sqrt(S) rows per window instead of k S,
while keeping the result exact.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import alias_columns
from halfstar.llm.integer_vectors import (
    clip_to_scores,
    check_score_overflow,
    cast_for_exact_products,
    is_complete,
    to_padded_matrices,
)
from halfstar.llm.threshold_search import SortedLists, TopKWindow
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import top_k
from halfstar.sources.storage import materialize

_TILE_KEYS = ("pool", "block", "shard")
_MATCH_COLUMNS = ("anchor_id", "window", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Result counts and the score range for negatives, as percentages of the positive's score.

    Each task holds about ``shard_size`` candidates and ``block_size`` anchors, regardless of label
    skew or duplicate vectors. Neither setting affects the result.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    shard_size: int = 2**13
    block_size: int = 2**12

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives, self.shard_size, self.block_size)
            < 1
        ):
            raise ValueError(f"counts and sizes must be positive, got {self}")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(f"the percentages must rise from 0 to 100, got {self}")


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top negatives within the score window of each (anchor, positive) pair.

    ``df`` must have ``vec_id``, ``label`` and an integer-valued ``vector``. Rows are scored by their
    exact inner product with the anchor and ranked by descending score, then ascending id. Positives
    are the top rows with the anchor's label, excluding the anchor itself. The output columns are
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``,
    ``negative_score`` and ``positive_rank``.

    Window bounds are inclusive, and the window is empty if the positive scores below zero. Positives
    without negatives are omitted, and empty input yields empty output. Rows with a null id, label,
    vector or vector component are dropped. Rows are deduplicated by id, keeping the greatest
    (label, vector). Shorter vectors are zero-padded. Extra columns are ignored regardless of name.
    The job fails if a positive's score overflows 64 bits.
    """
    entry = F.struct("label", "vector", is_anchor.alias("is_anchor"))
    candidates = materialize(
        df.filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_complete("vector"))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(entry).alias("entry"))
        .select("vec_id", "entry.*")
    )
    anchors = candidates.filter("is_anchor").withColumnRenamed("vec_id", "anchor_id")

    null_bound = F.lit(None).cast("bigint")
    unbounded_window = F.struct(
        *alias_columns(number=F.lit(0), low=null_bound, high=null_bound)
    )
    queries = anchors.withColumn("windows", F.array(unbounded_window))
    positives = materialize(
        _find_top_k_per_window(queries, candidates, config, same_label=True).select(
            "anchor_id",
            F.col("position").alias("window"),
            *alias_columns(
                positive_id=F.col("vec_id"),
                positive_score=check_score_overflow("score"),
            ),
        )
    )

    one_percent = F.col("positive_score").cast("decimal(19,0)") / 100
    window_fields = alias_columns(
        number=F.col("window"),
        low=F.ceil(one_percent * config.low_percent).cast("bigint"),
        high=F.floor(one_percent * config.high_percent).cast("bigint"),
    )
    windows = F.collect_list(F.struct(*window_fields)).alias("windows")
    queries = materialize(
        anchors.join(positives.groupBy("anchor_id").agg(windows), "anchor_id")
    )
    negatives = _find_top_k_per_window(queries, candidates, config, same_label=False)
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "position AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
        "int(window) AS positive_rank",
    )


def _find_top_k_per_window(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig, same_label: bool
) -> DataFrame:
    """Return the top k matches in each anchor's ``windows``, with their rank as ``position``."""
    k = config.n_positives if same_label else config.n_negatives
    anchors, candidates = (_pool_by_label if same_label else _assign_single_pool)(
        anchors, candidates
    )
    n_buckets = {
        "block": F.ceil(F.col("n_anchors") / config.block_size),
        "shard": F.ceil(F.col("n_candidates") / config.shard_size),
    }

    def assign_tiles(
        df: DataFrame, id_col: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        # Anchors derive from candidates, so alias every column to avoid self-join ambiguity.
        return df.select(
            *(F.col(name).alias(name) for name in df.columns),
            F.pmod(F.xxhash64(id_col), n_buckets[bucket_col]).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), n_buckets[replica_col] - 1)).alias(
                replica_col
            ),
        )

    def search_shards(queries: DataFrame, shard_filter: Column) -> DataFrame:
        blocks = assign_tiles(queries, "anchor_id", "block", "shard").filter(
            shard_filter
        )
        shards = assign_tiles(candidates, "vec_id", "shard", "block").filter(
            shard_filter
        )
        tiles = blocks.groupBy(*_TILE_KEYS).cogroup(shards.groupBy(*_TILE_KEYS))
        schema = ", ".join(f"{name} BIGINT" for name in _MATCH_COLUMNS)
        return tiles.applyInArrow(partial(_search_tile, k, same_label), schema)

    def keep_top_k(matches: DataFrame) -> DataFrame:
        return top_k(matches, ["anchor_id", "window"], [F.desc("score"), "vec_id"], k)

    is_first_phase = F.col("shard") < F.sqrt(n_buckets["shard"])
    initial_top_k = materialize(keep_top_k(search_shards(anchors, is_first_phase)))
    tightened = _tighten_lower_bounds(
        anchors, initial_top_k.filter(F.col("position") == k)
    )
    return keep_top_k(
        search_shards(tightened, ~is_first_phase).union(
            initial_top_k.select(*_MATCH_COLUMNS)
        )
    )


def _tighten_lower_bounds(anchors: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Raise the lower bound of each full window to its k-th score.

    The bound stays inclusive because a tied row with a smaller id can still enter the top k.
    """
    entries = F.collect_list(F.struct(F.col("window").cast("int"), "score"))
    lower_bounds = kth_matches.groupBy("anchor_id").agg(
        F.map_from_entries(entries).alias("ends")
    )

    def tighten_window(window: Column) -> Column:
        kth_score = F.try_element_at("ends", window["number"])
        return window.withField("low", F.coalesce(kth_score, window["low"]))

    joined = anchors.join(lower_bounds, "anchor_id", "left")
    return joined.withColumn("windows", F.transform("windows", tighten_window)).drop(
        "ends"
    )


def _pool_by_label(anchors: DataFrame, candidates: DataFrame) -> list[DataFrame]:
    """Add a per-label ``pool`` and its row counts to both inputs, dropping pools without anchors."""
    pooled_dfs = [
        df.withColumn("pool", F.xxhash64("label")) for df in (anchors, candidates)
    ]
    counts = alias_columns(n_anchors=F.count_if("is_anchor"), n_candidates=F.count("*"))
    sizes = Lookup.materialize(
        pooled_dfs[1].groupBy("pool").agg(*counts).filter("n_anchors > 0"), "pool"
    )
    return [attach(df, sizes, how="inner") for df in pooled_dfs]


def _assign_single_pool(anchors: DataFrame, candidates: DataFrame) -> list[DataFrame]:
    pool_stats = {
        "pool": 0,
        "n_anchors": anchors.count() or 1,
        "n_candidates": candidates.count() or 1,
    }
    columns = {name: F.lit(value) for name, value in pool_stats.items()}
    return [df.withColumns(columns) for df in (anchors, candidates)]


def _search_tile(
    k: int, same_label: bool, block: pa.Table, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    anchor_vectors, shard_vectors = cast_for_exact_products(
        *to_padded_matrices(block, shard)
    )
    index = SortedLists(shard_vectors)
    ids = shard["vec_id"].to_numpy()
    labels = shard["label"].to_numpy()

    matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    for vector, anchor in zip(
        anchor_vectors, block.drop_columns("vector").to_pylist(), strict=True
    ):
        windows = {
            bounds.pop("number"): TopKWindow.between(k, **bounds)
            for bounds in anchor["windows"]
        }
        is_eligible = ((labels == anchor["label"]) == same_label) & (
            ids != anchor["anchor_id"]
        )
        index.fill(list(windows.values()), vector, is_eligible)
        for window_id, window in windows.items():
            columns = (
                anchor["anchor_id"],
                window_id,
                ids[window.rows],
                clip_to_scores(window.scores),
            )
            matches.append(np.stack(np.broadcast_arrays(*columns)))
    return pa.table(list(np.hstack(matches)), names=_MATCH_COLUMNS)
