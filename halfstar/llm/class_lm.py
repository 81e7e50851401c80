"""A class-based bigram language model (Brown et al., 1992), for scoring texts by perplexity.

``P(word | previous) = P(word's class | previous word's class) * P(word | its class)``

Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Frequent words
are clustered individually. All others are pooled by their last two bytes, and each pool is
clustered as one unit, so unseen words also have a class. Every word keeps its own count, however
rare: the vocabulary is a DataFrame that grows with the corpus.

Transitions are smoothed towards the class frequencies. The total count for a pool's unseen words is
its number of singletons (Good, 1953) plus one. Each unseen word has a pseudocount of 0.5, so
gibberish is less likely than the rarest observed word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.exchange import Clustering, TokenStreams, cluster_units
from halfstar.llm.frames import alias_columns, unwrap_rows, wrap_rows
from halfstar.llm.words import (
    BY_WHITESPACE,
    RaggedArray,
    mix64,
    as_signed,
    split_words,
    iter_value_counts,
    iter_text_slices,
    text_udf,
)
from halfstar.operators.lookup import Lookup, attach_by_shuffle
from halfstar.operators.ordering import with_row_number
from halfstar.sources.storage import materialize, materialize_as_table

N_POOLS = 2**10
# Unit ids cover the pools, then the end token, then the clustered words by descending frequency.
END = N_POOLS
FIRST_WORD_UNIT = END + 1
UNSEEN_COUNT = 0.5
MAX_RESIDENT_WORDS = 2**20

# Per-text sums treating non-resident words (those not in the lexicon) as unseen, plus those words.
_SUMS_SCHEMA = "n BIGINT, known BIGINT, base DOUBLE, emissions DOUBLE, steps DOUBLE, others ARRAY<BIGINT>"
# The unit or class of each token, and the token positions of the non-resident words.
_LABELS_SCHEMA = "labels ARRAY<BIGINT>, places ARRAY<INT>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent clustered words, ordered by unit id. Sent to every task."""

    words: pd.Index
    counts: np.ndarray

    def look_up(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, RaggedArray]:
        """Return the texts' word keys, their lexicon indices (-1 if absent), and the token units.

        A word that is not in the lexicon falls back to the unit of its pool.
        """
        words = compute_word_keys(texts)
        indices = self.words.get_indexer(words.values)
        units = np.where(
            indices >= 0, FIRST_WORD_UNIT + indices, words.values & (N_POOLS - 1)
        )
        units_with_end = np.insert(units, words.bounds[1:], END)
        return words, indices, RaggedArray.of_sizes(units_with_end, words.sizes + 1)


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``other_words`` holds the count ``n`` of every ``word`` not in the lexicon. If the word is one
    of the ``n_clustered`` individually clustered words, ``label`` holds its class.
    """

    lexicon: Lexicon
    other_words: Lookup
    clustering: Clustering
    unseen_counts: np.ndarray
    n_clustered: int
    n_texts: int
    n_tokens: int

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens."""
        return len(self.lexicon.words) + self.other_words.n_rows + bool(self.n_texts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row, including duplicates, and drop the text column.

        ``n_tokens`` is the token count (1 for null or empty text), and ``n_known`` counts the tokens
        seen in training. ``score`` is the text's log10 probability and ``perplexity`` its per-token
        perplexity. ``base_score`` is the score of an add-one unigram baseline. These overwrite any
        input columns of the same names. Empty input returns no rows.
        """
        log_transitions = self.log_steps()
        needs_relabeling = self.n_clustered > len(self.lexicon.words)
        model_state = (
            self.lexicon,
            self.clustering.resident,
            log_transitions,
            self.n_texts,
        )
        schema = (
            f"{_SUMS_SCHEMA}, {_LABELS_SCHEMA}" if needs_relabeling else _SUMS_SCHEMA
        )
        sums = text_udf(
            partial(_sum_token_stats, *model_state, needs_relabeling), schema
        )("text")
        partial_stats = wrap_rows(docs, sums=sums).withColumn(
            "row", F.col("row").withField("text", F.lit(""))
        )
        stats = _join_non_resident_words(
            partial_stats.select("row", "sums.*"),
            self.other_words,
            more_known=F.count("*"),
            more_base=F.sum(F.log10(F.col("n") + 1)),
            more_emissions=F.sum(F.log10(F.col("n") / UNSEEN_COUNT)),
        )
        if needs_relabeling:
            transitions_udf = F.arrow_udf(
                lambda *arrays: _sum_transition_log_probs(
                    log_transitions, _apply_patches(*arrays)
                ),
                "double",
            )
            stats = stats.withColumn("steps", transitions_udf("labels", "patches"))
        n_known, unigram_sum, emissions = (
            F.col(name) + F.zeroifnull(f"more_{name}")
            for name in ("known", "base", "emissions")
        )
        log_prob = emissions + F.col("steps")
        return unwrap_rows(
            stats,
            n_tokens=F.col("n"),
            n_known=n_known,
            base_score=unigram_sum
            - F.col("n") * F.log10(F.lit(self.n_tokens + self.n_distinct + 1)),
            score=log_prob,
            perplexity=F.pow(10.0, -log_prob / F.col("n")),
        ).drop("text")

    def log_steps(self) -> np.ndarray:
        """Return log10(transition probability / destination class size) for each pair of classes.

        Adding log10 of a word's count then gives the word's log10 probability.
        """
        classes = self.clustering.resident
        counts = self.clustering.transitions
        pseudocounts = [*self.unseen_counts, not self.n_texts]
        class_sizes = counts.sum(0) + np.bincount(
            classes[:FIRST_WORD_UNIT], pseudocounts, len(counts)
        )
        smoothed = counts + len(counts) * class_sizes / class_sizes.sum()
        scaled_probs = (
            smoothed / smoothed.sum(axis=1, keepdims=True) / np.maximum(class_sizes, 1)
        )
        return np.log10(np.where(class_sizes > 0, scaled_probs, 1))


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    min_count: int = 20,
    sweeps: int = 8,
    resident_words: int = MAX_RESIDENT_WORDS,
) -> ClassModel:
    """Fit a model on the full ``text`` of every row, including duplicates.

    Words that occur at least ``min_count`` times are clustered individually. At most
    ``resident_words`` of them are collected and sent to the tasks. The rest are looked up by join,
    with the same result. For empty input, all unseen words and the end token are equally likely.
    """
    texts = docs.select("text")
    vocabulary = materialize_as_table(
        texts.mapInArrow(_count_words, "word BIGINT, n BIGINT")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    pool_stats = (
        vocabulary.groupBy(F.col("word").bitwiseAND(N_POOLS - 1).alias("pool"))
        .agg(
            *alias_columns(
                words=F.count("*"), n=F.sum("n"), once=F.count_if(F.col("n") == 1)
            )
        )
        .toArrow()
        .to_pandas()
    )
    n_texts = texts.count()
    is_clustered = F.col("n") >= min_count
    n_tokens = int(pool_stats.n.sum()) + n_texts
    ranked, n_clustered = with_row_number(
        vocabulary.where(is_clustered), [F.desc("n"), "word"]
    )
    resident = (
        ranked.where(F.col("position") <= resident_words).toArrow().sort_by("position")
    )
    lexicon = Lexicon(pd.Index(resident["word"].to_numpy()), resident["n"].to_numpy())
    unit = (F.col("position") - 1 + FIRST_WORD_UNIT).alias("unit")
    non_resident = ranked.where(F.col("position") > resident_words).select(
        "word", "n", unit
    )

    training_df = texts
    read_units = partial(_read_resident_units, lexicon)
    if n_clustered > len(resident):
        encoded = texts.mapInArrow(
            partial(_encode_texts, lexicon), f"others ARRAY<BIGINT>, {_LABELS_SCHEMA}"
        )
        unit_lookup = Lookup(
            non_resident, ("word",), n_clustered - len(resident)
        ).renamed(unit="label")
        training_df = _join_non_resident_words(encoded, unit_lookup)
        read_units = _read_patched_units
    streams = TokenStreams(
        training_df,
        read_units,
        FIRST_WORD_UNIT + n_clustered,
        FIRST_WORD_UNIT + len(resident),
        n_tokens,
    )
    clustering = cluster_units(streams, n_classes, sweeps)

    labelled_words = non_resident.join(clustering.classes, "unit").selectExpr(
        "word", "n", "class AS label"
    )
    pooled_words = vocabulary.where(~is_clustered)
    other_words = materialize(labelled_words).unionByName(
        pooled_words, allowMissingColumns=True
    )
    return ClassModel(
        lexicon,
        other_words=Lookup(
            other_words, ("word",), int(pool_stats.words.sum()) - len(resident)
        ),
        clustering=clustering,
        unseen_counts=np.bincount(pool_stats.pool, pool_stats.once, N_POOLS) + 1.0,
        n_clustered=n_clustered,
        n_texts=n_texts,
        n_tokens=n_tokens,
    )


def _join_non_resident_words(
    df: DataFrame, word_lookup: Lookup, **aggs: Column
) -> DataFrame:
    """Replace each row's ``others`` with aggregates over the matching ``word_lookup`` entries.

    If ``df`` has a ``labels`` column, also add ``patches``: the position and label of each word
    with a non-null label.
    """
    df = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
    array_cols = {"word": F.col("others")}
    if "labels" in df.columns:
        array_cols["place"] = F.col("places")
        aggs["patches"] = F.collect_list(
            F.when(F.isnotnull("label"), F.struct("place", "label"))
        )
    words = df.select("row_no", *alias_columns(**array_cols)).select(
        "row_no", F.inline(F.arrays_zip(*array_cols))
    )
    aggregated = (
        attach_by_shuffle(words, word_lookup, "inner")
        .groupBy("row_no")
        .agg(*alias_columns(**aggs))
    )
    return df.drop("others", "places").join(aggregated, "row_no", "left")


def compute_word_keys(texts: pa.Array) -> RaggedArray:
    """Return each word's hash, with its pool id in the lowest bits."""
    words = split_words(texts)
    translation = np.frombuffer(BY_WHITESPACE.translation, np.uint8).astype(np.uint64)
    # A one-byte word is always preceded by whitespace, even if the index wraps around, because
    # the last text also ends in whitespace.
    last_byte, prev_byte = (
        translation[words.text.values[words.ends - offset]] for offset in (1, 2)
    )
    pool_mask = np.uint64(N_POOLS - 1)
    keys = words.values & ~pool_mask | mix64(prev_byte * 256 + last_byte) & pool_mask
    return RaggedArray(as_signed(keys), words.bounds)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, counts in iter_value_counts(
        compute_word_keys(batch["text"]).values for batch in iter_text_slices(batches)
    ):
        yield pa.record_batch({"word": words, "n": counts})


def _read_resident_units(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return (
        lexicon.look_up(batch["text"])[2].values for batch in iter_text_slices(batches)
    )


def _encode_texts(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words, indices, units = lexicon.look_up(batch["text"])
        other_words, positions = _select_words(words, indices < 0)
        yield pa.record_batch(
            {"others": other_words, "labels": units.to_arrow(), "places": positions}
        )


def _select_words(words: RaggedArray, mask: np.ndarray) -> list[pa.Array]:
    """Return the words selected by ``mask`` in each text, and their positions within it."""
    indices = np.flatnonzero(mask)
    sizes = words.sums(mask).astype(np.int64)
    positions = (indices - words.bounds[:-1].repeat(sizes)).astype(np.int32)
    return [
        RaggedArray.of_sizes(values, sizes).to_arrow()
        for values in (words.values[indices], positions)
    ]


def _read_patched_units(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        _apply_patches(batch["labels"], batch["patches"]).values for batch in batches
    )


def _apply_patches(labels: pa.Array, patches: pa.Array) -> RaggedArray:
    token_labels = RaggedArray.from_arrow(labels)
    updates = patches.flatten()
    offsets = token_labels.bounds[:-1].repeat(patches.value_lengths().fill_null(0))
    values = token_labels.values.copy()
    values[offsets + updates.field("place").to_numpy()] = updates.field(
        "label"
    ).to_numpy()
    return RaggedArray(values, token_labels.bounds)


def _sum_transition_log_probs(
    log_transitions: np.ndarray, classes: RaggedArray
) -> pa.Array:
    return pa.array(
        classes.sums(log_transitions[np.roll(classes.values, 1), classes.values])
    )


def _sum_token_stats(
    lexicon: Lexicon,
    resident_classes: np.ndarray,
    log_transitions: np.ndarray,
    n_end_tokens: int,
    with_labels: bool,
    texts: pa.Array,
) -> pa.Array:
    words, indices, units = lexicon.look_up(texts)
    is_resident = indices >= 0
    counts = np.zeros(len(indices))
    counts[is_resident] = lexicon.counts[indices[is_resident]]
    other_words, positions = _select_words(words, ~is_resident)
    classes = RaggedArray(resident_classes[units.values].astype(np.int64), units.bounds)
    emissions = np.log10(np.where(is_resident, counts, UNSEEN_COUNT))
    columns = {
        "n": units.sizes,
        "known": words.sums(is_resident).astype(np.int64) + bool(n_end_tokens),
        "base": words.sums(np.log10(counts + 1)) + np.log10(n_end_tokens + 1),
        "emissions": words.sums(emissions) + np.log10(max(n_end_tokens, 1)),
        "steps": _sum_transition_log_probs(log_transitions, classes),
        "others": other_words,
    }
    if with_labels:
        columns |= {"labels": classes.to_arrow(), "places": positions}
    return pa.record_batch(columns).to_struct_array()
