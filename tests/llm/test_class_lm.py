import math
import random
import zlib
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import class_lm, queries
from halfstar.llm.exchange import log_likelihood, compute_move_gains
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

PARTS_OF_SPEECH = [
    ["the", "a", "my"],
    ["cat", "dog", "fox", "owl"],
    ["runs", "sleeps", "hides"],
]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def get_word_classes(model, text):
    return model.clustering.resident[model.lexicon.look_up(pa.array([text]))[2].values]


def test_move_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    sequence = rng.integers(9, size=400)
    classes = rng.integers(4, size=9)

    def count_transitions(classes):
        counts = np.zeros((4, 4))
        np.add.at(counts, (classes[np.roll(sequence, 1)], classes[sequence]), 1)
        return counts

    sequence[sequence == 8] = 7
    sequence[:2] = 8
    contexts = np.zeros((9, 2, 4))
    for side, shift in enumerate((-1, 1)):
        np.add.at(contexts, (sequence, side, classes[np.roll(sequence, shift)]), 1)
    self_transitions = np.bincount(sequence, sequence == np.roll(sequence, 1))
    for unit, gains in enumerate(
        compute_move_gains(
            count_transitions(classes), classes, contexts, self_transitions
        )
    ):
        candidates = (
            np.where(np.arange(9) == unit, target, classes) for target in range(4)
        )
        scores = np.array(
            [log_likelihood(count_transitions(candidate)) for candidate in candidates]
        )
        assert gains - gains[0] == pytest.approx(scores - scores[0])


def test_exchange_separates_parts_of_speech(spark):
    rng = random.Random(0)
    texts = [[rng.choice(words) for words in PARTS_OF_SPEECH * 5] for _ in range(100)]
    model = class_lm.fit_class_model(documents(spark, enumerate(texts)), n_classes=6)
    classes = [
        set(get_word_classes(model, " ".join(words))[:-1]) for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))

    eval_docs = documents(spark, enumerate(["my owl runs", "runs owl my", "qq zz jj"]))
    scores = dict(model.score(eval_docs).select("doc_id", "score").collect())
    assert scores[0] > scores[1] + 3 and scores[1] > scores[2]


def test_words_meeting_min_count_are_clustered_individually(spark):
    texts = [" ".join(f"w{i}" for i in range(50_000))] * 20 + ["rare " * 19]
    model = class_lm.fit_class_model(documents(spark, enumerate(texts)), 4, sweeps=1)
    assert (model.n_clustered, model.other_words.n_rows) == (50_000, 1)

    transitions = np.zeros((4, 4))
    for classes in (get_word_classes(model, text) for text in texts):
        np.add.at(transitions, (np.roll(classes, 1), classes), 1)
    assert (model.clustering.transitions == transitions).all()


@pytest.mark.parametrize(
    ("session", "resident_words"), [("spark", 0), ("shuffling_spark", 3)]
)
def test_lexicon_size_does_not_affect_classes_or_scores(
    request, session, resident_words
):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(80))
        for _ in range(90)
    ]
    docs = documents(
        request.getfixturevalue(session), enumerate([*EDGE_CASE_TEXTS, *texts])
    )
    fit = partial(
        class_lm.fit_class_model, docs.where("doc_id < 80"), 8, min_count=3, sweeps=3
    )
    baseline = fit()
    capped = fit(resident_words=resident_words)
    assert len(capped.lexicon.words) == resident_words and capped.n_clustered > 100
    assert len(capped.clustering.resident) == class_lm.FIRST_WORD_UNIT + resident_words
    assert_rows_equal(capped.clustering.classes, to_tuples(baseline.clustering.classes))
    assert_rows_equal(
        capped.score(docs), to_tuples(baseline.score(docs)), tolerance=1e-6
    )


@pytest.mark.parametrize("min_count", [1, 20])
def test_scores_match_sum_of_token_log_probabilities(shuffling_spark, min_count):
    rng = random.Random(1)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(40))
        for _ in range(60)
    ]
    train_texts = [*EDGE_CASE_TEXTS, *texts[:40], texts[0]]
    docs = documents(shuffling_spark, enumerate(train_texts))
    model = class_lm.fit_class_model(docs, 8, min_count, sweeps=2)

    counts = Counter(token for text in train_texts for token in tokens(text))
    n, transitions = counts.total(), np.zeros((8, 8))
    for classes in (get_word_classes(model, text or "") for text in train_texts):
        np.add.at(transitions, (np.roll(classes, 1), classes), 1)
    class_counts = transitions.sum(axis=0)
    np.add.at(
        class_counts, model.clustering.resident[: class_lm.N_POOLS], model.unseen_counts
    )
    transition_probs = (transitions + 8 * class_counts / class_counts.sum()) / (
        transitions.sum(axis=1)[:, None] + 8
    )

    all_texts = [*train_texts, *texts[40:]]
    rows = [*enumerate(all_texts), (3, all_texts[3]), (None, all_texts[0])]
    scored = model.score(
        with_conflicting_columns(documents(shuffling_spark, rows), "score")
    ).collect()
    assert len(scored) == len(rows) and model.n_tokens == n
    assert_columns_preserved(scored)
    for row in scored:
        text = all_texts[row.doc_id or 0]
        token_counts, classes = [
            counts[token] for token in tokens(text)
        ], get_word_classes(model, text or "")
        token_probs = [
            transition_probs[prev, curr] * (count or 0.5) / class_counts[curr]
            for count, (prev, curr) in zip(
                token_counts, pairwise([classes[-1], *classes]), strict=True
            )
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.score == pytest.approx(np.log10(token_probs).sum())
        assert row.base_score == pytest.approx(
            sum(
                math.log10((count + 1) / (n + len(counts) + 1))
                for count in token_counts
            )
        )


def test_query_fits_on_train_split_and_beats_unigram_baseline_on_holdout(
    spark, medium_folder
):
    table = pq.read_table(
        f"{medium_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    docs = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 7 == 2, tokens(text))
        for doc_id, text in to_tuples(table)
    ]
    counts = Counter(
        token
        for _, is_held_out, doc_tokens in docs
        if not is_held_out
        for token in doc_tokens
    )
    n, expected = counts.total(), []
    for doc_id, is_held_out, doc_tokens in docs:
        token_counts = np.array([counts[token] for token in doc_tokens])
        base_score = np.log10((token_counts + 1) / (n + len(counts) + 1)).sum()
        expected.append(
            (
                doc_id,
                is_held_out,
                len(doc_tokens),
                int(np.count_nonzero(token_counts)),
                n,
                base_score,
            )
        )

    scored = queries.language_model_scores(spark, medium_folder).toArrow()
    assert_rows_equal(
        scored.drop_columns(["score", "perplexity"]), expected, tolerance=1e-6
    )
    held_out = scored.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9
