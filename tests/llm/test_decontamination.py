import math
import random
import re

import pytest

from halfstar.llm.decontamination import MatchConfig, mark_contamination
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)


def runs(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, config):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        window_size = min(len(tokenize(item_text)), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        probes = {
            probe: set(runs(probe, shingle_size))
            for probe in runs(tokenize(item_text), window_size)
            if probe
        }
        for start, window in enumerate(runs(words, min(window_size, len(words)))):
            shingles = set(runs(window, shingle_size))
            for probe, probe_shingles in probes.items():
                is_contained = len(probe_shingles & shingles) >= math.ceil(
                    config.containment * len(probe_shingles)
                )
                if is_contained and (window == probe or not config.verbatim):
                    hit_positions |= set(range(start, start + len(window)))
                    item_ids |= {item_id} - {None}
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize(
    ("matching", "session"),
    [
        (MatchConfig(10, 1.0, verbatim=True), "spark"),
        (MatchConfig(30, 0.75), "shuffling_spark"),
    ],
)
def test_mark_contamination_matches_brute_force(request, matching, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    item_words = [generate_words(size, size) for size in (1, 3, 5, 7, 10, 11, 28, 60)]
    item_words += [["la", "di"] * 8, ["again"] * 12, rng.choices("ab", k=25)]
    items = [(i, " ".join(words)) for i, words in enumerate(item_words)]
    items += [
        items[4],
        (90, items[4][1]),
        (91, None),
        (92, "?!"),
        (None, "Ärger İstanbul"),
    ]

    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(["di", "la"] * 5),
        " ".join(rng.choices("ab", k=400)),
    ]
    for seed, words in enumerate(item_words):
        prefix = generate_words(100 + seed, 15)
        suffix = generate_words(200 + seed, 15)
        variants = (
            words,
            words[1:],
            prefix + words[:-1],
            prefix + mutate_words(words, 0.04, seed) + suffix,
        )
        texts += [*map(" ".join, variants), ", ".join(words + suffix + words).upper()]
    rows = [*enumerate(texts), (15, texts[15]), (None, texts[-1])]

    marked = mark_contamination(
        with_conflicting_columns(documents(spark, rows), "n_hit", "item_id"),
        create_small_dataframe(spark, items, "item_id INT, text STRING"),
        matching,
    ).collect()
    assert len(marked) == len(rows)
    assert_columns_preserved(marked)
    for row in marked:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text, items, matching
        )
