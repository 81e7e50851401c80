from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa

from halfstar.llm.compact_windows import (
    _PERMUTATION_MULTIPLIER,
    MinHashConfig,
    build_compact_windows,
)
from halfstar.llm.passages import remove_repeated_passages
from halfstar.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)


def places(spans):
    return {pos for start, end in spans for pos in range(start, end)}


def brute_force_repeated_words(texts, need_signature=True):
    """Return the repeated and removed word positions for each text.

    Compare all pairs of 50-word passages at a Jaccard threshold of 0.8. By default, skip pairs of
    texts that share no MinHash signature.
    """
    signatures = MinHashConfig().stretches(
        split_words(pa.array(map(" ".join, texts))), 50
    )
    keys = [
        set(signatures["key"][signatures["text"] == doc_id])
        for doc_id in range(len(texts))
    ]
    shingles = [
        [hash(tuple(text[i : i + 5])) for i in range(len(text) - 4)] for text in texts
    ]
    windows = [
        [set(hashes[i : i + 46]) for i in range(len(hashes) - 45)]
        for hashes in shingles
    ]
    results = [(set(), set()) for _ in texts]
    for doc_id, other_id in permutations(range(len(texts)), 2):
        if need_signature and keys[doc_id].isdisjoint(keys[other_id]):
            continue
        if set(shingles[doc_id]).isdisjoint(shingles[other_id]):
            continue
        positions = set()
        for start, left in enumerate(windows[doc_id]):
            for right in windows[other_id]:
                if len(left & right) >= 0.8 * len(left | right):
                    shared = [
                        i
                        for i in range(start, start + 46)
                        if shingles[doc_id][i] in right
                    ]
                    positions |= places([(shared[0], shared[-1] + 5)])
        positions = places(
            (i, i + 50) for i in positions if positions.issuperset(range(i, i + 50))
        )
        results[doc_id][0].update(positions)
        results[doc_id][1].update(positions if other_id < doc_id else ())
    return results


def find_repeated_words(spark, texts):
    rows = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    return [(places(row.repeated), places(row.removed)) for row in sorted(rows)]


def changed(words, *positions):
    return [f"new{pos}" if pos in positions else word for pos, word in enumerate(words)]


def test_compact_windows_map_each_passage_to_its_minimum_rank():
    ranks = np.random.default_rng(0).integers(
        20, size=300, dtype=np.uint64
    ) << np.uint64(32)
    ranks += (
        np.arange(300, dtype=np.uint64) * np.uint64(_PERMUTATION_MULTIPLIER) % 2**32
    )
    min_positions, starts = build_compact_windows(
        ranks, np.array([0, 100, 104, 104, 300]), 10
    )
    for start in [*range(91), *range(104, 291)]:
        min_position = min_positions[np.searchsorted(starts, start, "right") - 1]
        assert min_position == start + ranks[start : start + 10].argmin()


def test_signature_ranges_cover_each_passage_once_per_band():
    texts = [" ".join(generate_words(0, 5000)), "too short", "again " * 5000]
    ranges = MinHashConfig().stretches(split_words(pa.array(texts)), 50)
    coverage = np.zeros((3, 4951), int)
    for doc_id, first, last in zip(
        ranges["text"], ranges["first"], ranges["last"], strict=True
    ):
        coverage[doc_id, first : last + 1] += 1
    assert [set(row) for row in coverage] == [{3}, {0}, {3}] and ranges[
        "last"
    ].max() == 4950
    assert (
        np.bincount(ranges["text"])[0] < 5000 / 3
        and np.bincount(ranges["text"])[2] == 3
    )


def test_finds_all_exact_duplicates_among_near_duplicates(shuffling_spark):
    texts = []
    for seed in range(40):
        original = generate_words(seed, 60)
        variant = [*original[:1], "other", *original[2:48], "different", *original[49:]]
        texts += [
            original,
            generate_words(100 + seed, 30) + variant,
            variant[:50] + generate_words(200 + seed, 30),
        ]
    texts += [mutate_words(generate_words(99, 400), 0.03, seed) for seed in range(20)]
    passage_index = defaultdict(set)
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            passage_index[tuple(words[start : start + 50])].add((doc_id, start))

    docs = documents(shuffling_spark, enumerate(texts))
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(docs, similarity=1.0).collect()
    }
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in filter(
        lambda occurrences: len(occurrences) > 1, passage_index.values()
    ):
        for doc_id, start in occurrences:
            repeated[doc_id] |= places([(start, start + 50)])
            removed[doc_id] |= places(
                [(start, start + 50)] * (doc_id > min(occurrences)[0])
            )
    for doc_id, row in rows_by_id.items():
        assert (places(row.repeated), places(row.removed)) == (
            repeated[doc_id],
            removed[doc_id],
        )
        assert (row.n_repeated, row.n_removed) == (
            len(repeated[doc_id]),
            len(removed[doc_id]),
        )
        expected_words = [
            word for pos, word in enumerate(texts[doc_id]) if pos not in removed[doc_id]
        ]
        assert row.text.split() == expected_words


def test_removes_near_duplicates_but_keeps_short_or_intra_document_duplicates(spark):
    passage = generate_words(1, 160)
    frequent = generate_words(2, 55)
    short = generate_words(3, 45)
    long = generate_words(4, 30_000)
    near_duplicate = [
        *passage[:40],
        "changed",
        *passage[41:80],
        *passage[81:120],
        "added",
        *passage[120:],
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_words(20, 70) + passage + generate_words(21, 70)),
        (21, generate_words(22, 10) + near_duplicate + generate_words(23, 10)),
        (22, short + generate_words(24, 100)),
        (23, generate_words(25, 100) + short),
        (24, generate_words(26, 80) * 2),
        *[(25, long)] * 2,
        (26, ["prefix", *long]),
        *[(27, "a short copy")] * 2,
        (None, generate_words(27, 5) + frequent),
        *(
            (i, [*generate_words(i, 19), f"to{i}", *frequent, f"from{i}"])
            for i in range(100, 400)
        ),
    ]
    results = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "removed")
    )
    results = results.orderBy("n_removed").collect()
    assert len(results) == len(rows)
    assert_columns_preserved(results)
    rows_by_id = {row.doc_id: row for row in results}

    assert [rows_by_id[i].text for i in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert all(
        rows_by_id[i].n_repeated == 0
        for i in (*range(len(EDGE_CASE_TEXTS)), 22, 23, 24, 27)
    )
    assert rows_by_id[20].n_removed == 0 and places(rows_by_id[20].repeated) <= places(
        [(69, 231)]
    )
    assert rows_by_id[21].n_removed > 140 and places(rows_by_id[21].removed) <= places(
        [(10, 170)]
    )
    assert [row.n_removed for row in results if row.doc_id == 25] == [0, 30_000]
    assert rows_by_id[26].text == "prefix " and rows_by_id[None].removed == [(5, 60)]
    assert (rows_by_id[100].repeated, rows_by_id[100].removed) == ([(20, 75)], [])
    assert all(rows_by_id[100 + i].removed == [(20, 75)] for i in range(1, 300))


def test_earlier_boilerplate_does_not_mask_near_duplicates(spark):
    texts = []
    for seed in range(40):
        passage = generate_words(seed, 60)
        boilerplate = passage[: 40 + 5 * (seed % 2)]
        texts += [boilerplate + generate_words(1000 * n + seed, 30) for n in (1, 2, 3)]
        texts += [passage, changed(passage, 47)]
    expected = brute_force_repeated_words(texts)
    assert [len(removed) for _, removed in expected] == [0, 0, 0, 0, 60] * 40
    assert find_repeated_words(spark, texts) == expected


def test_finds_chained_near_duplicates_across_tiles(shuffling_spark, monkeypatch):
    monkeypatch.setattr("halfstar.llm.passage_tiles._SIDE", 2)
    texts = []
    for seed in range(20):
        passage = generate_words(seed, 60)
        texts += [
            passage,
            *(passage[:45] + generate_words(1000 * n + seed, 30) for n in (1, 2, 3)),
        ]
        texts += [changed(passage, 20), changed(passage, 20, 35)][
            :: 1 if seed % 2 else -1
        ]
    expected = brute_force_repeated_words(texts)
    assert sum(len(removed) == 60 for _, removed in expected[5::6]) >= 19
    assert find_repeated_words(shuffling_spark, texts) == expected


def test_matches_every_occurrence_in_self_repeating_text(spark):
    texts = []
    for seed in range(20):
        first, second, repeated_block = (
            generate_words(seed, 60),
            generate_words(100 + seed, 60),
            generate_words(200 + seed, 20),
        )
        texts += [first[:40] + first, changed(first, 47)]
        texts += [generate_words(300 + seed, 40) + second, changed(second, 47)]
        repetitive_text = [
            word
            for i in range(3)
            for word in generate_words(1000 + 9 * seed + i, 30) + repeated_block
        ]
        texts += [repetitive_text, changed(repetitive_text, 25, 70, 115)]
    expected = brute_force_repeated_words(texts)
    assert sum(len(removed) >= 60 for _, removed in expected) >= 58
    assert find_repeated_words(spark, texts) == expected


def test_near_duplicate_recall_is_at_least_90_percent(spark):
    texts = []
    for seed in range(120):
        passage = generate_words(seed, 50 + seed)
        variant = mutate_words(passage, 1 / 45, seed)
        texts += [
            generate_words(1000 + seed, 30) + passage,
            variant + generate_words(2000 + seed, seed % 40),
        ]
    expected = brute_force_repeated_words(texts, need_signature=False)
    actual = find_repeated_words(spark, texts)
    for field in (0, 1):
        pairs = [
            (detected[field], truth[field])
            for detected, truth in zip(actual, expected, strict=True)
        ]
        assert (
            all(detected <= truth for detected, truth in pairs)
            and sum(bool(truth) for _, truth in pairs) > 80
        )
        assert (
            np.mean([len(detected) / len(truth) for detected, truth in pairs if truth])
            >= 0.9
        )
