import numpy as np
import pytest

from halfstar.llm import passage_matching

WIDTH = 20


def mutate_shingles(shingles, rng):
    """Return a synthetic variant with short runs of shingles replaced, deleted or inserted."""
    for _ in range(rng.integers(1, 6)):
        pos, n_deleted, n_inserted = rng.integers(len(shingles)), *rng.integers(
            4, size=2
        )
        inserted = rng.integers(2**63, size=n_inserted, dtype=np.uint64)
        shingles = np.concatenate(
            (shingles[:pos], inserted, shingles[pos + n_deleted :])
        )
    return shingles


def brute_force_coverage(left, right, similarity):
    covered = set()
    right_windows = [set(right[i : i + WIDTH]) for i in range(len(right) - WIDTH + 1)]
    for start in range(len(left) - WIDTH + 1):
        left_window = set(left[start : start + WIDTH])
        for right_window in right_windows:
            if len(left_window & right_window) >= similarity * len(
                left_window | right_window
            ):
                shared = [
                    i for i in range(start, start + WIDTH) if left[i] in right_window
                ]
                covered.update(range(shared[0], shared[-1] + 1))
    return covered


def covered_by(ranges):
    return {pos for first, last in ranges.T for pos in range(first, last + 1)}


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_similar_ranges_match_brute_force(monkeypatch, similarity):
    monkeypatch.setattr(passage_matching, "_OWN_AT_ONCE", 30)
    monkeypatch.setattr(passage_matching, "_OTHERS_AT_ONCE", 25)
    rng = np.random.default_rng(0)
    originals = rng.integers(2**63, size=(200, 90), dtype=np.uint64)
    originals[:30, 50:60] = originals[:30, 35:45]
    originals[30:50, :17] = originals[30:50, 17:34]
    originals[50:70, 20:80] = np.tile(originals[50:70, :6], 10)
    pairs = [
        (mutate_shingles(original, rng), mutate_shingles(original, rng))
        for original in originals
    ]
    pairs += [(left, np.roll(right, 30)) for left, right in pairs[20:100:2]]

    n_matched = 0
    for left, right in pairs:
        ranges = passage_matching.find_similar_ranges(left, right, WIDTH, similarity)
        shingle_lists = left.tolist(), right.tolist()
        expected = [
            brute_force_coverage(*pair, similarity)
            for pair in (shingle_lists, shingle_lists[::-1])
        ]
        assert list(map(covered_by, ranges)) == expected
        n_matched += bool(expected[0])
    assert n_matched > 150


def test_matches_every_window_of_long_periodic_sequence():
    shingles = np.arange(200_000, dtype=np.uint64) % 7
    left_ranges, right_ranges = passage_matching.find_similar_ranges(
        shingles, shingles[3:], WIDTH, 0.8
    )
    assert (left_ranges.shape[1], right_ranges.shape[1]) == (200_000 - 19, 200_000 - 22)
