"""Edit distance between word sequences, computed only in a band around the main diagonal."""

import numpy as np

_INITIAL_BAND_SLACK = 256


def is_similar(left: bytes, right: bytes, similarity: float) -> bool:
    """Check whether two sequences of 32-bit word hashes have at least the given edit similarity."""
    sequences = [np.frombuffer(words, np.uint32) for words in (left, right)]
    return is_within_edit_distance(
        *sequences, int(max_edit_distance(max(map(len, sequences)), similarity))
    )


def max_edit_distance(n_words: np.ndarray | int, similarity: float) -> np.ndarray:
    """Return the largest edit distance meeting ``similarity`` if the longer text has ``n_words``."""
    return np.floor(n_words * (1 - similarity) + 1e-9)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts narrow and widens, so long texts with few edits are cheap (Ukkonen, 1985).
    """
    for _ in ("front", "back"):
        min_length = min(len(left), len(right))
        prefix_length = np.flatnonzero(left[:min_length] != right[:min_length]).min(
            initial=min_length
        )
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left.tolist(), right.tolist()), key=len)
    length_diff = len(longer) - len(shorter)
    slack = _INITIAL_BAND_SLACK
    while length_diff + 4 * slack < max_distance:
        if _aligns_in_band(longer, shorter, length_diff + slack):
            return True
        slack *= 4
    return length_diff <= max_distance and _aligns_in_band(
        longer, shorter, max_distance
    )


def _aligns_in_band(rows: list[int], columns: list[int], max_distance: int) -> bool:
    """Run the bit-vector algorithm of Myers (1999), in the diagonal form of Hyyrö (2003).

    Bit ``t`` represents the diagonal ``row - column = t - margin``. ``vp`` and ``vn`` mark positive
    and negative vertical deltas, ``hp`` and ``hn`` horizontal ones, and ``d0`` zero diagonal deltas.
    """
    distance = len(rows) - len(columns)
    margin = (max_distance - distance) // 2
    target_bit = 1 << (distance + margin)
    high_bit = 1 << (distance + 2 * margin)
    band_mask = 2 * high_bit - 1
    vn = (1 << margin) - 1
    vp = band_mask ^ vn

    # Map each word to the bitmask of its rows in the band and the column of its last update.
    # Masks are shifted lazily on read, by the number of columns since that update.
    match_masks: dict[int, tuple[int, int]] = {}
    row_iter = iter(rows)
    for column in range(-(distance + margin), len(columns)):
        if (word := next(row_iter, None)) is not None:
            mask, updated_at = match_masks.get(word, (0, column))
            match_masks[word] = mask >> (column - updated_at) | high_bit, column
        if column < 0:
            continue
        mask, updated_at = match_masks.get(columns[column], (0, column))
        matches = mask >> (column - updated_at)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        if not d0 & target_bit:
            distance += 1
            if distance > max_distance:
                return False
        hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
        vp = hn | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return True
