"""Per-task routines for alternating least squares: serializing a block and solving for its keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# A block is serialized as a set of flat arrays. Keys are sorted by their rating (cell) count, which
# is padded to one of a few lengths, so that keys of equal length can be solved in one batched call.
_BLOCK_DTYPES = {
    "number": np.int32,  # one entry: the block id
    "ids": np.int64,  # per key
    "lengths": np.int64,  # per key: its padded rating count
    "is_split": np.bool_,  # per key: whether other blocks hold more of its ratings
    "is_popular": np.bool_,  # per key: whether its vector is broadcast
    "partners": np.int32,  # per rating: the index of its partner in the received vectors
    "targets": np.float32,  # per rating
    "folds": np.int8,  # per rating
    "receivers": np.int32,  # per outgoing vector: the destination block
    "outgoing": np.int32,  # per outgoing vector: the index of its key
    "split_partners": np.int64,  # sorted ids of the split partners
    "popular_partners": np.int64,  # sorted ids of the popular partners
    "wide_partners": np.int64,  # ids of the partners whose normal equations are pre-aggregated here
    "wide_places": np.int32,  # their sorted indices in the received vectors
}
# Schema of a rating as it is shuffled to its block.
_CELL_DTYPES = {
    "id": np.int64,
    "role": np.int8,
    "partner_id": np.int64,
    "partner_role": np.int8,
    "partner_block": np.int32,
    "value": np.float32,
    "fold": np.int8,
}
# Key roles assigned during partitioning. A wide key also counts as split.
ORDINARY, POPULAR, SPLIT, WIDE = range(4)
NO_FOLD = -1
# Sender id for the vectors of split keys. It sorts after every block id.
RELAY = 2**31 - 1

# Sender id for the vectors of popular keys. It sorts last.
_BROADCAST = RELAY + 1
_PADDING = -1
_CELLS_PER_STEP = 2**13

Block = dict[str, np.ndarray]


def bundle(cells: pa.Table, starts: np.ndarray) -> list[bytes]:
    """Serialize the ratings into one byte string per offset in ``starts``.

    Byte stream splitting improves compression: the first byte of every value in a column is
    stored first, then the second byte of every value, and so on.
    """
    columns = (
        np.asarray(cells[col]).astype(dtype)[:, None]
        for col, dtype in _CELL_DTYPES.items()
    )
    planes = np.stack(
        [plane for column in columns for plane in column.view(np.uint8).T]
    )
    return [chunk.tobytes() for chunk in np.split(planes, starts[1:], axis=1)]


def unbundle(bundles: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialize outputs of :func:`bundle` into a single table of ratings."""
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in _CELL_DTYPES.values()])
    chunks = [
        np.frombuffer(data.as_buffer(), np.uint8).reshape(ends[-1], -1)
        for data in bundles
    ]
    columns = zip(
        _CELL_DTYPES.items(), np.split(np.hstack(chunks), ends[:-1]), strict=True
    )
    return pa.table(
        {col: planes.T.copy().view(dtype).ravel() for (col, dtype), planes in columns}
    )


def pack(block_id: int, cells: pa.Table) -> tuple[list[bytes], np.ndarray, int]:
    """Return a block's serialized arrays, its incoming vector ids, and how many are popular.

    ``cells`` has ``id``, ``role``, ``partner_id``, ``partner_role``, ``partner_block``, ``value``
    and ``fold``. Vectors are sent between blocks in id order. Sender and receiver both derive
    the ids from their own ratings, so the ids themselves are never sent.
    """
    ids, key_idx, counts = np.unique(
        cells["id"], return_inverse=True, return_counts=True
    )
    partner_ids, partner_idx = np.unique(cells["partner_id"], return_inverse=True)
    partner_block = cells["partner_block"].to_numpy().astype(np.int64)
    role, partner_role = (np.asarray(cells[name]) for name in ("role", "partner_role"))
    is_split = role >= SPLIT
    is_relayed = partner_role >= SPLIT
    is_preaggregated = partner_role == WIDE
    sender = np.select(
        [is_relayed, partner_role == POPULAR], [RELAY, _BROADCAST], partner_block
    )
    incoming, partner_idx = np.unique(
        sender * len(partner_ids) + partner_idx, return_inverse=True
    )
    incoming_ids = partner_ids[incoming % len(partner_ids)]
    incoming_roles = np.empty_like(incoming)
    incoming_roles[partner_idx] = partner_role
    routes = np.sort(
        (partner_block * len(ids) + key_idx)[(role == ORDINARY) & ~is_preaggregated]
    )
    receivers, outgoing = np.divmod(routes[np.diff(routes, prepend=-1) > 0], len(ids))

    # Rounding a count up to three significant bits adds less than 25% padding.
    alignment = 2 ** np.maximum(np.log2(counts).astype(int) - 2, 0)
    lengths = -(-counts // alignment) * alignment
    by_length = np.argsort(lengths, kind="stable")
    key_pos = np.argsort(by_length)
    key_offsets = (np.cumsum(lengths[by_length]) - lengths[by_length])[key_pos]
    order = np.argsort(key_idx * len(partner_idx) + partner_idx)
    cell_pos = np.arange(len(order)) + np.repeat(
        key_offsets - (np.cumsum(counts) - counts), counts
    )

    def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
        padded = np.full(lengths.sum(), fill_value, values.dtype)
        padded[cell_pos] = values[order]
        return padded

    block = {
        "number": np.array([block_id]),
        "ids": ids[by_length],
        "lengths": lengths[by_length],
        "is_split": np.bincount(key_idx, is_split)[by_length] > 0,
        "is_popular": np.bincount(key_idx, (role == POPULAR) & ~is_preaggregated)[
            by_length
        ]
        > 0,
        "partners": pad(partner_idx, _PADDING),
        "targets": pad(cells["value"].to_numpy(), 0),
        "folds": pad(cells["fold"].to_numpy(), NO_FOLD),
        "receivers": receivers,
        "outgoing": key_pos[outgoing],
        "split_partners": incoming_ids[incoming_roles >= SPLIT],
        "popular_partners": incoming_ids[incoming_roles == POPULAR],
        "wide_partners": incoming_ids[incoming_roles == WIDE],
        "wide_places": np.flatnonzero(incoming_roles == WIDE),
    }
    arrays = [
        block[name].astype(dtype).tobytes() for name, dtype in _BLOCK_DTYPES.items()
    ]
    return arrays, incoming_ids, len(block["popular_partners"])


def unpack(packed: pa.ListScalar) -> Block:
    """Deserialize the arrays produced by :func:`pack`."""
    return {
        name: np.frombuffer(data.as_buffer(), dtype)
        for (name, dtype), data in zip(_BLOCK_DTYPES.items(), packed, strict=True)
    }


def random_vectors(ids: np.ndarray, n_fits: int, rank: int, seed: int) -> np.ndarray:
    """Return initial unit vectors of shape ``(key, fit, rank)``, deterministic in id and seed."""
    salts = pd.util.hash_array(seed * rank + np.arange(rank))
    hashes = pd.util.hash_array(np.add.outer(ids.view(np.uint64), salts).ravel())
    vectors = hashes.reshape(-1, 1, rank) / 2.0**64 - 0.5
    vectors /= np.linalg.norm(vectors, axis=2, keepdims=True)
    return np.repeat(vectors.astype(np.float32), n_fits, axis=1)


def solve(
    block: Block, received: np.ndarray, held_out: Sequence[int], penalty: float
) -> np.ndarray:
    """Solve for each key's factors given the ``received`` partner vectors, once per held-out fold.

    The solution for a split key is based on only some of its ratings and must not be used.
    """
    rank = received.shape[2]
    factors = np.empty((len(block["ids"]), len(held_out), rank), np.float32)
    # Padding and held-out ratings index an extra row of zeros, so they contribute nothing. The
    # extra column is reserved for the targets.
    vectors = np.zeros((len(received) + 1, rank + 1), np.float32)
    for fit, fold in enumerate(held_out):
        vectors[:-1, :rank] = received[:, fit]
        partners = np.where(block["folds"] == fold, _PADDING, block["partners"])
        for keys, cells, length in _iter_key_batches(block["lengths"]):
            idx = partners[cells].reshape(-1, length)
            rows = vectors.take(idx, axis=0)
            rows[:, :, rank] = block["targets"][cells].reshape(-1, length)
            n_cells = np.count_nonzero(idx != _PADDING, axis=1)
            factors[keys, fit] = _solve_ridge(rows, penalty * np.maximum(n_cells, 1))
    return factors


def partial_moments(
    block: Block, received: np.ndarray, held_out: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield this block's contribution to the normal equations of each split key.

    The moments are sums of the outer products of ``(partner vector, target, 1)`` with itself. Each
    fit has one sum over its training ratings and one over its held-out ratings.
    """
    ends = np.cumsum(block["lengths"])
    for key in np.flatnonzero(block["is_split"]):
        cells = np.arange(ends[key] - block["lengths"][key], ends[key])
        cells = cells[block["partners"][cells] != _PADDING]
        yield int(block["ids"][key]), _compute_moments(
            block, cells, received, block["partners"], held_out
        )


def partner_moments(
    block: Block, factors: np.ndarray, held_out: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Like :func:`partial_moments`, but for wide partners, using the unsplit keys' new factors."""
    if len(block["wide_places"]) == 0:
        return
    key_idx = np.repeat(np.arange(len(factors), dtype=np.int32), block["lengths"])
    cells = np.flatnonzero(np.isin(block["partners"], block["wide_places"]))
    cells = cells[~block["is_split"][key_idx[cells]]]
    cells = cells[np.argsort(block["partners"][cells], kind="stable")]
    starts = block["partners"][cells].searchsorted(block["wide_places"])
    for partner_id, group in zip(
        block["wide_partners"], np.split(cells, starts[1:]), strict=True
    ):
        yield int(partner_id), _compute_moments(
            block, group, factors, key_idx, held_out
        )


def solve_moments(
    moments: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, list[float]]:
    """Solve a key's normal equations from its fully aggregated moments.

    Return its vector for each fit and its contributions to the sums defined by
    :func:`held_out_squares` and :func:`loss_terms`.
    """
    train = moments[:, 0]
    penalties = penalty * np.maximum(train[:, -1, -1], 1)
    factors = _solve_penalized(
        train[:, :-2, :-2].copy(), train[:, :-2, -2:-1], penalties
    )
    residual_coefs = np.append(
        factors[:, :, 0], np.full((len(factors), 1), -1.0), axis=1
    )
    sse = np.einsum(
        "fi,fpij,fj->pf", residual_coefs, moments[:, :, :-1, :-1], residual_coefs
    )
    n_cells = train[0, -1, -1]
    sq_norms = np.trace(train[0, :-2, :-2]) + n_cells * np.square(factors[0]).sum()
    return (
        factors[:, :, 0].astype(np.float32),
        sse[1].sum(),
        [n_cells, sse[0, 0], sq_norms],
    )


def loss_terms(block: Block, factors: np.ndarray, received: np.ndarray) -> np.ndarray:
    """Return the first fit's rating count, sum of squared errors and sum of squared norms.

    Only the ratings of unsplit keys are included.
    """
    factors, received, terms = factors[:, 0], received[:, 0], np.zeros(3)
    key_sq, partner_sq = (
        np.square(side).sum(axis=1, dtype=float) for side in (factors, received)
    )
    for keys, cells, length in _iter_key_batches(block["lengths"]):
        idx = block["partners"][cells].reshape(-1, length)
        mask = ((idx != _PADDING) & ~block["is_split"][keys, None]).ravel()
        errors = (
            block["targets"][cells]
            - (received.take(idx, 0) @ factors[keys, :, None]).ravel()
        )
        sq_norms = (partner_sq[idx] + key_sq[keys, None]).ravel()
        terms += mask.sum(), np.square(errors[mask], dtype=float).sum(), sq_norms @ mask
    return terms


def held_out_squares(
    block: Block, factors: np.ndarray, received: np.ndarray, held_out: Sequence[int]
) -> float:
    """Return the sum of squared out-of-fold errors over the ratings of unsplit keys."""
    key_idx = np.repeat(np.arange(len(factors)), block["lengths"])
    sse = 0.0
    for fit, fold in enumerate(held_out):
        mask = (block["folds"] == fold) & ~block["is_split"][key_idx]
        products = factors[key_idx[mask], fit] * received[block["partners"][mask], fit]
        sse += ((block["targets"][mask] - products.sum(axis=1, dtype=float)) ** 2).sum()
    return sse


def _compute_moments(
    block: Block,
    cells: np.ndarray,
    vectors: np.ndarray,
    indices: np.ndarray,
    folds: Sequence[int],
) -> np.ndarray:
    """Compute the moments of ``cells``. ``indices`` maps each cell to its row in ``vectors``."""
    size = vectors.shape[2] + 2
    moments = np.zeros((len(folds), 2, size, size))
    for start in range(0, len(cells), _CELLS_PER_STEP):
        batch = cells[start : start + _CELLS_PER_STEP]
        features = vectors.take(indices[batch], axis=0)
        for fit, fold in enumerate(folds):
            rows = np.column_stack(
                (features[:, fit], block["targets"][batch], np.ones(len(batch)))
            )
            is_held_out = block["folds"][batch] == fold
            moments[fit] += [
                part.T @ part for part in (rows[~is_held_out], rows[is_held_out])
            ]
    return moments


def _iter_key_batches(lengths: np.ndarray) -> Iterator[tuple[slice, slice, int]]:
    """Yield ``(key slice, cell slice, length)`` for CPU-cache-sized batches of same-length keys."""
    key = cell = 0
    while key < len(lengths):
        length = int(lengths[key])
        end = min(
            lengths.searchsorted(length, "right"),
            key + max(_CELLS_PER_STEP // length, 1),
        )
        next_cell = cell + (end - key) * length
        yield slice(key, end), slice(cell, next_cell), length
        key, cell = end, next_cell


def _solve_ridge(rows: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve a batch of ridge regressions of the last column on the others.

    Most keys have fewer rows than features, and are solved using the smaller dual system.
    """
    features = rows[:, :, :-1]
    targets = rows[:, :, -1:]
    transposed = features.transpose(0, 2, 1)
    if features.shape[1] < features.shape[2]:
        solutions = transposed @ _solve_penalized(
            features @ transposed, targets, penalties
        )
    else:
        products = transposed @ rows
        solutions = _solve_penalized(
            products[:, :, :-1], products[:, :, -1:], penalties
        )
    return solutions[:, :, 0]


def _solve_penalized(
    grams: np.ndarray, rhs: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    diagonals = np.einsum("kii->ki", grams)
    diagonals += penalties[:, None]
    return np.linalg.solve(grams, rhs)
