"""NumPy and Arrow kernels that run on executors, each on a bounded amount of data."""

import sys
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CONTRACTION = 100
_ITEM_COLUMNS = 512
_SETS_PER_PRODUCT = 256
_PAIRS_PER_BATCH = 4096


def contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of ``(high, low)`` edges so nodes point to their minimum reachable id."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        ids = np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()])
        nodes, endpoints = np.unique(ids, return_inverse=True)
        src, dst = endpoints.reshape(2, len(edges))
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = nodes[root] != nodes
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})


def find_definite_nms_survivors(tile: pa.Table, max_iou: float) -> pa.Table:
    """Run greedy non-maximum suppression on a photo tile and return the ids definitely kept.

    A box that is not ``at_home`` in the tile may overlap boxes outside it. It is left unresolved,
    as is every lower-ranked box that it could suppress.
    """
    tile = tile.sort_by("rank")
    mins = np.stack([tile["x_min"].to_numpy(), tile["y_min"].to_numpy()])
    maxs = np.stack([tile["x_max"].to_numpy(), tile["y_max"].to_numpy()])
    area = (maxs - mins).prod(axis=0)

    # A box contains the centre of any box it suppresses, so search only that range, along the axis
    # with the greater spread relative to box size.
    centre = (mins + maxs) / 2
    axis = np.argmax(centre.std(axis=1) / (maxs - mins).mean(axis=1))
    axis_order = np.argsort(centre[axis])
    starts = np.searchsorted(centre[axis, axis_order], mins[axis], side="left")
    stops = np.searchsorted(centre[axis, axis_order], maxs[axis], side="right")

    suppressed = np.zeros(len(tile), dtype=bool)
    unresolved = ~tile["at_home"].to_numpy()
    for i in range(len(tile)):
        if suppressed[i]:
            continue
        nearby = axis_order[starts[i] : stops[i]]
        nearby = nearby[(nearby > i) & ~suppressed[nearby]]
        sides = np.minimum(maxs[:, nearby], maxs[:, [i]]) - np.maximum(
            mins[:, nearby], mins[:, [i]]
        )
        intersection = sides.clip(min=0).prod(axis=0)
        overlapping = nearby[
            intersection > max_iou * (area[i] + area[nearby] - intersection)
        ]
        (unresolved if unresolved[i] else suppressed)[overlapping] = True
    return tile.select(["inference_id"]).filter(~suppressed & ~unresolved)


def first_per_batch(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``key``, keeping the first row. Null counts as a key value."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))


def _build_item_count_matrix(items: pa.ListArray) -> np.ndarray:
    """Build a count matrix with one row per set.

    Beyond ``_ITEM_COLUMNS`` distinct items, columns are shared, which can only overestimate overlap.
    """
    encoded = items.flatten().dictionary_encode()
    counts = np.zeros(
        (len(items), min(len(encoded.dictionary), _ITEM_COLUMNS)), np.float32
    )
    columns = encoded.indices.to_numpy() % _ITEM_COLUMNS
    flat_indices = items.value_parent_indices().to_numpy() * counts.shape[1] + columns
    np.add.at(counts.ravel(), flat_indices, np.float32(1))
    return counts


def make_candidate_pair_kernel(threshold: float) -> Callable:
    """Build a kernel that finds set pairs whose Jaccard similarity may reach ``threshold``.

    Sets in tile ``low`` are paired with sets in tile ``high``. Each side of a pair has its
    ``set_id``, its full ``size`` and the ``items`` it can still share. There are no false negatives.
    """
    # Minimum overlap as a fraction of the two sets' combined size, with a margin for rounding.
    overlap_ratio = threshold / (1 + threshold) * (1 - 1e-5)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.concat_batches(list(batches))
        sets = cell.select(["set_id", "size", "items"])
        counts = _build_item_count_matrix(cell["items"])
        names = [f"{name}_{side}" for side in "ab" for name in ("set", "size", "items")]
        required = (overlap_ratio * cell["size"].to_numpy()).astype(np.float32)
        slack = cell["items"].value_lengths().to_numpy() - required
        order = slack.argsort()
        low = cell["low"][0].as_py()
        high = cell["high"][0].as_py()
        left, right = (
            order[cell["tile"].to_numpy()[order] == tile] for tile in (low, high)
        )
        for start in range(0, len(left), _SETS_PER_PRODUCT):
            a = left[start : start + _SETS_PER_PRODUCT]
            is_feasible = (required[right] <= slack[a].max()) & (
                slack[right] >= required[a].min()
            )
            offset = start + 1 if low == high else 0
            positions = offset + np.flatnonzero(is_feasible[offset:])
            b = right[positions]
            surplus = counts[a] @ counts[b].T
            surplus -= required[b]
            rows, columns = np.divmod(
                np.flatnonzero(surplus >= required[a, None]), len(b)
            )
            if low == high:
                upper_triangle = positions[columns] > start + rows
                rows = rows[upper_triangle]
                columns = columns[upper_triangle]
            for chunk_start in range(0, len(rows), _PAIRS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _PAIRS_PER_BATCH)
                arrays = (
                    sets.take(a[rows[chunk]]).columns
                    + sets.take(b[columns[chunk]]).columns
                )
                yield pa.record_batch(arrays, names)

    return generate_pairs
