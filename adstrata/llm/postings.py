"""Union and difference of sorted posting lists, using galloping search (Bentley and Yao, 1976)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Number of query ids per lane. Within a lane, each search resumes where the previous one ended. All lanes
# advance in lockstep, so numpy can vectorise the search.
_LANE = 8


def galloping_search(
    ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query id's insertion index in ``ids`` and whether it is present. Both inputs must be ascending.

    The stride doubles until it passes the target and then halves, so the cost is logarithmic in the distance moved.
    """
    padded_ids = np.append(ids, np.iinfo(ids.dtype).max)
    positions = np.empty(len(query_ids), np.int64)
    cursors = np.zeros(len(query_ids[::_LANE]), np.int64)
    for step in range(min(_LANE, len(query_ids))):
        targets = query_ids[step::_LANE]
        cursors = cursors[: len(targets)]
        stride = np.ones(len(targets), np.int64)
        while (
            below_target := padded_ids.take(cursors + stride - 1, mode="clip") < targets
        ).any():
            cursors += stride * below_target
            stride <<= below_target
        while (stride := stride >> 1).any():
            cursors += stride * (
                padded_ids.take(cursors + stride - 1, mode="clip") < targets
            )
        positions[step::_LANE] = cursors
    return positions, (padded_ids[positions] == query_ids) & (positions < len(ids))


def difference(ids: np.ndarray, excluded_ids: np.ndarray) -> np.ndarray:
    """Return the ids that are not in ``excluded_ids``. The shorter list is used to probe the longer one."""
    if len(ids) <= len(excluded_ids):
        return ids[~galloping_search(excluded_ids, ids)[1]]
    positions, found = galloping_search(ids, excluded_ids)
    return np.delete(ids, positions[found])


def union(posting_lists: Iterable[np.ndarray]) -> np.ndarray:
    """Merge any number of posting lists, longest first, so that the shorter side always probes the longer one."""
    merged, *rest = sorted(posting_lists, key=len, reverse=True) or [
        np.empty(0, np.int32)
    ]
    for ids in rest:
        positions, found = galloping_search(merged, ids)
        merged = np.insert(merged, positions[~found], ids[~found])
    return merged
