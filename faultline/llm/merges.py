"""Apply BPE merges to batches of fragments, lowest rank first, with ties going to the leftmost pair."""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from faultline.llm.batches import filter_ragged, offsets_to_row_indices

# Fragments up to this size use the vectorized path, one merge per fragment per step. Longer ones use a priority queue.
SHORT_FRAGMENT_BYTES = 32
_TOMBSTONE = -1
_NO_MERGE = np.iinfo(np.int64).max


def byte_level_alphabet() -> list[str]:
    """Return each byte's character in a vocabulary file: itself if visible, otherwise one from U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


class BpeMergeTable:
    """BPE merge rules loaded from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        self._ranks = dict(zip(self._pairs.tolist(), range(len(pairs)), strict=True))
        self._results = np.array([vocabulary[a + b] for a, b in pairs])

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each row of a ragged array of ids. Rows must be non-empty."""
        ids = ids.astype(np.int64)
        sizes = np.diff(offsets)
        self._merge_side_by_side(ids, offsets, sizes <= SHORT_FRAGMENT_BYTES)
        for row in np.flatnonzero(sizes > SHORT_FRAGMENT_BYTES):
            fragment = ids[offsets[row] : offsets[row + 1]]
            fragment[:] = self._merge_by_queue(fragment.tolist())
        return filter_ragged(ids, offsets, ids != _TOMBSTONE)

    def _merge_side_by_side(
        self, ids: np.ndarray, offsets: np.ndarray, row_mask: np.ndarray
    ) -> None:
        """Merge the selected rows in place. Each step merges the pair with the lowest (rank, position) in every row."""

        def update_priorities(positions: np.ndarray) -> None:
            priorities[positions] = _NO_MERGE
            positions = positions[~is_row_start[next_pos[positions]]]
            ranks = self._pairs.get_indexer(
                ids[positions] << 32 | ids[next_pos[positions]]
            )
            priorities[positions] = np.where(
                ranks < 0, _NO_MERGE, ranks << 32 | positions
            )

        prev_pos = np.arange(-1, len(ids))
        next_pos = np.arange(1, len(ids) + 1)
        priorities = np.full(len(ids), _NO_MERGE)
        is_row_start = np.zeros(len(ids) + 1, bool)
        is_row_start[offsets] = True
        update_priorities(np.flatnonzero(row_mask[offsets_to_row_indices(offsets)]))
        while len(
            best_merges := (row_min := np.minimum.reduceat(priorities, offsets[:-1]))[
                row_min != _NO_MERGE
            ]
        ):
            positions = best_merges & 0xFFFFFFFF
            removed = next_pos[positions]
            ids[positions], ids[removed], priorities[removed] = (
                self._results[best_merges >> 32],
                _TOMBSTONE,
                _NO_MERGE,
            )
            next_pos[positions] = next_pos[removed]
            prev_pos[next_pos[positions]] = positions
            update_priorities(
                np.concatenate(
                    [positions, prev_pos[positions[~is_row_start[positions]]]]
                )
            )

    def _merge_by_queue(self, ids: list[int]) -> list[int]:
        def get_rank(left: int, right: int) -> int | None:
            return self._ranks.get(ids[left] << 32 | ids[right])

        # Append a sentinel that acts as the neighbour of both ends and never merges.
        ids.append(_TOMBSTONE)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        queue = [
            (rank, pos)
            for pos, right in pairwise(range(len(ids)))
            if (rank := get_rank(pos, right)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            if rank == get_rank(pos, removed := next_pos[pos]):
                ids[pos], ids[removed] = int(self._results[rank]), _TOMBSTONE
                next_pos[pos] = next_pos[removed]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (rank := get_rank(left, right)) is not None:
                        heapq.heappush(queue, (rank, left))
        return ids[:-1]
