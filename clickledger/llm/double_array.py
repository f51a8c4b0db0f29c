"""A byte-level double-array trie (Aoe, 1989) with vectorized traversal from many positions.

The child of ``node`` for ``byte`` is ``base[node] + byte``, provided that ``check`` at that slot
equals ``node``. Each transition is therefore two array lookups, which NumPy vectorizes across all
start positions.
"""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_NONE = -1
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """The ``base`` and ``check`` arrays, plus the ``value`` of the key ending at each node."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of each key matched at ``starts`` within ``limits``."""
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        results = [(starts[:0], starts[:0], self.value[:0])]
        while len(nodes):
            children = self.base[nodes] + data.take(ends, mode="clip")
            active = np.flatnonzero((self.check[children] == nodes) & (ends < limits))
            nodes = children[active]
            starts = starts[active]
            limits = limits[active]
            ends = ends[active] + 1
            terminal = np.flatnonzero(self.value[nodes] != _NONE)
            results.append(
                (starts[terminal], ends[terminal], self.value[nodes[terminal]])
            )
        return tuple(map(np.concatenate, zip(*results)))


def _find_free_base(used: bytearray, labels: list[int], start: int) -> int:
    """Return the first base that maps every label to a free slot at or after ``start``."""
    slot = used.find(0, max(start, labels[0]))
    while any(used[slot - labels[0] + label] for label in labels):
        slot = used.find(0, slot + 1)
    return slot - labels[0]


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from a mapping of non-empty keys to non-negative values."""
    size = sum(map(len, values)) + 4 * _ALPHABET_SIZE
    used, max_slot, first_free = bytearray(b"\1" + bytes(size)), 0, _ALPHABET_SIZE
    base, check, value = {}, {}, {}
    queue = deque([(0, 0, sorted(values))])
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[node] = values[keys.pop(0)]
        branches = {
            label: list(group) for label, group in groupby(keys, lambda key: key[depth])
        }
        if not branches:
            continue
        used.extend(bytes(max(max_slot + 4 * _ALPHABET_SIZE - len(used), 0)))
        # Backfill gaps with single children. Siblings rarely fit there, so search near the end.
        first_free = used.find(0, first_free)
        start = first_free if len(branches) == 1 else max_slot - _ALPHABET_SIZE
        base[node] = _find_free_base(used, list(branches), start)
        for label, child_keys in branches.items():
            child = base[node] + label
            used[child], check[child], max_slot = 1, node, max(max_slot, child)
            queue.append((child, depth + 1, child_keys))

    def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
        array = np.full(max_slot + _ALPHABET_SIZE, default, np.int32)
        array[list(entries)] = list(entries.values())
        return array

    return DoubleArrayTrie(
        to_dense(base, 0), to_dense(check, _NONE), to_dense(value, _NONE)
    )
