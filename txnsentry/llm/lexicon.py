"""A minimal acyclic transducer from words to token ids, laid out for memory mapping.

Words that share an ending share the states for it.  Every transition carries the number
of words that sort before it; their sum along a path is the word's rank, which selects
its ids.  The file is read in place, so the workers of one machine share its pages.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Iterable

import numpy as np


def build_lexicon(entries: Iterable[tuple[str, list[int]]]) -> bytes:
    """Compile (word, ids) pairs; a repeated word keeps one entry, an empty word is left out."""
    outputs = {word.encode(): ids for word, ids in entries if word}
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []  # final, ((label, target), ...)
    sizes: list[int] = []

    def settle(node: list) -> int:
        final, arcs = node
        key = (final, tuple(arcs))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            sizes.append(final + sum(sizes[target] for _, target in arcs))
        return register[key]

    path: list[list] = [[False, []]]
    last = b""
    for word in sorted(outputs):
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        for depth in range(len(last), shared, -1):
            path[depth - 1][1].append((last[depth - 1], settle(path.pop())))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    for depth in range(len(last), 0, -1):
        path[depth - 1][1].append((last[depth - 1], settle(path.pop())))
    root = settle(path[0])

    first, labels, targets, before = [0], bytearray(), [], []
    for final, arcs in states:
        rank = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            before.append(rank)
            rank += sizes[target]
        first.append(len(labels))
    ids = [outputs[word] for word in sorted(outputs)]
    bounds = np.cumsum([0, *map(len, ids)])
    parts = [np.asarray(x, "<i4").tobytes() for x in
             (first, targets, before, [s[0] for s in states], bounds, [i for x in ids for i in x])] + [bytes(labels)]
    return struct.pack("<8i", root, *map(len, parts)) + b"".join(parts)


class Lexicon:
    """Looks words up in a compiled lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, *lengths = struct.unpack("<8i", self._map[:32])
        starts = [32]
        for n in lengths:
            starts.append(starts[-1] + n)
        view = memoryview(self._map)
        self._first, self._target, self._before, self._final, self._bounds, _ = (
            view[a:a + n].cast("i") for a, n in zip(starts[:6], lengths[:6], strict=True))
        self._ids, self._labels = starts[5], starts[6]

    def get(self, word: str) -> bytes | None:
        """The word's ids as little-endian 32-bit integers, or None if it isn't listed."""
        state, rank, labels = self._root, 0, self._labels
        for byte in word.encode():
            arc = self._map.find(byte.to_bytes(), labels + self._first[state], labels + self._first[state + 1]) - labels
            if arc < 0:
                return None
            rank += self._before[arc]
            state = self._target[arc]
        if not self._final[state]:
            return None
        return self._map[self._ids + 4 * self._bounds[rank]:self._ids + 4 * self._bounds[rank + 1]]
