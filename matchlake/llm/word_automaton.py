"""A minimal acyclic transducer from words to rows of numbers, as arrays that can be memory-mapped.

Words share states at both ends: common starts as in a trie, common ends because
states with equal continuations are one. Each edge adds to an output, so that the
sum along a word's path is its place in byte order, which leads to its numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class WordAutomaton:
    """Looks many words up at once; ``arrays`` are what :func:`compile_words` gives."""

    def __init__(self, arrays: Sequence[np.ndarray]):
        self.byte_class, edges, self.final, self.first, self.values = arrays
        self.edges = edges.reshape(len(self.final), -1, 2)

    def __len__(self) -> int:
        return len(self.first) - 1

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word, a stretch of the bytes ``data``; -1 for words that are not in it.

        All words take one byte a step; those that end or leave the automaton drop out.
        """
        found = np.full(len(starts), -1, np.int64)
        word, at = np.arange(len(starts)), starts.copy()
        state, place = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        while len(word):
            done = at == ends[word]
            if done.any():
                ok = done & (self.final[state] > 0)
                found[word[ok]] = place[ok]
                word, at, state, place = (x[~done] for x in (word, at, state, place))
            step = self.edges[state, self.byte_class[data[at]]]
            live = step[:, 0] > 0
            word, at = word[live], at[live] + 1
            state, place = step[live, 0].astype(np.int64), place[live] + step[live, 1]
        return found


def compile_words(words: Sequence[bytes], numbers: Sequence[Sequence[int]]) -> list[np.ndarray]:
    """The automaton of distinct ``words``, in byte order, each with its row of ``numbers``.

    State 0 is the start and no edge leads to it, so 0 in an edge means none.
    """
    root = _share_ends(words)
    # Number the states, each once, and count the words that end at or after each.
    order, index, stack = [], {}, [root]
    while stack:
        node = stack.pop()
        if id(node) not in index:
            index[id(node)] = len(order)
            order.append(node)
            stack.extend(node.edges.values())
    used = sorted({b for word in words for b in word})
    byte_class = np.full(256, len(used), np.int32)
    byte_class[used] = np.arange(len(used))
    edges = np.zeros((len(order), len(used) + 1, 2), np.int32)
    for i, node in enumerate(order):
        before = int(node.final)
        for byte, child in sorted(node.edges.items()):
            edges[i, byte_class[byte]] = index[id(child)], before
            before += child.words
    first = np.cumsum([0, *map(len, numbers)]).astype(np.int32)
    values = np.array([n for row in numbers for n in row], np.int32)
    return [byte_class, edges.ravel(), np.array([n.final for n in order], np.int32), first, values]


class _Node:
    __slots__ = ("edges", "final", "words")

    def __init__(self):
        self.edges: dict[int, _Node] = {}
        self.final, self.words = False, 0

    def key(self) -> tuple:
        return self.final, tuple((byte, id(child)) for byte, child in self.edges.items())


def _share_ends(words: Sequence[bytes]) -> _Node:
    """Add words in order; what a new word leaves behind cannot change any more, so equal states become one."""
    root, known = _Node(), {}
    path, last = [root], b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            node.words = node.final + sum(child.words for child in node.edges.values())
            path[-1].edges[last[len(path) - 1]] = known.setdefault(node.key(), node)

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared)
        for byte in word[shared:]:
            path[-1].edges[byte] = _Node()
            path.append(path[-1].edges[byte])
        path[-1].final, last = True, word
    settle(0)
    return root


def to_blob(arrays: Sequence[np.ndarray]) -> bytes:
    """Arrays of 32-bit integers as one file: how many, their lengths, then their values."""
    return np.concatenate([np.array([len(arrays), *map(len, arrays)], np.int32), *arrays]).astype("<i4").tobytes()


def map_blob(path: str) -> list[np.ndarray]:
    """The arrays of a file, memory-mapped: workers on one machine share its pages."""
    blob = np.memmap(path, "<i4", "r")
    cuts = np.cumsum(np.r_[1 + blob[0], blob[1:1 + blob[0]]])
    return [blob[a:b] for a, b in zip(cuts, cuts[1:])]
