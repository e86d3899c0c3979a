"""A minimal acyclic word automaton with numbered words, kept in one flat buffer.

Words are added in byte order and states with equal continuations are shared
(Daciuk et al., 2000).  Each edge knows how many words its state accepts before
it, so that the sum along a word's path is the word's number, which finds its
outputs in a table.  The buffer can be memory-mapped: processes on one machine
then share one copy.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class _Node:
    __slots__ = ("edges", "final", "number", "words")

    def __init__(self):
        self.edges: dict[int, _Node] = {}
        self.final = False
        self.number = -1
        self.words = 0


def compile_lexicon(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Compile distinct (word, output) pairs, in byte order of the words."""
    root, path, last = _Node(), [], b""
    shared: dict[tuple, _Node] = {}
    nodes: list[_Node] = []

    def settle(node: _Node) -> _Node:
        key = (node.final, *[(label, child.number) for label, child in node.edges.items()])
        if key not in shared:
            node.number, node.words = len(nodes), node.final + sum(child.words for child in node.edges.values())
            nodes.append(node)
            shared[key] = node
        return shared[key]

    def close(upto: int) -> None:
        while len(path) > upto:
            parent, label = path.pop()
            parent.edges[label] = settle(parent.edges[label])

    outputs = []
    for word, output in entries:
        common = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        close(common)
        node = path[-1][0].edges[path[-1][1]] if path else root
        for label in word[common:]:
            node.edges[label] = _Node()
            path.append((node, label))
            node = node.edges[label]
        node.final, last = True, word
        outputs.append(output)
    close(0)
    root = settle(root)

    keys, targets, before = [], [], []
    for node in nodes:
        count = int(node.final)
        for label, child in node.edges.items():
            keys.append(node.number << 8 | label)
            targets.append(child.number)
            before.append(count)
            count += child.words
    ends = np.cumsum([0, *map(len, outputs)])
    tables = [keys, targets, before, [node.final for node in nodes], ends]
    header = np.array([root.number, *map(len, tables)], np.int64)
    return b"".join([header.tobytes(), *[np.array(x, np.int64).tobytes() for x in tables], *outputs])


class Lexicon:
    """Looks words up in a compiled buffer, such as a memory map."""

    def __init__(self, buffer):
        self.buffer = buffer
        self.root, *sizes = np.frombuffer(buffer, np.int64, 6).tolist()
        at, tables = 48, []
        for size in sizes:
            tables.append(np.frombuffer(buffer, np.int64, size, at))
            at += 8 * size
        self.keys, self.targets, self.before, self.final, self.ends = tables
        self.outputs = at

    def find(self, words: np.ndarray, lengths: np.ndarray) -> list[bytes | None]:
        """The output of each word, a row of bytes of the given length; None for words the lexicon lacks."""
        if not len(self.keys):
            return [None] * len(words)
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        for i in range(words.shape[1]):
            rows = np.flatnonzero((lengths > i) & (state >= 0))
            key = state[rows] << 8 | words[rows, i]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            number[rows] += self.before[edge]
            state[rows] = np.where(self.keys[edge] == key, self.targets[edge], -1)
        known = (state >= 0) & (self.final[state] == 1)
        ends = self.ends + self.outputs
        return [self.buffer[ends[n] : ends[n + 1]] if found else None for found, n in zip(known.tolist(), number.tolist(), strict=True)]
