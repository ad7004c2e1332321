"""Minimal acceptors of word sets, and their composition with a one-edit transducer, in numpy.

An acceptor has one initial state for each group of words.  It is built as a tree, level by
level; states that accept the same endings are then merged.  Transitions carry the number of
words skipped by taking them, so that a path also yields the number of its word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quarry.llm.bytetext import mix


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts[i]`` copies of i: i, and the place among its copies."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Acceptor:
    """States with their transitions; those of state s are ``first[s]`` up to ``first[s + 1]``."""

    initial: np.ndarray
    offset: np.ndarray  # number of the first word of each initial state
    final: np.ndarray
    first: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    skip: np.ndarray
    keys: np.ndarray  # state and symbol of each transition in one number, ascending
    symbols: int

    @classmethod
    def build(cls, groups: np.ndarray, letters: np.ndarray, starts: np.ndarray,
              lengths: np.ndarray) -> tuple[Acceptor, np.ndarray]:
        """The minimal acceptor, and the number that each word has in it.

        Word i belongs to group ``groups[i]`` (0, 1, ...) and reads ``letters`` from
        ``starts[i]`` on; letters are 0, 1, ...  No word may occur twice in a group.
        """
        n_groups, symbols = int(groups.max(initial=-1)) + 1, int(letters.max(initial=0)) + 1
        node, nodes = groups.astype(np.int64), n_groups
        active = np.arange(len(groups))
        levels, ends = [], np.empty(len(groups), np.int64)
        paths = []
        for depth in range(int(lengths.max(initial=0)) + 1):
            done = lengths[active] == depth
            ends[active[done]] = node[done]
            active, node = active[~done], node[~done]
            if not len(active):
                break
            keys, inverse = np.unique(node * symbols + letters[starts[active] + depth], return_inverse=True)
            levels.append((keys // symbols, keys % symbols, nodes + np.arange(len(keys))))
            node = nodes + inverse
            paths.append((active, node))
            nodes += len(keys)

        final = np.zeros(nodes, bool)
        final[ends] = True
        endings, words = mix(final.astype(np.uint64) + np.uint64(11)), final.astype(np.int64)
        skip = np.zeros(nodes, np.int64)  # of the transition into each node
        for parent, letter, child in reversed(levels):
            at = np.flatnonzero(np.diff(parent, prepend=-1))
            owners = parent[at]
            with np.errstate(over="ignore"):
                endings[owners] += np.add.reduceat(
                    mix(endings[child] * np.uint64(0x9E3779B97F4A7C15) + letter.astype(np.uint64)), at)
            before = np.cumsum(words[child]) - words[child]
            skip[child] = before - np.repeat(before[at], np.diff(at, append=len(parent))) + final[parent]
            words[owners] += np.add.reduceat(words[child], at)

        _, example, state = np.unique(endings, return_index=True, return_inverse=True)
        parent, letter, child = (np.concatenate(x) if levels else np.zeros(0, np.int64)
                                 for x in (zip(*levels) if levels else [[]] * 3))
        kept = example[state[parent]] == parent
        parent, letter, child = state[parent[kept]], letter[kept], child[kept]
        order = np.argsort(parent * symbols + letter)
        parent, letter, child = parent[order], letter[order], child[order]
        offset = np.cumsum(words[:n_groups]) - words[:n_groups]
        numbers = offset[groups]
        for rows, into in paths:
            numbers[rows] += skip[into]
        return cls(state[:n_groups], offset, final[example],
                   np.searchsorted(parent, np.arange(len(example) + 1)), letter, state[child], skip[child],
                   parent * symbols + letter, symbols), numbers

    def _steps(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions out of ``states``: the place of the state, and the transition."""
        owner, k = _spread(self.first[states + 1] - self.first[states])
        return owner, self.first[states[owner]] + k

    def _matching(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray,
                  barred: np.ndarray | None, found: list) -> None:
        """Follow equal letters from states ``a`` and ``b``; collect pairs of words that end together.

        ``barred`` is a letter that may not come next."""
        inserted = barred is not None
        while len(a):
            both = self.final[a] & self.final[b]
            found.append((i[both], j[both], np.full(both.sum(), inserted and barred is not None)))
            if not len(self.keys):
                return
            owner, step = self._steps(a)
            wanted = b[owner] * self.symbols + self.symbol[step]
            other = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            ok = self.keys[other] == wanted
            if barred is not None:
                ok &= self.symbol[step] != barred[owner]
                barred = None
            owner, step, other = owner[ok], step[ok], other[ok]
            a, b = self.target[step], self.target[other]
            i, j = i[owner] + self.skip[step], j[owner] + self.skip[other]

    def one_edit_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all words of one group that differ by one replaced or inserted letter.

        Each pair comes once, edited at its first difference.  With an insertion, the shorter word
        comes first.  The third value says whether the letter is inserted at the very end.
        """
        state, number, found = self.initial, self.offset, []
        while len(state):
            owner, step = self._steps(state)
            to, reached = self.target[step], number[owner] + self.skip[step]
            # one letter replaced by a later one
            later = np.searchsorted(owner, owner, "right") - np.arange(len(owner)) - 1
            one, k = _spread(later)
            two = one + 1 + k
            self._matching(to[one], to[two], reached[one], reached[two], None, found)
            # one letter more in the second word
            self._matching(state[owner], to, number[owner], reached, self.symbol[step], found)
            state, number = to, reached
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        return tuple(np.concatenate(x) for x in zip(*found))
