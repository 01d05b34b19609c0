"""Fuzzy-match words against a lexicon using Levenshtein automata over a trie."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pandas as pd

_MAX_TRANSITIONS = 300_000


class Term(NamedTuple):
    """A word to match within edit distance `edits`. A stem also matches as a prefix."""

    text: str
    is_stem: bool
    edits: int


@dataclass(eq=False)
class _TrieNode:
    """A trie node. `edits` is the maximum edit distance allowed by any term in its subtree.

    `endings` holds a (term index, edit penalty) pair for each spelling that ends at this node.
    """

    children: dict[int, _TrieNode] = field(default_factory=dict)
    endings: list[tuple[int, int]] = field(default_factory=list)
    edits: int = 0


class _Match(NamedTuple):
    """A match, ordered by lowest edit distance, then whole words before stems, then longest term."""

    distance: int
    is_stem: bool
    shortness: int
    term: int


_NO_MATCH = _Match(1 << 30, True, 0, -1)


class LexiconAutomaton:
    """A DFA for the product of the Levenshtein automaton and the lexicon's trie.

    Each state holds the trie nodes reachable from the input so far, with their minimum edit
    distances, and the best stem match seen. States are built lazily.
    `variants` lists alternative spellings for each term, which incur a penalty of one edit.
    """

    def __init__(self, terms: Sequence[Term], variants: Sequence[Sequence[str]] = ()):
        self._terms, self._root = terms, _TrieNode()
        for term_id, (term, term_variants) in enumerate(
            zip_longest(terms, variants, fillvalue=())
        ):
            for spelling in (term.text, *term_variants):
                path = [self._root]
                for char in spelling:
                    path.append(path[-1].children.setdefault(ord(char), _TrieNode()))
                for node in path:
                    node.edits = max(node.edits, term.edits)
                path[-1].endings.append((term_id, int(spelling != term.text)))
        self._restart()

    def match(
        self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best term index (-1 if none) and edit distance per word `points[start:end]`.

        Matching is vectorised: all words advance one character per step, until they end or have
        no reachable trie nodes.
        """
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._restart()
        states = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(starts < ends)
        depth = 0
        while len(active):
            codes, transition_keys = pd.factorize(
                states[active] << 32 | points[starts[active] + depth]
            )
            next_states = [self._target(key) for key in transition_keys.tolist()]
            states[active] = np.take(next_states, codes)
            in_trie = np.take(
                [bool(self._states[next_state][0]) for next_state in next_states], codes
            )
            depth += 1
            active = active[in_trie & (starts[active] + depth < ends[active])]
        codes, final_states = pd.factorize(states)
        matches = np.array(
            [self._matches[state] for state in final_states], np.int64
        ).reshape(-1, 4)
        return matches[:, -1].take(codes), matches[:, 0].take(codes)

    def _restart(self) -> None:
        self._states, self._matches, self._numbers, self._transitions = [], [], {}, {}
        initial_nodes = {}
        _add_reachable_nodes(initial_nodes, self._root, 0)
        self._number(initial_nodes, _NO_MATCH)

    def _target(self, key: int) -> int:
        """Return the next state ID for a transition key packed as `state_id << 32 | code_point`."""
        if key not in self._transitions:
            (positions, best_stem), code_point = (
                self._states[key >> 32],
                key & 0xFFFFFFFF,
            )
            reachable = {}
            for node, edits in positions:
                _add_reachable_nodes(reachable, node, edits + 1)
                for label, child in node.children.items():
                    _add_reachable_nodes(
                        reachable, child, edits + (label != code_point)
                    )
            self._transitions[key] = self._number(reachable, best_stem)
        return self._transitions[key]

    def _number(self, reachable: dict[_TrieNode, int], best_stem: _Match) -> int:
        matches = [best_stem]
        for node, edits in reachable.items():
            for term_id, penalty in node.endings:
                if edits <= (term := self._terms[term_id]).edits:
                    matches.append(
                        _Match(edits + penalty, term.is_stem, -len(term.text), term_id)
                    )
        state = frozenset(reachable.items()), min(
            match for match in matches if match.is_stem
        )
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._matches.append(min(matches))
        return self._numbers[state]


def _add_reachable_nodes(
    reachable: dict[_TrieNode, int], node: _TrieNode, edits: int
) -> None:
    """Add `node` and the descendants reachable by deletions, within each node's edit limit."""
    if edits < reachable.get(node, node.edits + 1):
        reachable[node] = edits
        if edits < node.edits:
            for child in node.children.values():
                _add_reachable_nodes(reachable, child, edits + 1)
