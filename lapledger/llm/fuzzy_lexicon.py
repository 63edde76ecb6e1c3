"""Fuzzy matching of words against a lexicon, using a Levenshtein automaton intersected with a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, each with its minimum
edit count. DFA states are built lazily and cached, so once the cache is warm, matching costs one table lookup per
character regardless of lexicon size. See Schulz and Mihov, "Fast string correction with Levenshtein automata" (2002).

An edit is a single-character insertion, deletion or substitution, or a transposition of adjacent characters.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.texts import get_bytes_and_offsets, lengths_to_offsets

STEM_MARK = "*"
NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1
# The transition table is reset above this many states, which bounds memory without affecting results.
_MAX_STATES = 100_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms and stems match exactly to limit false positives."""
    return 0 if term.endswith(STEM_MARK) or len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node.

    ``swaps`` holds transposition edges, which consume the second character of a pair first. Each leads to an
    intermediate ``in_swap`` node that accepts only the skipped character.
    """

    children: dict[int, "_Node"] = field(default_factory=dict)
    swaps: dict[int, "_Node"] = field(default_factory=dict)
    in_swap: bool = False
    budget: int = 0
    term: int = NO_TERM
    endings: "_Node | None" = None

    def may_edit(self, edits: int) -> bool:
        return edits < self.budget and not self.in_swap


class FuzzyLexicon:
    """A fuzzy matcher for whole-word terms and stems such as ``idiot*``, which match any non-empty suffix."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._terms = terms
        # Symbol 0 represents every character that appears in no term.
        self._alphabet = np.array(
            sorted({0, *(ord(char) for term in terms for char in term)}), np.uint32
        )
        self._root = _Node(budget=2)
        for term_id, term in enumerate(terms):
            node = self._add_path(
                self._letters(term.removesuffix(STEM_MARK)).tolist(),
                max_edit_distance(term),
            )
            if term.endswith(STEM_MARK):
                node.endings = _Node(term=term_id)
                node.endings.endings = node.endings
            else:
                node.term = term_id
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or ``NO_TERM``) and edit distance. Ties go to the lowest index."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        symbols = self._letters(get_bytes_and_offsets(words)[0].tobytes().decode())
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active_words = np.flatnonzero(np.diff(offsets))
        positions = offsets[active_words]
        while len(active_words):
            states[active_words] = next_states = self._advance(
                states[active_words], symbols[positions]
            )
            is_active = (next_states != _DEAD) & (
                positions + 1 < offsets[active_words + 1]
            )
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
        term_ids, edits = self._verdicts[states].T
        return term_ids, edits

    def _add_path(self, symbols: list[int], max_edits: int) -> _Node:
        """Insert a term and its transposition edges into the trie, and return its terminal node."""
        path, swap_nodes = [self._root], []
        for symbol in symbols:
            path.append(path[-1].children.setdefault(symbol, _Node()))
        for i in range(len(symbols) - 1 if max_edits else 0):
            swap_nodes.append(
                path[i].swaps.setdefault(symbols[i + 1], _Node(in_swap=True))
            )
            swap_nodes[-1].children[symbols[i]] = path[i + 2]
        for node in path + swap_nodes:
            node.budget = max(node.budget, max_edits)
        return path[-1]

    def _letters(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbol_lookup = np.zeros(int(self._alphabet[-1]) + 2, np.int32)
        symbol_lookup[self._alphabet] = np.arange(len(self._alphabet))
        return symbol_lookup.take(code_points, mode="clip")

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            next_state = self._state_of(self._moves(self._states[state], symbol))
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    @staticmethod
    def _moves(
        state: frozenset[tuple[_Node, int]], symbol: int
    ) -> list[tuple[_Node, int]]:
        """Return the insertion, substitution, transposition, exact-match and stem-suffix transitions for a symbol."""
        transitions = []
        for node, edits in state:
            if node.may_edit(edits):
                transitions.append((node, edits + 1))
                transitions += [(child, edits + 1) for child in node.children.values()]
                if symbol in node.swaps:
                    transitions.append((node.swaps[symbol], edits + 1))
            if symbol in node.children:
                transitions.append((node.children[symbol], edits))
            if node.endings:
                transitions.append((node.endings, edits))
        return transitions

    def _state_of(self, transitions: list[tuple[_Node, int]]) -> int:
        """Return the id of the DFA state for these nodes and their epsilon closure (deletions), creating it if new."""
        min_edits: dict[_Node, int] = {}
        while transitions:
            node, edits = transitions.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if node.may_edit(edits):
                    transitions += [
                        (child, edits + 1) for child in node.children.values()
                    ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            if len(self._states) == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._verdicts = np.vstack([self._verdicts, self._verdicts])
            candidates = (
                (edits, node.term) for node, edits in state if node.term != NO_TERM
            )
            edits, term_id = min(
                (
                    (e, t)
                    for e, t in candidates
                    if e <= max_edit_distance(self._terms[t])
                ),
                default=(0, NO_TERM),
            )
            self._verdicts[len(self._states)] = term_id, edits
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _forget_states(self) -> None:
        self._states, self._numbers = [], {}
        self._table = np.full((64, len(self._alphabet)), _UNKNOWN, np.int32)
        self._verdicts = np.zeros((64, 2), np.int32)
        self._state_of([])
        self._state_of([(self._root, 0)])
