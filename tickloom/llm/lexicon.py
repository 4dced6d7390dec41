"""Fuzzy matching of words against a lexicon, using Levenshtein automata over a trie.

A position is a (trie node, edit count) pair, so terms with a common prefix share automaton states.
A set of positions is a state of the deterministic finite automaton (DFA), which is built lazily.
Once its transitions are cached, matching a word costs one lookup per letter, regardless of lexicon size.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

_MAX_STATES = 50_000


class Term(NamedTuple):
    """A lexicon entry with a weight from 0 to 1. A stem also matches as a prefix of longer words."""

    text: str
    weight: float = 1.0
    stem: bool = False

    @property
    def max_edits(self) -> int:
        """Allowed edit distance: 1 for 5+ letters, 2 for 9+. Stems match more broadly, so they need 3 more letters."""
        effective_length = len(self.text) - 3 * self.stem
        return (effective_length >= 5) + (effective_length >= 9)


class Match(NamedTuple):
    """A matched term and its edit distance from the word."""

    term: Term
    edits: int


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    max_edits: int = 0
    term: Term | None = None
    endings: "_Node | None" = None


@dataclass(eq=False)
class _State:
    positions: dict[_Node, int]
    match: Match | None
    successors: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """Finds the closest term by edit distance, breaking ties by highest weight. The first letter must match."""

    def __init__(self, terms: Iterable[Term]) -> None:
        self._root = _Node()
        for term in terms:
            self._add(term)
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the best match for ``word``, or None if no term is within its own ``max_edits``."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for letter in word:
            state = state.successors.get(letter) or self._advance(state, letter)
            if not state.positions:
                return None
        return state.match

    def _add(self, term: Term) -> None:
        node = self._root
        for letter in term.text:
            node = node.children.setdefault(letter, _Node())
            node.max_edits = max(node.max_edits, term.max_edits)
        if term.stem:
            node.endings = _Node(max_edits=term.max_edits, term=term)
            node.endings.endings = node.endings
        else:
            node.term = term

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = _State({self._root: 0}, None)

    def _advance(self, state: _State, letter: str) -> _State:
        positions: dict[_Node, int] = {}

        def add_position(node: _Node, edits: int) -> None:
            if edits < positions.get(node, node.max_edits + 1):
                positions[node] = edits
                for deletion_target in node.children.values():
                    add_position(deletion_target, edits + 1)

        for node, edits in state.positions.items():
            if letter in node.children:
                add_position(node.children[letter], edits)
            if node.endings:
                add_position(node.endings, edits)
            if node is not self._root:
                for insertion_or_substitution_target in (node, *node.children.values()):
                    add_position(insertion_or_substitution_target, edits + 1)

        matches = (
            Match(node.term, edits)
            for node, edits in positions.items()
            if node.term and edits <= node.term.max_edits
        )
        state.successors[letter] = self._states.setdefault(
            frozenset(positions.items()), _State(positions, best_match(matches))
        )
        return state.successors[letter]


def best_match(matches: Iterable[Match]) -> Match | None:
    """Return the match with the smallest edit distance, breaking ties by highest weight."""
    return min(
        matches,
        key=lambda match: (match.edits, -match.term.weight, match.term),
        default=None,
    )
