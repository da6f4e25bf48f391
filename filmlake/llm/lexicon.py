"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Iterable

from filmlake.llm.tasks import BoundedCache

# Digits and symbols commonly substituted for letters.
LEETSPEAK_TABLE = str.maketrans(
    {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
)

_STATE_CACHE_SIZE = 50_000

Frontier = frozenset[tuple[int, int]]


def max_edit_distance(term: str) -> int:
    """Allow one edit for terms of 4-8 characters and two for 9 or more. Shorter terms give too many false positives."""
    return (len(term) >= 4) + (len(term) >= 9)


def _normalize_leetspeak(word: str) -> str:
    return word if word.isalpha() or word.isdigit() else word.translate(LEETSPEAK_TABLE)


class FuzzyLexicon:
    """A fuzzy matcher that intersects a word's Levenshtein automaton with a trie of the terms.

    An automaton state is a position in the word and an edit count, and the intersection pairs it with a trie node.
    The states at one position form a frontier of (node, edits) pairs. A branch is pruned from the frontier as soon
    as no term below it allows that many edits. A frontier depends only on the characters consumed, so transitions
    are cached and shared by all words with a common prefix.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._allowance = [0]
        self._terms: dict[int, str] = {}
        for term in sorted(terms):
            self._add(term)
        self._forget()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return (edits, term) for the closest term within its edit limit, or None. Ties are broken alphabetically."""
        if len(self._states) > _STATE_CACHE_SIZE:
            self._forget()
        state = self._start
        for char in _normalize_leetspeak(word):
            state = state[char]
            if state is None:
                return None
        return state.match

    def _add(self, term: str) -> None:
        path = [0]
        for char in _normalize_leetspeak(term):
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._allowance.append(0)
        for node in path:
            self._allowance[node] = max(self._allowance[node], max_edit_distance(term))
        self._terms[path[-1]] = term

    def _forget(self) -> None:
        self._states: dict[Frontier, BoundedCache | None] = {frozenset(): None}
        self._start = self._state([(0, 0)])

    def _state(self, stack: list[tuple[int, int]]) -> BoundedCache | None:
        """Return the state for these (node, edits) pairs and their epsilon closure (deletions of term characters)."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                if edits < self._allowance[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        frontier = frozenset(min_edits.items())
        if frontier not in self._states:
            state = self._states[frontier] = BoundedCache(
                lambda char: self._step(frontier, char)
            )
            matches = [
                (edits, self._terms[node])
                for node, edits in frontier
                if node in self._terms
            ]
            state.match = min(
                (match for match in matches if match[0] <= max_edit_distance(match[1])),
                default=None,
            )
        return self._states[frontier]

    def _step(self, frontier: Frontier, char: str) -> BoundedCache | None:
        """Return the next state after consuming ``char`` as a match, a substitution or an insertion."""
        successors = []
        for node, edits in frontier:
            children = self._children[node]
            if edits < self._allowance[node]:
                successors += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
            if char in children:
                successors.append((children[char], edits))
        return self._state(successors)
