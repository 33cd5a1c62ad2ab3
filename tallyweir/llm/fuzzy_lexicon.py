"""Fuzzy lexicon lookup by edit distance.

Terms are stored in a trie, which is intersected with their Levenshtein automata. A state is the set of trie nodes
reachable from the input so far, each with its minimum edit distance. States and transitions are built lazily and
cached. With a warm cache, matching costs one dictionary lookup per character and stops once no term can match.
"""

from collections.abc import Sequence
from typing import NamedTuple

DEAD, START = 0, 1


class Entry(NamedTuple):
    """A term that matches words within edit distance ``edits``. A stem matches any word that has it as a prefix."""

    text: str
    edits: int = 0
    is_stem: bool = False


class FuzzyLexicon:
    """A lazily built DFA for the product of a trie of entries and their Levenshtein automata."""

    def __init__(self, entries: Sequence[Entry]):
        self._entries = entries
        self._children: list[dict[str, int]] = [{}]
        self._allowed = [max((entry.edits for entry in entries), default=0)]
        self._ending: dict[int, list[int]] = {}
        for idx, entry in enumerate(entries):
            self._ending.setdefault(self._add_path(entry), []).append(idx)
        self._numbers: dict[frozenset, int] = {}
        self._reached: list[dict[int, int]] = []
        self._moves: list[dict[str, int]] = []
        self._words: list[list[tuple[int, int]]] = []
        self._stems: list[list[tuple[int, int]]] = []
        for frontier in ([], [(0, 0)]):
            self._state(frontier)

    def matches(self, word: str) -> list[tuple[int, int]]:
        """Return ``(entry index, edit distance)`` for each entry that matches ``word``."""
        state, stem_matches = START, []
        for char in word:
            next_state = self._moves[state].get(char)
            state = self._step(state, char) if next_state is None else next_state
            if state == DEAD:
                return stem_matches
            stem_matches += self._stems[state]
        return stem_matches + self._words[state]

    def _add_path(self, entry: Entry) -> int:
        """Insert an entry into the trie and return its terminal node. Each node tracks its subtree's maximum edits."""
        node = 0
        for char in entry.text:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
                self._allowed.append(0)
            node = self._children[node][char]
            self._allowed[node] = max(self._allowed[node], entry.edits)
        return node

    def _step(self, state: int, char: str) -> int:
        """Compute and cache the transition on ``char``, treating it as an insertion, a match or a substitution."""
        frontier = []
        for node, edits in self._reached[state].items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (expected != char))
                for expected, child in self._children[node].items()
            ]
        self._moves[state][char] = self._state(frontier)
        return self._moves[state][char]

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state for the given ``(node, edits)`` pairs and all nodes reachable by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowed[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        state = self._numbers.setdefault(
            frozenset(min_edits.items()), len(self._reached)
        )
        if state == len(self._reached):
            candidates = [
                (idx, edits)
                for node, edits in min_edits.items()
                for idx in self._ending.get(node, ())
            ]
            accepted = [
                (idx, edits)
                for idx, edits in candidates
                if edits <= self._entries[idx].edits
            ]
            self._reached.append(min_edits)
            self._moves.append({})
            self._words.append(
                [match for match in accepted if not self._entries[match[0]].is_stem]
            )
            self._stems.append(
                [match for match in accepted if self._entries[match[0]].is_stem]
            )
        return state
