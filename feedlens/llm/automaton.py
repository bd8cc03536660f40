"""A generalised suffix automaton that accepts every substring of a set of token sequences.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches *windows*: the n-grams of length ``widths[i]`` in each sequence ``items[i]``.

    Each state represents substrings with the same set of end positions. ``longest`` holds the
    length of each state's longest substring, and ``link`` holds its suffix link.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for item in items:
            state = 0
            for token in item:
                state = self._extend(state, token)

        # Maps state -> window width -> indices of the items that contain the window.
        self.windows: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for item_index, (item, width) in enumerate(zip(items, widths, strict=True)):
            self._mark_windows(item_index, item, width)
        # Nearest state with a window on each state's suffix-link path (including itself), or 0.
        self.nearest = [0] * len(self.edges)
        for state in sorted(range(1, len(self.edges)), key=self.longest.__getitem__):
            self.nearest[state] = (
                state if state in self.windows else self.nearest[self.link[state]]
            )

    def _add_state(self, longest: int, link: int, edges: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` of length ``longest[state] + 1``, cloning if needed."""
        target = self.edges[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(length, self.link[target], dict(self.edges[target]))
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(token) == target:
            self.edges[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.edges[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self.longest[state] + 1, 0, {})
        while state >= 0 and token not in self.edges[state]:
            self.edges[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _mark_windows(self, item_index: int, item: Sequence[int], width: int) -> None:
        state = 0
        for tokens_read, token in enumerate(item, 1):
            state = self.edges[state][token]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if tokens_read >= width:
                self.windows[state].setdefault(width, set()).add(item_index)

    def find(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Stream ``tokens`` and yield every window match, ordered by end position.

        Each match is a tuple of the end position (exclusive), the window width, its state in
        ``windows``, and the length of the longest substring of any item ending at that position.
        """
        edges = self.edges
        link = self.link
        longest = self.longest
        nearest = self.nearest
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in edges[state]:
                state = link[state]
                match_length = longest[state]
            state = edges[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            window_state = nearest[state]
            while window_state:
                for width in self.windows[window_state]:
                    if width <= match_length:
                        yield end, width, window_state, match_length
                window_state = nearest[link[window_state]]
