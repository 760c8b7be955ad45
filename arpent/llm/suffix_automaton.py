"""A generalised suffix automaton (Blumer et al., 1985) that accepts every substring of a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings that share a set of end positions. ``lengths[state]`` is the token
    count of the longest one, ``links[state]`` is the suffix link, and ``ends[state]`` lists the end positions as
    (sequence index, exclusive end offset) pairs.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        prefixes = []
        for sequence_index, tokens in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            self.ends[state].append(end_position)
        for state in sorted(
            range(1, len(self.moves)), key=self.lengths.__getitem__, reverse=True
        ):
            self.ends[self.links[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, in linear total time."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _add_state(
        self, length: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state(self.lengths[last_state] + 1, ROOT, {})
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone
