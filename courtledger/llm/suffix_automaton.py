"""Word-level suffix automaton (Blumer et al., 1985) that tracks first occurrences of substrings."""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Self

# Prevents matches from crossing passage boundaries. Safe as a sentinel because no word is empty.
_PASSAGE_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """An index of all substrings of a set of passages, each keyed by a sortable position.

    A state represents the substrings that share the same end offsets in the concatenated passages.
    For each state, ``moves`` holds its transitions, ``links`` its suffix link, ``lengths`` the
    length of its longest substring and ``first_ends`` the end offset of its first occurrence.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]
    places: list[tuple]
    offsets: list[int]

    @classmethod
    def of(cls, passages: Mapping[tuple, Sequence[bytes]]) -> Self:
        """Build the automaton in linear time from a mapping of passage position to words."""
        positions = sorted(passages)
        words = []
        offsets = [0]
        interned_words = {}
        for position in positions:
            words += map(
                interned_words.setdefault, passages[position], passages[position]
            )
            words.append(_PASSAGE_SEPARATOR)
            offsets.append(len(words))

        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [-1]
        last = 0
        for offset, word in enumerate(words):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(offset + 1)
            first_ends.append(offset)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            next_state = transitions[state][word]
            if lengths[next_state] == lengths[state] + 1:
                links[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[next_state])
            links[next_state] = links[last] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word] = clone
                state = links[state]
        return cls(transitions, links, lengths, first_ends, positions, offsets)

    def matching_statistics(
        self, position: tuple, words: Sequence[bytes]
    ) -> Iterator[int]:
        """For each word, yield the length of the longest substring ending there that occurs earlier.

        An earlier occurrence is either in a passage before ``position``, or earlier within the
        indexed passage at ``position``, if there is one.
        """
        transitions, links, lengths, first_ends, positions, offsets = self
        index = bisect_left(positions, position)
        cutoff = offsets[index]
        step = positions[index : index + 1] == [position]
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            while first_ends[state] >= cutoff:
                state = links[state]
                length = lengths[state]
            cutoff += step
            yield length
