"""A word-level generalised suffix automaton that tracks the first document containing each match."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import numpy as np

# An automaton has at most two states (16 bytes) and three transitions (12 bytes) for each word.
MAX_BYTES_PER_WORD = 68


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> dict[str, np.ndarray]:
    """Build the flat arrays for :class:`Matcher` from (doc_id, text) pairs in ascending id order.

    The ordering ensures that the document creating a state is the first to contain its phrases.
    """
    vocabulary: dict[bytes, int] = {}
    transitions: list[dict[int, int]] = [{}]
    length, link, first_id = [0], [-1], [0]

    def add_state(
        max_length: int, outgoing: dict[int, int], suffix_link: int, doc_id: int
    ) -> int:
        transitions.append(outgoing)
        length.append(max_length)
        link.append(suffix_link)
        first_id.append(doc_id)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state whose longest phrase is ``state``'s plus ``word``, cloning if needed."""
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = add_state(
            length[state] + 1,
            transitions[target].copy(),
            link[target],
            first_id[target],
        )
        link[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    for doc_id, text in passages:
        last = 0
        for word in [
            vocabulary.setdefault(word, len(vocabulary)) for word in text.split()
        ]:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state(length[last] + 1, {}, 0, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_target(state, word)

    sources = np.repeat(
        np.arange(len(transitions)), [len(outgoing) for outgoing in transitions]
    )
    return {
        "vocabulary": np.frombuffer(b" ".join(vocabulary), np.uint8),
        "length": np.array(length, np.int32),
        "link": np.array(link, np.int32),
        "first_id": np.array(first_id, np.int64),
        "move": sources * len(vocabulary)
        + np.fromiter(chain.from_iterable(transitions), np.int64),
        "target": np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        ),
    }


class Matcher:
    """Matches texts against an automaton from :func:`build_automaton`."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        words = arrays["vocabulary"].tobytes().split()
        self._vocabulary = {word: word_id for word_id, word in enumerate(words)}
        self._moves = dict(zip(arrays["move"].tolist(), arrays["target"].tolist()))
        self._states = [
            arrays[name].tolist() for name in ("length", "link", "first_id")
        ]

    def matching_statistics(self, text: bytes, doc_id: int) -> Iterator[int]:
        """Yield the longest match length ending at each word, against documents with smaller ids."""
        (length, link, first_id), transitions, vocab_size = (
            self._states,
            self._moves,
            len(self._vocabulary),
        )
        state = match_length = 0
        for word in map(self._vocabulary.get, text.split()):
            if word is None:
                state = match_length = 0
            while word is not None:
                target = transitions.get(state * vocab_size + word)
                if target and first_id[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def maximal_spans(
        self, text: bytes, doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the word ranges of maximal matches that are at least ``min_words`` long."""
        lengths = np.fromiter(self.matching_statistics(text, doc_id), np.int64)
        ends = np.flatnonzero(
            (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
        )
        return list(zip((ends + 1 - lengths[ends]).tolist(), (ends + 1).tolist()))
