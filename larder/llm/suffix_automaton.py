"""Word-level suffix automaton for one reference shard (Blumer et al., 1985)."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    serialise_arrays,
    deserialise_arrays,
)
from larder.llm.words import Words


def build_automaton(passages: pa.Array, ranks: np.ndarray) -> bytes:
    """Build and serialise a suffix automaton. Passages must be in ascending document rank order."""
    words = Words.split(passages)
    separator = len(words.vocabulary)
    symbols = np.insert(words.ids, np.cumsum(words.lengths), separator)
    # Per state: its transitions, its suffix link, the length of its longest word sequence, and
    # the first passage that contains its sequences.
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_passages = [0]
    last = 0

    for symbol, passage_index in zip(
        symbols.tolist(), lengths_to_parent_indices(words.lengths + 1).tolist()
    ):
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        first_passages.append(passage_index)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_passages.append(first_passages[target])
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    return serialise_arrays(
        vocabulary=words.vocabulary,
        ranks=ranks,
        links=np.array(suffix_links, np.int32),
        lengths=np.array(lengths, np.int32),
        firsts=np.array(first_passages, np.int32),
        degrees=np.fromiter(map(len, transitions), np.int32),
        symbols=np.fromiter(chain.from_iterable(transitions), np.int32),
        targets=np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        ),
    )


class SuffixAutomaton:
    """Finds the word sequences that a text shares with lower-ranked documents in the shard."""

    def __init__(self, packed: bytes | pa.Buffer) -> None:
        arrays = deserialise_arrays(packed)
        self._vocabulary = arrays.pop("vocabulary")
        int_arrays = {
            name: array.to_numpy().astype(np.int64) for name, array in arrays.items()
        }
        self._ranks, self._links, self._lengths, self._firsts = (
            int_arrays[name].tolist()
            for name in ("ranks", "links", "lengths", "firsts")
        )
        keys = int_arrays["symbols"] * len(self._links) + lengths_to_parent_indices(
            int_arrays["degrees"]
        )
        self._edges = dict(zip(keys.tolist(), int_arrays["targets"].tolist()))

    def matching_statistics(self, words: Words, ranks: list[int]) -> np.ndarray:
        """Return the length of the longest match ending at each word, considering only passages
        with a lower rank than the word's text."""
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbol_offsets = symbols.astype(np.int64)[words.ids] * len(self._links)
        match_lengths = (
            self._walk(
                symbol_offsets[start:end].tolist(), bisect_left(self._ranks, rank)
            )
            for (start, end), rank in zip(
                pairwise(lengths_to_offsets(words.lengths)), ranks
            )
        )
        return np.fromiter(
            chain.from_iterable(match_lengths), np.int64, len(symbol_offsets)
        )

    def _walk(self, symbol_offsets: list[int], n_passages: int) -> Iterator[int]:
        """Yield one text's match lengths, using only states from the first `n_passages` passages."""
        get_transition = self._edges.get
        suffix_links = self._links
        lengths = self._lengths
        first_passages = self._firsts
        state = match_length = 0
        for offset in symbol_offsets:
            while (target := get_transition(offset + state)) is None or first_passages[
                target
            ] >= n_passages:
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            else:
                state = target
                match_length += 1
            yield match_length
