"""Suffix automata that accept the phrases occurring at least twice in a shard of passages.

A word here is any 64-bit hash. The construction follows Blumer et al., "The smallest automaton recognizing the
subwords of a text" (1985).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import find, salt_hashes

_NO_LABEL = -1


@dataclass(frozen=True)
class RepeatAutomaton:
    """A suffix automaton restricted to repeated phrases, with state 0 as the root.

    ``moves`` holds the sorted hashes of each transition's source state and word, and ``targets`` its target state.
    """

    links: np.ndarray
    lengths: np.ndarray
    moves: np.ndarray
    targets: np.ndarray

    @staticmethod
    def of(
        words: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> RepeatAutomaton:
        """Build the automaton from concatenated passages. ``copies`` holds each passage's occurrence count."""
        alphabet, symbols = np.unique(words, return_inverse=True)
        separators = len(alphabet) + np.arange(len(copies))
        symbols = np.insert(symbols, offsets[:-1], separators)
        (sources, labels, targets), links, lengths = _build_suffix_automaton(symbols)

        # A state is repeated if it is the target of a suffix link, or if its only position is in a duplicated passage.
        is_repeated = np.zeros(len(links), bool)
        is_repeated[1 : len(symbols) + 1] = np.repeat(copies > 1, np.diff(offsets) + 1)
        is_repeated[links] = True
        states = np.flatnonzero(is_repeated)
        new_state_ids = np.cumsum(is_repeated) - 1
        keep_mask = is_repeated[targets] & (labels < len(alphabet))
        transition_hashes = salt_hashes(
            alphabet[labels[keep_mask]], new_state_ids[sources[keep_mask]]
        ).view(np.int64)
        order = np.argsort(transition_hashes)
        return RepeatAutomaton(
            new_state_ids[links[states]],
            lengths[states],
            transition_hashes[order],
            new_state_ids[targets[keep_mask][order]],
        )

    def matching_statistics(
        self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest accepted phrase ending at each word of each passage.

        Passage ``p`` is the ``sizes[p]`` words starting at ``starts[p]``, and maps to row ``p`` of the result. Matching
        is vectorized across passages.
        """
        statistics = np.zeros((len(starts), sizes.max(initial=0)), np.int32)
        passage = np.flatnonzero(sizes)
        position, state, match_length = np.zeros((3, len(passage)), np.int64)
        while len(passage):
            transition = find(
                self.moves,
                salt_hashes(words[starts[passage] + position], state).view(np.int64),
            )
            has_transition = transition >= 0
            word_consumed = has_transition | (state == 0)
            state = self.links[state]
            match_length = np.where(
                has_transition, match_length + 1, self.lengths[state]
            )
            state[has_transition] = self.targets[transition[has_transition]]
            statistics[passage, position] = match_length
            position += word_consumed
            active = position < sizes[passage]
            passage = passage[active]
            position = position[active]
            state = state[active]
            match_length = match_length[active]
        return statistics


def _build_suffix_automaton(
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the transitions as rows of sources, labels and targets, and each state's suffix link and maximum length.

    Symbol ids must be contiguous from 0. State ``i`` is reached by the first ``i`` symbols, and clones are numbered
    after those states. A state's first transition, on ``label`` to ``successor``, is known in advance or cloned, so
    only the few states that branch need a transition table. A new symbol that follows another new symbol adds only a
    transition from the root (``root_target``), so all of those are initialized in bulk.
    """
    positions = np.arange(1, len(symbols) + 1)
    state_ids = np.arange(2 * len(symbols) + 1)
    root_targets = np.full(symbols.max() + 1, len(symbols))
    np.minimum.at(root_targets, symbols, positions)
    seen_before = root_targets[symbols] < positions
    labels = np.full_like(state_ids, _NO_LABEL)
    successors = state_ids + 1
    links = np.zeros_like(state_ids)
    lengths = state_ids.copy()
    labels[: len(symbols)] = symbols

    # Scalar indexing is several times faster on memoryviews than on NumPy arrays.
    root_target, label, successor, link, length = map(
        memoryview, (root_targets, labels, successors, links, lengths)
    )
    branches, clone = defaultdict(dict), len(symbols)
    for new_state in positions[1:][seen_before[1:] | seen_before[:-1]].tolist():
        symbol, state = label[new_state - 1], link[new_state - 1]
        while state:
            target = (
                successor[state]
                if label[state] == symbol
                else branches[state].setdefault(symbol, new_state)
            )
            if target != new_state:
                break
            state = link[state]
        else:
            if (target := root_target[symbol]) == new_state:
                continue
        if (suffix_length := length[state] + 1) == length[target]:
            link[new_state] = target
            continue
        clone, parent = clone + 1, link[target]
        label[clone], successor[clone], link[clone], length[clone] = (
            label[target],
            successor[target],
            parent,
            suffix_length,
        )
        if target in branches:
            branches[clone] = branches[target].copy()
        link[target] = link[new_state] = clone
        while state and length[state] >= length[parent]:
            if label[state] == symbol:
                successor[state] = clone
            else:
                branches[state][symbol] = clone
            state = link[state]
        if not parent:
            root_target[symbol] = clone

    source_states = np.flatnonzero(labels != _NO_LABEL)
    first_transitions = [
        source_states,
        labels[source_states],
        successors[source_states],
    ]
    root_transitions = [
        np.zeros_like(root_targets),
        np.arange(len(root_targets)),
        root_targets,
    ]
    branch_transitions = np.array(
        [
            (state, *transition)
            for state, table in branches.items()
            for transition in table.items()
        ],
        np.int64,
    )
    return (
        np.hstack(
            [first_transitions, root_transitions, branch_transitions.reshape(-1, 3).T]
        ),
        links[: clone + 1],
        lengths[: clone + 1],
    )
