"""Deterministic weighted finite-state transducers over small integer alphabets, with multiplicative weights."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Transition, output and weight tables indexed by (state, input symbol). State 0 is the initial state."""

    next_states: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(
        transition: Callable[[Hashable, int], Arc],
        initial_state: Hashable,
        alphabet_size: int,
    ) -> Transducer:
        """Build a transducer by evaluating ``transition`` on every state reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            for symbol in range(alphabet_size):
                target, output, weight = transition(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs.append((state_ids[target], int(output), float(weight)))
        return Transducer(
            *(np.reshape(table, (len(states), alphabet_size)) for table in zip(*arcs))
        )

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            self_index = states[0], symbol
            other_index = states[1], self.outputs[self_index]
            targets = int(self.next_states[self_index]), int(
                other.next_states[other_index]
            )
            return (
                targets,
                other.outputs[other_index],
                self.weights[self_index] * other.weights[other_index],
            )

        return Transducer.of(transition, (0, 0), self.outputs.shape[1])

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and arc weight for each input symbol."""
        transitions = self.next_states.tolist()
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        states = np.fromiter(path, np.int64, len(symbols))
        return self.outputs[states, symbols], self.weights[states, symbols]
