"""Deficit round-robin (Shreedhar and Varghese, 1995) over queues of tokens."""

from collections.abc import Sequence

import numpy as np


class DeficitRoundRobin:
    """Scheduler that allocates each window's token capacity across queues.

    Each round adds every queue's quantum to its deficit. Then, in order, each queue emits a token
    if its deficit covers the cost, which equals the largest quantum. Deficits are exact integers
    and carry over between windows, so filling one long window leaves the same state as filling it
    in parts. A task can therefore start at any window with the deficits left by the earlier ones.
    """

    def __init__(self, quanta: Sequence[int], lengths: Sequence[int]):
        self._quanta = np.array(quanta, object)
        self._price = max(quanta)
        self._waiting = np.array(lengths, object)
        self._deficits = np.zeros(len(quanta), object)

    def fill(self, capacity: int) -> list[int]:
        """Dequeue up to ``capacity`` tokens, reallocating empty queues' shares to the others."""
        capacity = min(capacity, self._waiting.sum())
        rounds = self._turns_to_fill(capacity)
        allocated = self._affordable(rounds - 1)
        last_round = self._affordable(rounds) - allocated
        allocated += last_round * (np.cumsum(last_round) <= capacity - allocated.sum())
        self._waiting -= allocated
        self._deficits += rounds * self._quanta - allocated * self._price
        return allocated.tolist()

    def place_of(self, queue: int, index: int) -> int:
        """Return how many tokens, across all queues, precede token ``index`` of ``queue``."""
        rounds = -(-(index + 1) * self._price // self._quanta[queue])
        return (
            self._affordable(rounds)[:queue].sum()
            + self._affordable(rounds - 1)[queue:].sum()
        )

    def _affordable(self, rounds: int) -> np.ndarray:
        allowance = (self._deficits + rounds * self._quanta) // self._price
        return np.minimum(np.maximum(allowance, 0), self._waiting)

    def _turns_to_fill(self, capacity: int) -> int:
        low = -1
        high = capacity * self._price // self._quanta.min() + 1
        while high - low > 1:
            mid = (low + high) // 2
            if self._affordable(mid).sum() >= capacity:
                high = mid
            else:
                low = mid
        return high
