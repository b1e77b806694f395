"""Proportionate-fair (Pfair) scheduling of blocks from finite sources (Baruah et al., 1996).

In the ideal fluid schedule, all active sources progress at once, in proportion to their shares. A
block is released at the slot where the fluid schedule starts it, and its deadline is the end of the
slot where the fluid schedule finishes it. Earliest-deadline-first (EDF) scheduling meets every
deadline, so no source ever leads or lags the fluid schedule by a full block.

In each lap (scheduling cycle), a source contributes as many blocks as its share, or all it has
left. No block is partly finished at the end of a lap, so laps repeat until a source is exhausted.
"""

import heapq
import math
from bisect import bisect
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, starmap


class MixtureSchedule:
    """Schedule for zero-indexed sources, each with positive integer `shares` and `blocks`."""

    def __init__(self, shares: Sequence[int], blocks: Sequence[int]):
        self.shares, self.blocks = shares, blocks
        self._retiring = sorted(
            range(len(shares)), key=lambda s: Fraction(blocks[s], shares[s])
        )
        # Indexed by the number of exhausted sources: their total blocks, and the remaining shares.
        self._spent = list(accumulate((blocks[s] for s in self._retiring), initial=0))
        self._active = list(
            accumulate((-shares[s] for s in self._retiring), initial=sum(shares))
        )

    def distinct_laps(self) -> dict[int, range]:
        """Return the slot range of each lap that differs from the previous one, in lap order."""
        sources = zip(self.blocks, self.shares)
        change_points = {
            lap for n, share in sources for lap in (0, n // share, -(-n // share))
        }
        laps = sorted(change_points)[:-1]
        return {
            lap: range(int(self._time(lap)), int(self._time(lap + 1))) for lap in laps
        }

    def longest_wait(self) -> int:
        """Estimate the longest release-to-deadline window in slots; source rates only increase."""
        return math.ceil(self._time(1, min(self.shares, default=1)))

    def earliest_deadline_first(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield (source, block, release, deadline, slot) for each slot in `[start, stop)`.

        EDF is replayed from before the release of any block still in progress at `start`. All
        earlier blocks have earlier deadlines, so only their count matters, not their order.
        """
        next_block = self._due_by(
            min(starmap(self._release, self._due_by(start).items()))
        )
        first_slot = self._spent[-1] - sum(
            self.blocks[source] - n for source, n in next_block.items()
        )
        unreleased = [
            (self._release(source, block), source)
            for source, block in next_block.items()
        ]
        heapq.heapify(unreleased)
        released = []
        for slot in range(first_slot, stop):
            while unreleased and unreleased[0][0] <= slot:
                release, source = heapq.heappop(unreleased)
                end = self._time(next_block[source] + 1, self.shares[source])
                heapq.heappush(
                    released, (math.ceil(end), source, release, math.floor(end))
                )
            deadline, source, release, next_release = heapq.heappop(released)
            if slot >= start:
                yield source, next_block[source], release, deadline, slot
            next_block[source] += 1
            if next_block[source] < self.blocks[source]:
                heapq.heappush(unreleased, (next_release, source))

    def _release(self, source: int, block: int) -> int:
        return math.floor(self._time(block, self.shares[source]))

    def _time(self, n: int, per_lap: int = 1) -> Fraction:
        """Return the number of slots the fluid schedule takes for `n / per_lap` laps."""
        blocks, shares = self.blocks, self.shares
        n_exhausted = bisect(
            self._retiring, 0, key=lambda s: blocks[s] * per_lap - n * shares[s]
        )
        return Fraction(
            self._spent[n_exhausted] * per_lap + self._active[n_exhausted] * n, per_lap
        )

    def _due_by(self, slot: int) -> dict[int, int]:
        """Return the number of blocks due before `slot` for each source still active then."""

        def count_due(source: int, n_exhausted: int) -> int:
            return (
                (slot - self._spent[n_exhausted])
                * self.shares[source]
                // self._active[n_exhausted]
            )

        order = self._retiring
        n_exhausted = bisect(
            range(len(order)),
            0,
            key=lambda i: count_due(order[i], i) < self.blocks[order[i]],
        )
        return {
            source: count_due(source, n_exhausted) for source in order[n_exhausted:]
        }
