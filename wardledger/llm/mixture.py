"""Deficit round-robin scheduling that interleaves tokens from source queues into one stream.

Each round fills one window. Each queue in turn is credited its weighted share of the remaining
capacity, emits as many whole tokens as its credit covers, and carries the remainder over as its
deficit. The deficits at any position depend only on the number of preceding tokens, so a task can
resume the stream anywhere with exactly the deficits that the previous task ends with.
"""

import bisect
import itertools
from collections.abc import Iterator, Sequence
from fractions import Fraction


class Mixture:
    """A stream that interleaves queues with the given token counts and positive weights.

    A phase ends when a queue is exhausted; its share is then split among the others by weight.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        self.window = window
        self.size = sum(sizes)
        queues = [(size, Fraction(weight)) for size, weight in zip(sizes, weights)]
        phase_times = sorted({0, *(size / weight for size, weight in queues if size)})
        self._marks = [
            [min(size, int(t * weight)) for size, weight in queues] for t in phase_times
        ]
        self._starts = [sum(queue_offsets) for queue_offsets in self._marks]

    def state(self, position: int) -> tuple[list[int], list[int]]:
        """Return each queue's emitted token count and deficit when a round ends at `position`.

        A deficit is the numerator of a fractional token, over the denominator of the queue's share.
        """
        phase = bisect.bisect_right(self._starts, position) - 1
        emitted = list(self._marks[phase])
        deficits = [0] * len(emitted)
        remaining = position - self._starts[phase]
        for queue, share, denominator in (
            self._shares(phase) if position < self.size else []
        ):
            n_tokens, deficits[queue] = divmod(remaining * share, denominator)
            emitted[queue] += n_tokens
            remaining -= n_tokens
        return emitted, deficits

    def turns(self, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Yield (queue, queue offset, token count, stream offset) between two window boundaries."""
        position, end = start, min(end, self.size)
        while position < end:
            phase = bisect.bisect_right(self._starts, position) - 1
            shares = self._shares(phase)
            stop = min(end, self._starts[phase + 1])
            emitted, deficits = self.state(position)
            while position < stop:
                remaining = min(self.window - position % self.window, stop - position)
                for queue, share, denominator in shares:
                    n_tokens, deficits[queue] = divmod(
                        deficits[queue] + remaining * share, denominator
                    )
                    if n_tokens:
                        yield queue, emitted[queue], n_tokens, position
                    emitted[queue] += n_tokens
                    position += n_tokens
                    remaining -= n_tokens

    def _shares(self, phase: int) -> list[tuple[int, int, int]]:
        """Return (queue, token quota, total quota of it and all later queues) per active queue."""
        quotas = [end - start for start, end in zip(*self._marks[phase : phase + 2])]
        suffix_sums = list(itertools.accumulate(reversed(quotas)))[::-1]
        return [
            (queue, share, suffix_sums[queue])
            for queue, share in enumerate(quotas)
            if share
        ]
