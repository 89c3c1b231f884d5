"""Which sizes share a sequence: dominance reduction, then best fit, on counts of equal sizes.

Sizes are whole numbers up to the capacity, so a corpus of any length is a table of at most
``capacity`` counts, and equal sequences are planned together.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np


class Plan:
    """Placements ``size, first_rank, times, first_sequence, offset``: the pieces of that size with
    these ranks (counted from 0 within their size) go to as many sequences in a row, all at ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = dict(counts)
        self.capacity = capacity
        self.taken = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []

    def put(self, size: int, times: int, sequence: int, offset: int) -> None:
        self.rows.append((size, self.taken[size], times, sequence, offset))
        self.taken[size] += times
        self.left[size] -= times

    def fix(self, sizes: tuple[int, ...], times: int) -> None:
        """Open ``times`` new sequences that each hold ``sizes``."""
        offset = 0
        for size in sizes:
            self.put(size, times, self.sequences, offset)
            offset += size
        self.sequences += times

    def table(self) -> np.ndarray:
        return np.array(sorted(self.rows), np.int64).reshape(-1, 5)


def _dominating(size: int, left: dict[int, int], capacity: int) -> tuple[int, ...] | None:
    """A set with ``size`` that is at least as good as every other one with it, or None.

    Set A dominates set B if the pieces of B can take the places of pieces of A: in any
    packing that uses B, A can then be swapped in without another sequence.
    """
    room = capacity - size
    rest = sorted(s for s, n in left.items() if n > (s == size) and s <= room)
    if not rest:
        return (size,)
    top = rest[-1]
    if top == room:
        return size, top
    spare = lambda s: left[s] - (s == size)
    least = [s for s in rest[:3] for _ in range(min(3, spare(s)))][:3]
    if len(least) < 2 or least[0] + least[1] > room:
        return size, top
    if len(least) == 3 and sum(least) <= room:
        return None
    long = rest[bisect_right(rest, room - least[0]) - 1]  # the longest piece of any pair that fits
    if long == least[0] and spare(long) < 2:
        return None
    for i in range(len(rest) - 1, -1, -1):  # the longest second piece of any pair
        short = rest[i]
        mate = short if spare(short) > 1 else rest[i + 1] if i + 1 < len(rest) else capacity
        if short + mate <= room:
            return (size, long, short) if top <= long and long + short <= room and (long != short or spare(short) > 1) else None
    return None


def reduce_by_dominance(plan: Plan) -> None:
    """Fix sets that dominate all others with their largest piece, until none is left to fix."""
    changed = True
    while changed:
        changed = False
        for size in sorted(plan.left, reverse=True):
            while plan.left[size] and (found := _dominating(size, {s: n for s, n in plan.left.items() if n}, plan.capacity)):
                each = min(plan.left[s] // found.count(s) for s in found)
                plan.fix(found, max(1, each - 1) if len(found) > 2 else each)
                changed = True


def best_fit(plan: Plan) -> None:
    """Put what is left, largest first, where it leaves the least room."""
    rooms: list[int] = []  # distinct free lengths, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # free length: runs of sequences (first, number)

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in open_:
                rooms.insert(bisect_left(rooms, room), room)
                open_[room] = []
            open_[room].append((first, n))

    def fill(size: int, room: int, first: int, n: int) -> None:
        """Fill the run with as many pieces as fit and are left."""
        each = room // size
        full = min(n, plan.left[size] // each)
        rest = plan.left[size] - full * each if full < n else 0
        for layer in range(each):
            if full:
                plan.put(size, full, first, plan.capacity - room + layer * size)
        for layer in range(rest):
            plan.put(size, 1, first + full, plan.capacity - room + layer * size)
        leave(room - each * size, first, full)
        leave(room - rest * size, first + full, 1 if rest else 0)
        leave(room, first + full + (rest > 0), n - full - (rest > 0))

    for size in sorted(plan.left, reverse=True):
        while plan.left[size] and (i := bisect_left(rooms, size)) < len(rooms):
            room = rooms[i]
            first, n = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[i]
            fill(size, room, first, n)
        if plan.left[size]:
            n = -(-plan.left[size] // (plan.capacity // size))
            plan.sequences += n
            fill(size, plan.capacity, plan.sequences - n, n)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Placements for ``counts`` pieces of each size, ordered by size and rank."""
    plan = Plan(counts, capacity)
    reduce_by_dominance(plan)
    best_fit(plan)
    return plan.table()
