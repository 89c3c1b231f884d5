"""One minimal deterministic automaton for many byte patterns, run over many texts at once.

Patterns are regular expressions without look-around or back-references. They are built
into one non-deterministic automaton that may start at any byte, made deterministic by
subset construction and minimised. The result is a transition array over byte classes.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser

import numpy as np


def _byte_set(op: str, arg) -> frozenset[int]:
    if op == "LITERAL":
        return frozenset([arg])
    if op == "RANGE":
        return frozenset(range(arg[0], arg[1] + 1))
    if op == "IN":
        found = frozenset().union(*(_byte_set(str(o), a) for o, a in arg if str(o) != "NEGATE"))
        return frozenset(range(256)) - found if str(arg[0][0]) == "NEGATE" else found
    raise ValueError(f"unsupported in a pattern: {op}")


class _Graph:
    """Moves on bytes and free moves between numbered points."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free: list[list[int]] = [[]]

    def point(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, nodes, at: int) -> int:
        """Build a sequence of pattern nodes from point ``at``; return the point behind it."""
        for op, arg in nodes:
            op = str(op)
            if op == "SUBPATTERN":
                at = self.add(arg[3], at)
            elif op == "BRANCH":
                end = self.point()
                for way in arg[1]:
                    self.free[self.add(way, at)].append(end)
                at = end
            elif op == "MAX_REPEAT":
                least, most, body = arg
                for _ in range(least):
                    at = self.add(body, at)
                if most == _parser.MAXREPEAT:
                    loop = self.point()
                    self.free[at].append(loop)
                    self.free[self.add(body, loop)].append(loop)
                    at = loop
                else:
                    end = self.point()
                    for _ in range(most - least):
                        self.free[at].append(end)
                        at = self.add(body, at)
                    self.free[at].append(end)
                    at = end
            else:
                behind = self.point()
                self.moves[at].append((_byte_set(op, arg), behind))
                at = behind
        return at

    def closed(self, points) -> frozenset[int]:
        seen, todo = set(points), list(points)
        while todo:
            for p in self.free[todo.pop()]:
                if p not in seen:
                    seen.add(p)
                    todo.append(p)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``step[state * n_classes + class_of[byte]]`` is the next state; 0 is the start.

    States from ``first_hit`` on stand where a pattern has just ended; ``ends[state]`` has a
    bit for each such pattern. After a byte marked in ``resets`` every state is the start.
    """

    step: np.ndarray
    class_of: np.ndarray
    n_classes: int
    first_hit: int
    ends: np.ndarray
    resets: np.ndarray


def compile_patterns(patterns: list[str]) -> Automaton:
    """Subset construction and minimisation of all patterns together (at most 62)."""
    graph, accept = _Graph(), {}
    for i, pattern in enumerate(patterns):
        accept[graph.add(_parser.parse(pattern), 0)] = 1 << i
    sets = sorted({s for moves in graph.moves for s, _ in moves}, key=sorted)
    belongs = np.array([[b in s for s in sets] for b in range(256)])
    _, sample, class_of = np.unique(belongs, axis=0, return_index=True, return_inverse=True)
    start = graph.closed([0])
    number, order, table = {start: 0}, [start], []
    for state in order:
        row = []
        for byte in sample.tolist():
            to = graph.closed([0, *(q for p in state for s, q in graph.moves[p] if byte in s)])
            if to not in number:
                number[to] = len(order)
                order.append(to)
            row.append(number[to])
        table.append(row)
    step = np.array(table)
    ends = np.array([sum({accept[p] for p in state if p in accept}) for state in order])
    part, n = np.unique(ends, return_inverse=True)[1], 0
    while n != part.max() + 1:  # split classes of states until each class moves alike
        n = part.max() + 1
        part = np.unique(np.column_stack([part, part[step]]), axis=0, return_inverse=True)[1].ravel()
    keep = np.unique(part, return_index=True)[1]
    rank = np.lexsort((part[keep] != part[0], ends[keep] > 0))  # the start first, hits last
    new = np.empty(n, int)
    new[rank] = np.arange(n)
    step, ends = new[part[step[keep[rank]]]], ends[keep[rank]]
    return Automaton(step.astype(np.int32).ravel(), class_of.ravel().astype(np.int32), step.shape[1],
                     int((ends == 0).sum()), ends, (step == 0).all(axis=0)[class_of.ravel()])


def texts_with_hits(automaton: Automaton, data: np.ndarray, at: np.ndarray, stride: int = 1024) -> np.ndarray:
    """For each text (``data[at[i]:at[i + 1]]``) the bits of the patterns that end somewhere in it.

    The bytes are cut where a text starts and, about every ``stride`` bytes, behind a byte
    that always leads back to the start. All pieces then move through the automaton in step.
    """
    found = np.zeros(len(at) - 1, np.int64)
    if not len(data):
        return found
    calm = np.flatnonzero(automaton.resets[data]) + 1
    wanted = np.searchsorted(calm, np.arange(stride, len(data), stride))
    cuts = np.unique(np.concatenate([at[:-1], calm[wanted[wanted < len(calm)]], [len(data)]]))
    begin, length = cuts[:-1], np.diff(cuts)
    longest = np.argsort(-length, kind="stable")
    begin, length = begin[longest], length[longest]
    moves = automaton.class_of[data]
    state = np.zeros(len(begin), np.int32)
    still = len(begin) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), "right")
    for t, n in enumerate(still.tolist()):
        state = automaton.step[state[:n] * automaton.n_classes + moves[begin[:n] + t]]
        hit = np.flatnonzero(state >= automaton.first_hit)
        if len(hit):
            owner = np.searchsorted(at, begin[hit] + t, "right") - 1
            np.bitwise_or.at(found, owner, automaton.ends[state[hit]])
    return found
