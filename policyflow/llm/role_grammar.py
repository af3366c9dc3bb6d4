"""Cheapest repair of a sequence of roles by generalised LR parsing.

A grammar over role initials says what a conversation looks like. Its LR
automaton is run over a conversation's rows with every useful edit at once:
keep a row, give it another role, delete it, or insert rows before it. The
open parses are stacks that share what they have in common. Parses with equal
stacks go on alike, so of those only the one of least (cost, audit) is kept.

The grammar is left-recursive, so it has a fixed number of different stacks.
What an edit does to each of them is worked out once, and a row then costs the
same time however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

# An optional system turn, then a user's and an assistant's turn, again and
# again; or nothing at all.
START = "chat"
GRAMMAR = {START: ["", "s turns", "turns"], "turns": ["u a", "turns u a"]}
# Roles that an edit can give.
GIVEN = "ua"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# An item is a rule and how much of it is read; a state is a set of items.
Item = tuple[str, tuple[str, ...], int]
State = frozenset[Item]


def closed(items: set[Item]) -> State:
    """The items and all rules that can begin where they stand."""
    todo = list(items)
    while todo:
        _, body, at = todo.pop()
        for rule in GRAMMAR.get(body[at], []) if at < len(body) else []:
            item = (body[at], tuple(rule.split()), 0)
            if item not in items:
                items.add(item)
                todo.append(item)
    return frozenset(items)


@lru_cache(None)
def after(state: State, symbol: str) -> State | None:
    """The state that ``symbol`` leads to, if it may stand here."""
    moved = {(head, body, at + 1) for head, body, at in state if body[at : at + 1] == (symbol,)}
    return closed(moved) if moved else None


class Stack(NamedTuple):
    """The top of a stack and the stack below it, which others share."""

    state: State
    below: Stack | None

    def accepts(self) -> bool:
        """Whether the conversation may end here."""
        return any(head == START and at == len(body) for head, body, at in self.state)

    def read(self, role: str) -> Stack | None:
        """The stack after a turn of this role; None if it may not follow."""
        state = after(self.state, role)
        if state is None:
            return None
        stack = Stack(state, self)
        while whole := [(head, body) for head, body, at in stack.state if head != START and at == len(body)]:
            head, body = whole[0]
            for _ in body:
                stack = stack.below
            stack = Stack(after(stack.state, head), stack)
        return stack


class Move(NamedTuple):
    """What happens up to and with one row, from one stack to another."""

    cost: int
    audit: str  # inserts, then what is done to the row
    roles: str  # the initials that come out of it
    source: Stack
    target: Stack


EMPTY = Stack(closed({(START, tuple(rule.split()), 0) for rule in GRAMMAR[START]}), None)


def inserted(stack: Stack) -> Iterator[Move]:
    """The cheapest way to each stack that inserts alone can reach."""
    found = {stack: Move(0, "", "", stack, stack)}
    todo = [stack]
    for here in todo:
        for role in GIVEN:
            there = here.read(role)
            if there and there not in found:
                way = found[here]
                found[there] = Move(way.cost + COSTS[INSERT], way.audit + INSERT, way.roles + role, stack, there)
                todo.append(there)
    yield from found.values()


@lru_cache(None)
def moves(initial: str, must_go: bool, truncated: bool) -> list[Move]:
    """The moves over such a row, from every stack there is; of those that join the
    same stacks only the best."""
    best: dict[tuple[Stack, Stack], Move] = {}
    stacks = [EMPTY]
    for stack in stacks:
        for role in "sua":
            if (there := stack.read(role)) and there not in stacks:
                stacks.append(there)
    for stack in stacks:
        for way in inserted(stack):
            edits = [(DELETE, "", way.target)]
            if not must_go:
                edits += [(KEEP, initial, way.target.read(initial)), *[(REROLE, r, way.target.read(r)) for r in GIVEN]]
            for edit, role, there in edits:
                cost = way.cost + COSTS[edit] + (TRUNCATED_COST if truncated and edit != DELETE else 0)
                move = Move(cost, way.audit + edit, way.roles + role, stack, there)
                if there and move[:2] < best.get((stack, there), (1 << 30,))[:2]:
                    best[stack, there] = move
    return list(best.values())


class Repair(NamedTuple):
    cost: int
    audit: str  # the initials of all edits in order
    roles: list[str]  # for each row, the initials of the turns inserted before it and its own, if kept
    last: str  # the initials of turns inserted at the end


def repair(initials: Sequence[str], must_go: Sequence[bool], truncated: Sequence[bool]) -> Repair:
    """The cheapest edits after which the grammar accepts the roles; of equally
    cheap ones those whose audit comes first in ASCII order.

    Every row adds inserts and one edit of itself to an audit, so no audit of as
    many rows begins with another. Audits therefore compare by the rank they
    had before the row, then by what the row adds.
    """
    tops: dict[Stack, tuple[int, int]] = {EMPTY: (0, 0)}  # cost, rank of the audit
    history: list[dict[Stack, Move]] = []
    for initial, gone, cut in zip(initials, must_go, truncated, strict=True):
        best: dict[Stack, tuple[tuple[int, int, str], Move]] = {}
        for move in moves(initial, gone, cut):
            if move.source in tops:
                cost, rank = tops[move.source]
                weight = (cost + move.cost, rank, move.audit)
                if move.target not in best or weight < best[move.target][0]:
                    best[move.target] = (weight, move)
        audits = sorted({weight[1:] for weight, _ in best.values()})
        ranks = {audit: rank for rank, audit in enumerate(audits)}
        tops = {stack: (weight[0], ranks[weight[1:]]) for stack, (weight, _) in best.items()}
        history.append({stack: move for stack, (_, move) in best.items()})
    ends = [
        (cost + end.cost, rank, end)
        for stack, (cost, rank) in tops.items()
        for end in inserted(stack)
        if end.target.accepts()
    ]
    # One audit may go on with inserts where another ends; the ranks of both differ.
    cost, _, end = min(ends, key=lambda found: (found[0], found[1], found[2].audit))
    taken, stack = [], end.source
    for row in reversed(history):
        taken.append(row[stack])
        stack = taken[-1].source
    taken.reverse()
    return Repair(cost, "".join(move.audit for move in taken) + end.audit, [move.roles for move in taken], end.roles)
