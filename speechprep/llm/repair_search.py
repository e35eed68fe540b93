"""Find the minimum-cost edits that make conversation turns alternate, using depth-first branch-and-bound.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A search node consists
of the number of turns processed and the last speaker.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

NOBODY = "-"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
END = "."
SPEAKERS = (NOBODY, SYSTEM, USER, ASSISTANT)

# Single-letter edit codes used in the audit string.
DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATION_COST = 5


class Turn(NamedTuple):
    """The first letter of a turn's role and the extra cost of keeping the turn (infinite if it must be deleted)."""

    initial: str
    surcharge: float


class Repair(NamedTuple):
    cost: float
    audit: str | None


def next_speaker(last_role: str) -> str:
    return ASSISTANT if last_role == USER else USER


def cheapest_repair(
    turns: tuple[Turn, ...], before: str = NOBODY, after: str = END
) -> Repair | None:
    """Return the minimum-cost repair from speaker `before` to `after`, breaking ties by ASCII order of the audit.

    Turns are inserted only before an existing turn or at the END. Returns None if no repair exists.
    """
    bounds = suffix_bounds(turns, after)
    # The lower bound is nearly always this tight, and a small upper bound skips a long series of poor incumbents.
    for max_cost in (bounds[0][before] + DELETE_COST + 1, math.inf):
        if (
            incumbent := _branch_and_bound(
                turns, before, after, bounds, Repair(max_cost, None)
            )
        ).audit is not None:
            return incumbent
    return None


def suffix_bounds(turns: Sequence[Turn], after: str) -> list[dict[str, float]]:
    """Return a lower bound on the remaining cost at each search node.

    The bound is the cost of enforcing alternation alone, without requiring an exchange after a system turn, minus the
    most that keeping a system turn could save.
    """
    allows_dialogue = after not in (NOBODY, SYSTEM)
    after_assistant, after_user = {USER: (math.inf, 0), END: (0, INSERT_COST)}.get(
        after, (0, math.inf)
    )
    bounds = [dict.fromkeys(SPEAKERS, after_assistant) | {USER: after_user, END: 0}]
    saving = 0
    for role, penalty in reversed(turns):
        keep_cost = penalty if allows_dialogue else math.inf
        after_assistant, after_user = (
            min(
                after_assistant + DELETE_COST,
                after_user + keep_cost + REROLE_COST * (role != USER),
            ),
            min(
                after_user + DELETE_COST,
                after_assistant + keep_cost + REROLE_COST * (role != ASSISTANT),
            ),
        )
        if allows_dialogue:
            after_assistant, after_user = min(
                after_assistant, after_user + INSERT_COST
            ), min(after_user, after_assistant + INSERT_COST)
        if role == SYSTEM:
            saving = max(saving, DELETE_COST - penalty)
        bounds.append(
            {
                NOBODY: after_assistant - saving,
                SYSTEM: after_assistant,
                USER: after_user,
                ASSISTANT: after_assistant,
            }
        )
    return bounds[::-1]


def _branch_and_bound(
    turns: Sequence[Turn],
    before: str,
    after: str,
    bounds: list[dict],
    incumbent: Repair,
) -> Repair:
    """Search edits in ASCII order, so that cost ties go to the incumbent or to the earlier visit of a node."""
    best_costs = [{} for _ in bounds]
    stack, audit = [(0, before, 0, 0, "")], []
    while stack:
        pos, last_role, cost, depth, edit = stack.pop()
        if (
            cost + bounds[pos][last_role] >= incumbent.cost
            or best_costs[pos].get(last_role, math.inf) <= cost
        ):
            continue
        best_costs[pos][last_role], audit[depth:] = cost, [edit]
        if (pos, last_role) == (len(turns), after):
            incumbent = Repair(cost, "".join(audit))
            continue
        for edit, edit_cost, role in reversed(
            [
                *_iter_valid_edits(
                    turns[pos] if pos < len(turns) else None, last_role, after
                )
            ]
        ):
            stack.append(
                (
                    pos + (edit in (DELETE, KEEP, REROLE)),
                    role,
                    cost + edit_cost,
                    depth + 1,
                    edit,
                )
            )
    return incumbent


def _iter_valid_edits(
    turn: Turn | None, last_role: str, after: str
) -> Iterator[tuple[str, float, str]]:
    """Yield the edit code, cost and resulting last speaker for each valid edit at a node."""
    expected_role = next_speaker(last_role)
    if turn is not None:
        yield DELETE, DELETE_COST, last_role
        yield INSERT, INSERT_COST, expected_role
        if turn.initial == expected_role or (turn.initial, last_role) == (
            SYSTEM,
            NOBODY,
        ):
            yield KEEP, turn.surcharge, turn.initial
        if turn.initial != expected_role:
            yield REROLE, REROLE_COST + turn.surcharge, expected_role
    elif after == END:
        yield (
            ("", 0, END)
            if last_role in (NOBODY, ASSISTANT)
            else (INSERT, INSERT_COST, expected_role)
        )
