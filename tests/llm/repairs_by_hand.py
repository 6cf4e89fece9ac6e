"""Naive Python reference for conversation repair, using brute force or dynamic programming."""

import hashlib
import re
from itertools import pairwise, product

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def find_defects(turns):
    defects, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        defect = (
            "duplicate"
            if (role, text) in seen
            else None if last_char in ".!?" else "truncated"
        )
        defects.append(defect if last_char else "blank")
        seen.add((role, text))
    return defects


def choices(turn, defect):
    """Yield (cost, edit code, output turns) for each edit allowed on a turn."""
    yield 3, "D", ()
    if defect in (None, "truncated"):
        yield int(defect is not None), "K", (turn,)
        for role in ROLES.values():
            yield 2 + (defect is not None), "R", ((role, turn[1]),)


INSERTS = [
    (
        2 * len(initials),
        "I" * len(initials),
        tuple((ROLES[initial], "") for initial in initials),
    )
    for initials in ("", "u", "a", "ua", "au")
]


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def iter_edit_options(turns):
    yield INSERTS
    for turn, defect in zip(turns, find_defects(turns)):
        yield from (list(choices(turn, defect)), INSERTS)


def brute_force_edit_script(turns):
    scripts = (zip(*script) for script in product(*iter_edit_options(turns)))
    results = (
        (sum(costs), "".join(edits), sum(outputs, ()))
        for costs, edits, outputs in scripts
    )
    return min(
        result
        for result in results
        if VALID_ROLE_PATTERN.fullmatch(role_initials(result[2]))
    )


def find_best_edit_script(turns):
    """Find the minimum-cost edit script by working backwards, keeping the best suffix per role."""
    best = {"": (0, "", ())}
    for options in reversed(list(iter_edit_options(turns))):
        next_best = {}
        for (cost, edits, output_turns), (first_role, suffix) in product(
            options, best.items()
        ):
            prefix = role_initials(output_turns) + first_role
            if re.fullmatch(r"(su|u|au)(au)*a?|s|a|", prefix) and (
                first_role or prefix[-1:] in "a"
            ):
                candidate = (
                    cost + suffix[0],
                    edits + suffix[1],
                    output_turns + suffix[2],
                )
                next_best[prefix[:1]] = min(
                    candidate, next_best.get(prefix[:1], candidate)
                )
        best = next_best
    return min(suffix for first_role, suffix in best.items() if first_role != "a")


def sort_turns(rows):
    """Sort a conversation's (turn, role, text) rows in repair order, filling null role and text."""
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def expected_report(rows):
    turns = [row[1:] for row in sort_turns(rows)]
    turn_numbers = {turn for turn, *_ in rows} - {None}
    cost, edit_script, repaired_turns = find_best_edit_script(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_defects(turns).count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials(turns))),
        cost,
        edit_script,
        hashlib.sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest(),
    )
