"""Order of the suffixes of a sequence, built in linear time from groups.

Suffixes are grouped by their longest prefix that is a Lyndon word, one
smaller than all its own suffixes. Groups are worked on from the highest to
the lowest. Each member points to the nearest suffix before it in a lower
group, whose prefix it extends; suffixes so extended move to new groups right
above the one they leave. In the end the groups are in order, and one pass
from the lowest suffix up places every group's members by what follows their
prefixes. Nothing is compared, sorted or renamed again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby


def _prefix_groups(symbols: Sequence[int]) -> tuple[list[list[int]], list[int]]:
    """Groups of suffixes in descending order, and each suffix's pointer."""
    n = len(symbols)
    by_symbol = groupby(sorted(range(n), key=symbols.__getitem__), key=symbols.__getitem__)
    members = [list(g) for _, g in by_symbol]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * n
    for g, held in enumerate(members):
        for i in held:
            group[i] = g
    pointer, done, found = [-1] * n, [False] * n, []
    g = len(members) - 1
    while g >= 0:
        held = members[g]
        if len(held) > 1 or group[held[0]] != g:
            held = [i for i in held if group[i] == g]
        if held:
            found.append(held)
        for i in held:
            done[i] = True
        # How often each suffix is extended by this group; it then moves up by as much.
        moved: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for i in held:
            p = i - 1
            while p >= 0 and done[p]:
                p = pointer[p]
            pointer[i] = p
            if p != last:
                if times:
                    moved.setdefault((group[last], times), []).append(last)
                last, times = p, 0
            times += p >= 0
        if times:
            if not moved and len(members[group[last]]) == 1:
                g = below[g]  # the only member of its group stays where it is
                continue
            moved.setdefault((group[last], times), []).append(last)
        # The highest go first, as each new group comes right above the old one.
        for key in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            old, new = key[0], len(members)
            members.append(moved[key])
            for p in moved[key]:
                group[p] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
        g = below[g]
    return found, pointer


def suffix_order(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` in ascending order.

    The last symbol must be smaller than all others.
    """
    groups, pointer = _prefix_groups(symbols)
    n = len(symbols)
    room, free = [0] * n, [0] * len(groups)  # each suffix's group, and its first free place
    first = 0
    for g, held in enumerate(reversed(groups)):
        free[g] = first
        first += len(held)
        for i in held:
            room[i] = g
    order, placed = [n - 1] * n, [False] * n
    placed[n - 1] = True
    for at in range(n):
        i = order[at] - 1
        while i >= 0 and not placed[i]:
            g = room[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = True
            i = pointer[i]
    return order
