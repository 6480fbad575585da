"""Suffix arrays by linear grouping."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes of a sequence in ascending order.

    Suffixes are first grouped by the Lyndon word they begin with. Groups are
    settled from the greatest down: each suffix of a group points to the nearest
    one before it that lies in a lower group, and those pointed to, most often
    first, move behind the rest of their own group, since their words now go on
    with the settled group's. A last pass in ascending order follows the same
    pointers and puts every suffix in the next free place of its group, so no
    sequence of new names is ever sorted again.
    """
    text = [*symbols, min(symbols, default=0) - 1]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    group = [0] * n
    size = [0] * n
    first = 0
    for k, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = k
        place[i], group[i] = k, first
        size[first] += 1
    before = [-1] * n
    end = n
    while end:
        here = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[here:end]):
            j = i - 1
            while j >= 0 and group[j] >= here:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = here
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for (_, old), some in sorted(moves.items()) if len(moves) > 1 else moves.items():
            at = old + size[old]
            size[old] -= len(some)
            for j in some:
                at -= 1
                other, k = order[at], place[j]
                order[k], order[at] = other, j
                place[other], place[j] = k, at
            size[at] = len(some)
            for j in some:
                group[j] = at
    free = list(range(n))
    out = [n - 1] + [-1] * (n - 1)
    placed = [False] * n
    placed[-1] = True
    for k in range(n):
        i = out[k] - 1
        while i >= 0 and not placed[i]:
            out[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = before[i]
    return out[1:]
