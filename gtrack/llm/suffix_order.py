"""Deep-shallow sorting of suffixes.

Suffixes are first sorted to a shallow depth by multikey quicksort, with eight
bytes as one key. Groups that still tie share a long prefix, so comparing them
byte by byte from the start would be slow. Blind tries order them instead:
each suffix is compared with the first of its group once, and only the depth
where they part and the byte found there decide its branch.
"""

from __future__ import annotations

import numpy as np

_KEY = 8
_SHALLOW = 16


def _keys(text: np.ndarray, starts: np.ndarray, left: int | np.ndarray = _KEY) -> np.ndarray:
    """The next eight bytes of each suffix as one number, without those beyond the ``left`` next ones."""
    keys = np.lib.stride_tricks.sliding_window_view(text, _KEY)[starts].view(">u8").ravel().astype(np.uint64)
    cut = (8 * np.clip(_KEY - left, 0, _KEY - 1)).astype(np.uint64) if isinstance(left, np.ndarray) else np.uint64(8 * max(0, _KEY - left))
    return keys >> cut << cut


def _regroup(group: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by group, then by key, and in this order whether a new group starts."""
    order = np.lexsort((keys, group)) if len(group) and group[0] != group[-1] else np.argsort(keys, kind="stable")
    group, keys = group[order], keys[order]
    return order, np.concatenate(([True], (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])))[:len(order)]


def _tied(first: np.ndarray) -> np.ndarray:
    """Places whose group has others in it."""
    return np.flatnonzero(~first | np.append(~first[1:], False))


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``text`` at ``starts`` by their first ``depth`` bytes.

    ``text`` holds bytes, with ``depth + 8`` or more after the last start.
    Returns the order, and for each place in it whether its suffix differs
    from the one before.
    """
    order, first = np.arange(len(starts)), np.zeros(len(starts), bool)
    first[:1] = True
    tied = np.arange(len(starts) if len(starts) > 1 else 0)
    for at in range(0, min(depth, _SHALLOW), _KEY):
        members = order[tied]
        moved, fresh = _regroup(np.cumsum(first)[tied], _keys(text, starts[members] + at, depth - at))
        order[tied], first[tied] = members[moved], fresh
        tied = _tied(first)
    known = np.full(len(tied), _SHALLOW)
    while len(tied) and depth > _SHALLOW:
        members, group = order[tied], np.cumsum(first)[tied]
        heads = members[np.maximum.accumulate(np.where(first[tied], np.arange(len(tied)), 0))]
        shared, side = known.copy(), np.zeros(len(tied), np.int64)
        same = np.arange(len(tied))
        while len(same):
            left = depth - shared[same]
            own, other = (_keys(text, starts[x[same]] + shared[same], left) for x in (members, heads))
            apart = own ^ other
            shared[same] += np.minimum(left, sum((apart < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(_KEY)))
            side[same] = np.where(own < other, -1, own > other)
            same = same[(apart == 0) & (shared[same] < depth)]
        branch = np.where(side, side * (depth + 1 - shared) * 256 + text[starts[members] + shared], 0)
        moved, fresh = _regroup(group, branch)
        order[tied], first[tied] = members[moved], fresh
        # Suffixes that equal their group's first one are done, as are those alone on their branch.
        again = np.intersect1d(_tied(fresh), np.flatnonzero((branch[moved] != 0) & (shared[moved] + 1 < depth)), assume_unique=True)
        known, tied = shared[moved][again] + 1, tied[again]
    return order, first
