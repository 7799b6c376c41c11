"""Deep-shallow sorting of strings, with the common prefix of neighbours.

A multikey quicksort, run on all groups at once in numpy, orders strings by their
first bytes.  Groups that still agree after ``SHALLOW`` bytes have long common
prefixes, which quicksort would compare again and again; a blind trie orders each of
them with one comparison of whole strings per insertion.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW = 4 * WORD


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if a[low] != b[low] else low + 1


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of ``strings`` and the common prefix of each with the one before it.

    Inner nodes hold only a depth and the bytes that branch there; a string finds its
    place by one blind descent, one comparison with the leaf it meets, and a second
    descent to the depth where the two part.
    """
    leaves: dict[bytes, list[int]] = {}
    for k, string in enumerate(strings):
        leaves.setdefault(string, []).append(k)
    distinct = iter(leaves)
    root = next(distinct)
    for string in distinct:
        node = root
        while not isinstance(node, bytes):
            depth, branches = node
            branch = string[depth] if depth < len(string) else -1
            node = branches.get(branch) or next(iter(branches.values()))
        depth = common_prefix(string, node)
        here = string[depth] if depth < len(string) else -1
        there = node[depth] if depth < len(node) else -1
        above, node = None, root
        while not isinstance(node, bytes) and node[0] < depth:
            above = (node[1], string[node[0]])
            node = node[1][above[1]]
        if not isinstance(node, bytes) and node[0] == depth:
            node[1][here] = string
            continue
        split = (depth, {there: node, here: string})
        if above:
            above[0][above[1]] = split
        else:
            root = split
    order, shared = [], []
    stack = [(root, 0)]
    while stack:
        node, depth = stack.pop()
        if isinstance(node, bytes):
            same = leaves[node]
            order += same
            shared += [depth, *[len(node)] * (len(same) - 1)]
        else:
            for k, branch in enumerate(sorted(node[1], reverse=True)):
                first = k == len(node[1]) - 1
                stack.append((node[1][branch], depth if first else node[0]))
    return order, shared


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``strings`` and each one's common prefix with its predecessor.

    Below ``SHALLOW`` a prefix is only known to be shorter than that and given as 0.
    """
    n = len(strings)
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8")
    heads = heads.reshape(n, -1).astype(np.uint64)
    order, group, depth = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    busy = np.ones(n, bool)
    while busy.any():
        at = np.flatnonzero(busy)
        own = heads[order[at], depth[at]]
        first = np.flatnonzero(np.append(True, group[at][1:] != group[at][:-1]))
        sizes = np.diff(np.append(first, len(at)))
        pivot = np.repeat(own[first + sizes // 2], sizes)
        side = (own > pivot).astype(np.int64) - (own < pivot)
        rank = np.lexsort((side, group[at]))
        order[at], side = order[at][rank], side[rank]
        depth[at] = depth[at][rank] + (side == 0)
        fresh = np.append(True, (group[at][1:] != group[at][:-1]) | (side[1:] != side[:-1]))
        group[at] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        sizes = np.bincount(group, minlength=n)[group]
        busy = (sizes > 1) & (depth < heads.shape[1])
    shared = np.zeros(n, np.int64)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    for a, b in zip(first.tolist(), np.append(first[1:], n).tolist()):
        if b - a > 1:
            members = order[a:b].tolist()
            ranks, prefixes = blind_trie_order([strings[k] for k in members])
            order[a:b] = [members[k] for k in ranks]
            shared[a + 1:b] = prefixes[1:]
    return order, shared
