"""Ordering suffixes by deep-shallow sorting, and what the order tells about repeated strings."""

from __future__ import annotations

from bisect import bisect_left

# Multikey quicksort compares this many bytes; what is still equal goes to a blind trie.
SHALLOW_DEPTH = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


class BlindTrie:
    """A trie of strings that stores only where they part, not what they share.

    A new string first follows the branches without looking at the bytes in
    between, which leads to some string below.  One comparison with that string
    tells where the new one really parts.
    """

    def __init__(self, strings: list[bytes], first: int) -> None:
        self.strings = strings
        # A leaf lists equal strings; a fork is (depth, {byte or -1 at the end: child}).
        self.root: list[int] | tuple[int, dict] = [first]

    def _next(self, string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else -1

    def insert(self, new: int) -> None:
        string, node = self.strings[new], self.root
        while isinstance(node, tuple):
            node = node[1].get(self._next(string, node[0])) or next(iter(node[1].values()))
        other = self.strings[node[0]]
        depth = common_prefix(string, other)
        if depth == len(string) == len(other):
            node.append(new)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = (node, self._next(string, node[0])), node[1][self._next(string, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][self._next(string, depth)] = [new]
            return
        fork = (depth, {self._next(other, depth): node, self._next(string, depth): [new]})
        if above is None:
            self.root = fork
        else:
            above[0][1][above[1]] = fork

    def in_order(self) -> list[int]:
        order, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                order += node
        return order


def sort_suffixes(suffixes: list[bytes]) -> list[int]:
    """Positions of the suffixes in lexicographic order."""
    order, waiting = [], [(list(range(len(suffixes))), 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW_DEPTH:
            trie = BlindTrie(suffixes, group[0])
            for i in group[1:]:
                trie.insert(i)
            order += trie.in_order()
        else:
            # Multikey quicksort on four bytes at a time; a suffix that ends early sorts first.
            keys = {i: suffixes[i][depth:depth + 4] for i in group}
            pivot = keys[group[len(group) // 2]]
            less, more = [i for i in group if keys[i] < pivot], [i for i in group if keys[i] > pivot]
            waiting.append((more, depth))
            waiting.append(([i for i in group if keys[i] == pivot], depth + 4))
            waiting.append((less, depth))
    return order


def shared_windows(texts: list[bytes], anchors: list[int], width: int) -> list[tuple[int, int, int]]:
    """Which windows of ``width`` bytes around a common anchor occur in several texts.

    ``anchors[i]`` is the anchor's position in ``texts[i]``.  A result
    ``(i, low, high)`` says that the windows of text ``i`` that begin ``low`` to
    ``high`` bytes before the anchor also occur in another text, at the same
    distance from the anchor.

    Two texts share a window that begins ``d`` bytes before the anchor when
    they agree on ``d`` bytes to its left and ``width - d`` to its right.  The
    suffixes from the anchor on are sorted, and neighbours joined to clusters
    in order of falling common prefix.  Each cluster keeps its texts sorted by
    what precedes the anchor, read backwards, so the best partner of a text in
    a cluster is a neighbour there.  The smaller cluster moves into the larger,
    so a text moves at most log n times and no two texts need to be compared
    otherwise.
    """
    suffixes = [text[at:] for text, at in zip(texts, anchors)]
    before = [text[:at][::-1] for text, at in zip(texts, anchors)]
    order = sort_suffixes(suffixes)
    steps = sorted(((common_prefix(suffixes[a], suffixes[b]), a, b) for a, b in zip(order, order[1:])), reverse=True)
    cluster = {i: [(before[i], i)] for i in order}
    home = {i: i for i in order}

    def cluster_of(i: int) -> int:
        while home[i] != i:
            home[i] = i = home[home[i]]
        return i

    found = []
    for right, a, b in steps:
        small, large = sorted((cluster_of(a), cluster_of(b)), key=lambda c: len(cluster[c]))
        home[small], members = large, cluster[large]
        for item in cluster.pop(small):
            at = bisect_left(members, item)
            for other in members[max(at - 1, 0):at + 1]:
                left = common_prefix(item[0], other[0])
                if left >= width - right:
                    found += [(item[1], width - right, left), (other[1], width - right, left)]
            members.insert(at, item)
    return found
