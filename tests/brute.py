"""Plain-Python reference computations on small graphs, for checking the Spark operators."""

from __future__ import annotations

import itertools
import math
import random


def simple(pairs):
    """Set of (lo, hi) for pairs with both ends present and distinct."""
    return {(min(a, b), max(a, b)) for a, b in pairs if a is not None and b is not None and a != b}


def adjacency(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    return adj


def triangles(edges):
    adj = adjacency(edges)
    out = set()
    for a, b in edges:
        for c in adj[a] & adj[b]:
            out.add(tuple(sorted((a, b, c))))
    return out


def vertex_triangles(edges):
    counts = {v: 0 for v in adjacency(edges)}
    for t in triangles(edges):
        for v in t:
            counts[v] += 1
    return counts


def degree_bin(d, tau=1000, omega=2):
    if d < tau:
        return d
    return int(math.floor(math.log(1 + (omega - 1) * (d - tau) / math.log(omega)))) + tau


def wedges(d):
    return d * (d - 1) // 2


def random_graph(n, p, seed):
    rng = random.Random(seed)
    return {(i, j) for i, j in itertools.combinations(range(n), 2) if rng.random() < p}


def binned_closed_fraction(edges, tau=1000, omega=2):
    """Per bin: (closed wedges, wedges), the quantity the estimator samples."""
    adj = adjacency(edges)
    vt = vertex_triangles(edges)
    out = {}
    for v, nbrs in adj.items():
        b = degree_bin(len(nbrs), tau, omega)
        c, w = out.get(b, (0, 0))
        out[b] = (c + vt[v], w + wedges(len(nbrs)))
    return out
