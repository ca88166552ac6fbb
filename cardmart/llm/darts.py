"""DartMinHash: sparse weighted min-hash signatures by throwing darts.

Each element (a hashed word shingle) has a board with weight on one axis and
rank on the other, on which random darts lie, one per unit of area.  The darts
depend only on the element.  A set owns the darts below its elements' weights; for
each coordinate of the signature the owned dart of lowest rank counts.  Two sets
agree in a coordinate with a probability equal to their weighted Jaccard similarity.

Only low ranks matter, so darts are thrown up to a rank at which a set is expected
to have enough for all coordinates, however many elements it has.  Sets that are
left with an open coordinate are thrown again up to a higher rank.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def _throw(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, top: np.ndarray):
    """(owner, rank, dart) of all darts below the weights and the owners' top ranks.

    A board is cut at weights 1, 2, 4, ...; within a strip, ranks follow each
    other at random distances that are shorter the wider the strip is.
    """
    found, low, high, strip = [], 0.0, 1.0, 0
    while (inside := np.flatnonzero(weights > low)).size:
        rank, dart = np.zeros(inside.size), mix(elements[inside] + np.uint64(strip) * _ODD)
        while inside.size:
            dart = mix(dart + _ODD)
            rank = rank - np.log(_uniform(dart)) / (high - low)
            near = rank <= top[owner[inside]]
            inside, rank, dart = inside[near], rank[near], dart[near]
            height = low + (high - low) * _uniform(mix(dart ^ _ODD))
            hit = height <= weights[inside]
            found.append((owner[inside][hit], rank[hit], dart[hit]))
        low, high, strip = high, 2 * high, strip + 1
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` darts per set.  The sets' elements follow each other;
    ``sizes`` holds how many each has, at least one."""
    count = len(sizes)
    out = np.zeros((count, coordinates), np.uint64)
    owner = np.repeat(np.arange(count), sizes)
    total = np.bincount(owner, weights, count)
    top = coordinates * (np.log(coordinates) + 2) / total
    open_sets = np.ones(count, bool)
    while open_sets.any():
        own = open_sets[owner]
        who, rank, dart = _throw(elements[own], weights[own], owner[own], top)
        place = who * coordinates + (mix(dart + np.uint64(1)) % np.uint64(coordinates)).astype(np.int64)
        order = np.lexsort((rank, place))
        place, dart = place[order], dart[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        filled = np.bincount(place[first] // coordinates, minlength=count) == coordinates
        out.reshape(-1)[place[first]] = dart[first]
        open_sets &= ~filled
        top = top * 4
    return out
