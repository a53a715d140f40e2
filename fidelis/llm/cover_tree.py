"""A cover tree over whole-number points that tells the nearest of a few entries for all of them at once.

A node holds a run of the points in tree order. Its first point is its centre, and no point of the run
is farther from it than the node's radius. The centres of a node's children lie more than half its radius
apart, and each covers the points within that distance. By the triangle inequality, a node whose centre is
nearer to one entry than to any other by more than twice its radius belongs to that entry as a whole; its
points are then summed in one step from cumulative sums. Other nodes hand the question to their children,
and in the leaves every point is compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NODE = np.dtype([("start", "<i4"), ("end", "<i4"), ("first", "<i4"), ("last", "<i4"), ("radius", "<f8")])
#: Nodes of at most so many points aren't split.
LEAF_POINTS = 24
#: Children of a node; if they don't cover all points, the rest can't be told apart by a tree and is a leaf.
MOST_CHILDREN = 96


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point (rows) to each entry (columns)."""
    total = np.zeros((len(points), len(entries)), np.int64)
    for i in range(points.shape[1]):
        gap = points[:, i, None] - entries[None, :, i]
        total += gap * gap
    return total


def joined_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class CoverTree:
    """``points`` in tree order, the place that each had before, and the nodes, a node's children together."""

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """The tree of a non-empty array of points (rows)."""
        order, nodes = np.arange(len(points)), [[0, len(points), 0, 0, 0.0]]
        at = 0
        while at < len(nodes):
            start, end, leaf, _, _ = node = nodes[at]
            at += 1
            rest = order[start:end].copy()
            far = squared_distances(points[rest], points[rest[:1]])[:, 0]
            node[2], node[4] = 0, float(np.sqrt(far.max()))
            if leaf or end - start <= LEAF_POINTS or not node[4]:
                continue
            within = int(far.max()) // 4
            node[2] = len(nodes)
            while len(rest):
                last = len(nodes) - node[2] == MOST_CHILDREN
                near = np.full(len(rest), True) if last else squared_distances(points[rest], points[rest[:1]])[:, 0] <= within
                own = rest[near]
                order[start : start + len(own)] = own
                nodes.append([start, start + len(own), int(last), 0, 0.0])
                start, rest = start + len(own), rest[~near]
            node[3] = len(nodes)
        return cls(points[order], order, np.array([tuple(n) for n in nodes], NODE))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points as (start, end, nearest entry), covering every point once; ties go to the first entry."""
        runs, open_nodes = [], self.nodes[:1]
        while len(open_nodes):
            far = squared_distances(self.points[open_nodes["start"]], entries)
            nearest, radius = far.argmin(axis=1), open_nodes["radius"]
            sure = radius == 0
            if len(entries) > 1:
                two = np.sqrt(np.partition(far, 1, axis=1)[:, :2].astype(float))
                sure |= two[:, 1] - two[:, 0] > 2 * radius * (1 + 1e-9) + 1e-9 * two[:, 1]
            else:
                sure[:] = True
            runs.append((open_nodes["start"][sure], open_nodes["end"][sure], nearest[sure]))
            unsure = open_nodes[~sure]
            leaves = unsure[unsure["first"] == 0]
            single = joined_ranges(leaves["start"], leaves["end"])
            runs.append((single, single + 1, squared_distances(self.points[single], entries).argmin(axis=1)))
            inner = unsure[unsure["first"] > 0]
            open_nodes = self.nodes[joined_ranges(inner["first"], inner["last"])]
        start, end, nearest = (np.concatenate(x).astype(np.int64) for x in zip(*runs, strict=True))
        return start, end, nearest

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry the sum and the number of the points that are nearest to it."""
        start, end, nearest = self.assign(entries)
        upto = np.zeros((len(self.points) + 1, self.points.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, out=upto[1:])
        total, count = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        np.add.at(total, nearest, upto[end] - upto[start])
        np.add.at(count, nearest, end - start)
        return total, count

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point, in the order before the tree was built, its nearest entry and the squared distance."""
        start, end, nearest = self.assign(entries)
        by_place = np.argsort(start)
        codes = np.repeat(nearest[by_place], (end - start)[by_place])
        gaps = self.points - entries[codes]
        found, errors = np.empty_like(codes), np.empty_like(codes)
        found[self.order], errors[self.order] = codes, (gaps * gaps).sum(axis=1)
        return found, errors
