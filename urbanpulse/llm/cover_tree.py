"""Search by inner product in a cover tree.

Each vector gets one more component, which brings all to the same length; then the inner product
with a query depends only on the distance to it.  A node's children are picked farthest first: each
lies farther from the others than the covering radius, within which every member of the node has a
child.  The distance to a node's centre and its radius bound the inner products of all its members.

Vectors hold whole numbers, and scores are exact.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields
from heapq import heappop, heappush

import numpy as np

#: Children of a node, and members of a leaf, at most; equal vectors may make a leaf larger.
CHILDREN, LEAF = 24, 48
#: Stands for no score; unlike the smallest number it has a negative.
NO_SCORE = -np.iinfo(np.int64).max


@dataclass
class CoverTree:
    """Vectors in an order in which every node's members are neighbours.

    ``nodes`` has a row for each node: its centre's place, its members' first place and the place
    behind the last, its first child and the number behind its last (equal for leaves).
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    extra: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(squares.max(initial=0) - squares)
        points = np.column_stack([vectors, extra])
        order, nodes, radii = np.arange(len(ids)), [], []

        def add(members: np.ndarray, centre: int, start: int) -> None:
            distance = np.linalg.norm(points[members] - points[centre], axis=1)
            nodes.append([centre, start, start + len(members), 0, 0])
            radii.append(distance.max(initial=0))

        if len(ids):
            add(order, 0, 0)
        at = 0
        while at < len(nodes):
            start, end = nodes[at][1:3]
            if end - start > LEAF and radii[at] > 0:
                members = order[start:end]
                nearest = np.linalg.norm(points[members] - points[nodes[at][0]], axis=1)
                centres, owner = [nodes[at][0]], np.zeros(len(members), np.int64)
                while len(centres) < CHILDREN and nearest.max() > radii[at] / 2:
                    centres.append(members[nearest.argmax()])
                    distance = np.linalg.norm(points[members] - points[centres[-1]], axis=1)
                    closer = distance < nearest
                    owner[closer], nearest[closer] = len(centres) - 1, distance[closer]
                sizes = np.bincount(owner, minlength=len(centres))
                order[start:end] = members = members[np.argsort(owner, kind="stable")]
                nodes[at][3:] = len(nodes), len(nodes) + np.count_nonzero(sizes)
                for centre, size, stop in zip(centres, sizes, np.cumsum(sizes)):
                    if size:
                        add(members[stop - size:stop], centre, start + stop - size)
            at += 1
        place = np.argsort(order)
        table = np.array(nodes, np.int64).reshape(-1, 5)
        table[:, 0] = place[table[:, 0]] if len(table) else 0
        return cls(ids[order], labels[order], vectors[order], extra[order], table, np.array(radii))

    def to_bytes(self) -> bytes:
        target = io.BytesIO()
        np.savez(target, **{f.name: getattr(self, f.name) for f in fields(self)})
        return target.getvalue()

    @classmethod
    def from_bytes(cls, raw: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(raw)))


class Search:
    """The ``keep`` best matches of many queries, over any number of trees.

    Query ``i`` belongs to anchor ``owner[i]`` and wants scores from ``low[i]`` to ``high[i]``, of the
    anchor's own label (but not its own id) if ``same``, else of other labels.  Higher scores come
    first, then smaller ids.
    """

    def __init__(self, anchors: CoverTree, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.anchors, self.owner, self.low, self.high, self.same, self.keep = anchors, owner, low, high, same, keep
        self.scores = np.full((len(owner), keep), NO_SCORE)
        self.ids = np.full((len(owner), keep), np.iinfo(np.int64).max)
        self.squares = (anchors.vectors.astype(np.float64) ** 2).sum(axis=1)

    def _bounds(self, tree: CoverTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores of every anchor (rows) with members of ``nodes`` (columns)."""
        centres, radii = tree.nodes[nodes, 0], tree.radii[nodes]
        length = (tree.vectors[0].astype(np.float64) ** 2).sum() + tree.extra[0] ** 2
        both = self.squares[:, None] + length
        distance = np.sqrt(np.maximum(both - 2 * (self.anchors.vectors.astype(np.float64) @ tree.vectors[centres].T), 0))
        slack = 1 + both * 1e-9  # distances are rounded
        return ((both - (distance + radii) ** 2) / 2 - slack, (both - np.maximum(distance - radii, 0) ** 2) / 2 + slack)

    def _wanting(self, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Which queries may still gain from a node with these bounds, by anchor."""
        return ((highest[self.owner] >= np.maximum(self.low, self.scores[:, -1])) & (lowest[self.owner] <= self.high))

    def visit(self, tree: CoverTree) -> None:
        """Look through ``tree``, most promising nodes first."""
        if not len(tree.ids) or not len(self.owner):
            return
        lowest, highest = self._bounds(tree, np.array([0]))
        waiting = [(0.0, 0, lowest[:, 0], highest[:, 0])]
        while waiting:
            _, node, lowest, highest = heappop(waiting)
            wanting = np.flatnonzero(self._wanting(lowest, highest))
            if not len(wanting):
                continue
            _, start, end, child, last = tree.nodes[node]
            if child == last:
                self._verify(tree, start, end, wanting)
                continue
            children = np.arange(child, last)
            # A member is bound by all nodes that it lies in.
            low, high = self._bounds(tree, children)
            low, high = np.maximum(low, lowest[:, None]), np.minimum(high, highest[:, None])
            for k, number in enumerate(children.tolist()):
                gain = np.minimum(high[self.owner[wanting], k], self.high[wanting]).mean()
                heappush(waiting, (-float(gain), number, low[:, k], high[:, k]))

    def _verify(self, tree: CoverTree, start: int, end: int, wanting: np.ndarray) -> None:
        """Score the members of a leaf and take in those that are better than what is kept."""
        anchors, row = np.unique(self.owner[wanting], return_inverse=True)
        scores = inner_products(self.anchors.vectors[anchors], tree.vectors[start:end])
        fits = self.anchors.labels[anchors][:, None] == tree.labels[start:end]
        fits = fits & (self.anchors.ids[anchors][:, None] != tree.ids[start:end]) if self.same else ~fits
        scores, fits = scores[row], fits[row]
        least = np.maximum(self.low[wanting], self.scores[wanting, -1])
        query, member = np.nonzero(fits & (scores >= least[:, None]) & (scores <= self.high[wanting][:, None]))
        self.take(wanting[query], scores[query, member], tree.ids[start:end][member])

    def take(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge found matches, each of one query, with those kept."""
        changed = np.unique(queries)
        queries = np.concatenate([queries, np.repeat(changed, self.keep)])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        ids = np.concatenate([ids, self.ids[changed].ravel()])
        order = np.lexsort((ids, -scores, queries))
        first = np.searchsorted(queries[order], changed)
        best = order[first[:, None] + np.arange(self.keep)]
        self.scores[changed], self.ids[changed] = scores[best], ids[best]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, as 64-bit numbers."""
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (a, b)]
    limit = a.shape[1] * largest[0] * largest[1]
    if limit < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if limit >= 2**63:
        raise ValueError("inner products pass 64 bits")
    return a.astype(np.int64) @ b.astype(np.int64).T
