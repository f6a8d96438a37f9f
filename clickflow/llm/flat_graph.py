"""A flat neighbour graph over the unit vectors of one shard, and searches in it for all vectors in range.

Points join in batches that double the graph.  Each batch searches the graph built so far and keeps, of
the near points found, those that no kept one already leads to (robust pruning).
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 48
#: A neighbour is left out if a kept one is nearer to it by this factor.
SLACK = 1.2
QUERY_BLOCK = 256
EXPANDED_AT_ONCE = 4
FIRST_POINTS = 64


class FlatGraph:
    """Neighbour lists of ``points`` (unit rows); unused places hold the point itself."""

    def __init__(self, points: np.ndarray, neighbours: np.ndarray | None = None):
        self.points = points
        self.medoid = int(np.argmax(points @ points.sum(axis=0))) if len(points) else 0
        if neighbours is None:
            self.neighbours = np.repeat(np.arange(len(points), dtype=np.int32)[:, None], DEGREE, axis=1)
            self._build()
        else:
            self.neighbours = neighbours

    def _build(self) -> None:
        order = np.random.default_rng(7).permutation(len(self.points)).astype(np.int32)
        order = np.append(np.int32(self.medoid), order[order != self.medoid])[: len(order)]
        done = min(len(order), FIRST_POINTS)
        first = order[:done]
        self._join(first, np.repeat(first[None, :], done, axis=0))
        while done < len(order):
            batch = order[done : done + min(done, 4 * QUERY_BLOCK)]
            near = [self._beam(self.points[batch[at : at + QUERY_BLOCK]], BEAM)[0] for at in range(0, len(batch), QUERY_BLOCK)]
            self._join(batch, np.concatenate(near))
            done += len(batch)

    def _join(self, batch: np.ndarray, near: np.ndarray) -> None:
        """Give the points of ``batch`` neighbours out of ``near``, and link those back."""
        self.neighbours[batch] = self._pruned(batch, near)
        source = np.repeat(batch, DEGREE)
        target = self.neighbours[batch].ravel()
        source, target = source[source != target], target[source != target]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        width = int(counts.max(initial=0))
        for at in range(0, len(nodes), QUERY_BLOCK):
            some = slice(at, at + QUERY_BLOCK)
            place = starts[some, None] + np.minimum(np.arange(width), counts[some, None] - 1)
            known = np.concatenate([self.neighbours[nodes[some]], source[place]], axis=1)
            self.neighbours[nodes[some]] = self._pruned(nodes[some], known)

    def _pruned(self, of: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to DEGREE of the points ``near`` each point, from near to far, skipping those that a kept one leads to."""
        near = np.sort(near, axis=1)
        bad = near == of[:, None]
        bad[:, 1:] |= near[:, 1:] == near[:, :-1]
        away = np.where(bad, np.inf, 1 - np.einsum("qcd,qd->qc", self.points[near], self.points[of]))
        order = np.argsort(away, axis=1, kind="stable")[:, : 4 * DEGREE]
        near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
        vectors, rows = self.points[near], np.arange(len(of))
        kept = np.repeat(of[:, None].astype(np.int32), DEGREE, axis=1)
        left = away.copy()
        spare = left.copy()
        for k in range(DEGREE):
            best = np.argmin(left, axis=1)
            found = np.isfinite(left[rows, best])
            if not found.any():
                break
            kept[found, k] = near[rows, best][found]
            spare[rows, best] = np.inf
            between = 1 - np.einsum("qcd,qd->qc", vectors, vectors[rows, best])
            left[rows, best] = np.inf
            left[(SLACK**2 * between <= away) & found[:, None]] = np.inf
        # Free places take the nearest of those skipped, so that isolated groups stay linked.
        for k in range(DEGREE):
            empty = kept[:, k] == of
            best = np.argmin(spare, axis=1)
            empty &= np.isfinite(spare[rows, best])
            kept[empty, k] = near[rows, best][empty]
            spare[rows[empty], best[empty]] = np.inf
        return kept

    def within(self, queries: np.ndarray, own: np.ndarray, least: float, width: int) -> np.ndarray:
        """For each query a row that marks the points found with a cosine of ``least`` or more.

        ``own`` is the place of a query's own point, or -1.  After the greedy search every point found in
        range is expanded, and those found by that, until no new one is in range.
        """
        _, met, inside = self._beam(queries, width, own, least)
        row, point = np.nonzero(inside)
        while len(row):
            reached = np.zeros_like(met)
            reached[row[:, None], self.neighbours[point]] = True
            row, point = np.nonzero(reached & ~met)
            met |= reached
            scores = np.einsum("nd,nd->n", self.points[point], queries[row])
            row, point = row[scores >= least], point[scores >= least]
            inside[row, point] = True
        return inside

    def _beam(
        self, queries: np.ndarray, width: int, own: np.ndarray | None = None, least: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``width`` nearest points met by greedy search from the medoid, all points met, and those in range."""
        count = len(queries)
        met = np.zeros((count, len(self.points)), bool)
        inside = np.zeros((count, len(self.points)), bool)
        start = np.full((count, 2), self.medoid, np.int32)
        if own is not None:
            start[:, 1] = np.where(own < 0, self.medoid, own)
        first = np.einsum("qsd,qd->qs", self.points[start], queries)
        np.put_along_axis(met, start, True, axis=1)
        np.put_along_axis(inside, start, first >= least, axis=1)
        beam = np.full((count, width), self.medoid, np.int32)
        score = np.full((count, width), -np.inf, self.points.dtype)
        is_open = np.zeros((count, width), bool)
        beam[:, :2], score[:, :2], is_open[:, :2] = start, first, True
        again = start[:, 1] == self.medoid
        score[again, 1], is_open[again, 1] = -np.inf, False
        active = np.arange(count)
        while len(active):
            waiting = np.where(is_open[active], score[active], -np.inf)
            step = min(EXPANDED_AT_ONCE, width)
            best = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            valid = np.take_along_axis(waiting, best, 1) > -np.inf
            is_open[active[:, None], best] = False
            nodes = np.where(valid, beam[active[:, None], best], self.medoid)
            next_points = np.sort(self.neighbours[nodes].reshape(len(active), -1), axis=1)
            new = ~met[active[:, None], next_points]
            new[:, 1:] &= next_points[:, 1:] != next_points[:, :-1]
            row, place = np.nonzero(new)
            point = next_points[row, place]
            met[active[row], point] = True
            scores = np.full(next_points.shape, -np.inf, self.points.dtype)
            scores[row, place] = found = np.einsum("nd,nd->n", self.points[point], queries[active[row]])
            inside[active[row], point] = found >= least
            all_points = np.concatenate([beam[active], next_points], axis=1)
            all_scores = np.concatenate([score[active], scores], axis=1)
            all_open = np.concatenate([is_open[active], new], axis=1)
            top = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
            beam[active] = np.take_along_axis(all_points, top, 1)
            score[active] = np.take_along_axis(all_scores, top, 1)
            is_open[active] = np.take_along_axis(all_open, top, 1)
            active = active[is_open[active].any(axis=1)]
        return beam, met, inside
