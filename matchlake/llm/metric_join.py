"""Exact join of sets within one region, by Jaccard distance, which is a metric."""

from __future__ import annotations

import numpy as np


class Region:
    """Sets of 64-bit values, joined into components of links no longer than ``reach``.

    Links are found from pivots: the distances of all members to one of them.
    Of a pivot every link is known then. By the triangle inequality, two
    members are too far apart if their distances to any pivot differ by more
    than ``reach``, and a member near one pivot can only have links in the
    regions of pivots that are at most twice ``reach`` farther away.
    """

    #: Members in a region that is compared without more pivots than members.
    small = 24

    def __init__(self, sets: list[np.ndarray], share_num: int, share_den: int):
        self.sets, self.num, self.den = sets, share_num, share_den
        self.sizes = np.array([len(s) for s in sets])
        self.reach = 1 - share_num / share_den
        self.root = np.arange(len(sets))

    def components(self) -> np.ndarray:
        """For each set the lowest number of a set that links lead to."""
        waiting = [np.arange(len(self.sets))]
        while waiting:
            waiting.extend(self._join(waiting.pop()))
        return self._roots(np.arange(len(self.sets)))

    def _roots(self, members: np.ndarray) -> np.ndarray:
        found = self.root[members]
        while (self.root[found] != found).any():
            found = self.root[found]
        self.root[members] = found
        return found

    def _distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Distances to the pivot; links are decided in whole numbers and noted."""
        own = self.sets[pivot]
        values = np.concatenate([self.sets[m] for m in members])
        at = np.minimum(np.searchsorted(own, values), len(own) - 1)
        ends = np.cumsum(self.sizes[members])
        hits = np.r_[0, np.cumsum(own[at] == values)]
        common = hits[ends] - hits[ends - self.sizes[members]]
        union = self.sizes[members] + self.sizes[pivot] - common
        roots = self._roots(np.r_[pivot, members[self.den * common >= self.num * union]])
        self.root[roots] = roots.min()
        return 1 - common / union

    def _join(self, members: np.ndarray) -> list[np.ndarray]:
        """Take pivots until all links among the members are known, or split them into smaller regions."""
        near: list[np.ndarray] = []
        while True:
            roots = self._roots(members)
            names, counts = np.unique(roots, return_counts=True)
            outside = np.flatnonzero(roots != names[counts.argmax()])
            if not len(outside):
                return []  # within one component, more links change nothing
            # The next pivot is far from the others and not yet in the largest component.
            pick = outside[np.min(near, axis=0)[outside].argmax()] if near else outside[0]
            distance = self._distances(int(members[pick]), members)
            rest = np.arange(len(members)) != pick
            members, near = members[rest], [d[rest] for d in [*near, distance]]
            if len(near) == 8 and len(members) > self.small:
                regions = self._split(members, np.array(near))
                if sum(map(len, regions)) < 1.5 * len(members) and max(map(len, regions)) < 0.8 * len(members):
                    return regions
                near = []

    def _split(self, members: np.ndarray, near: np.ndarray) -> list[np.ndarray]:
        """Each pivot's region with the members at its border, and the region far from all pivots."""
        closest, slack = near.min(0), 1e-9
        home = np.where(closest < 1, near.argmin(0), -1)
        regions = []
        for i, distance in enumerate(near):
            mine = home == i
            if mine.any():
                # A partner of a member at home here is no farther from the pivot than that member and the reach.
                border = (distance <= closest + 2 * self.reach + slack) & (distance <= distance[mine].max() + self.reach + slack)
                regions.append(members[mine | border])
        far = home == -1
        if far.any():
            regions.append(members[far | (closest >= 1 - self.reach - slack)])
        return regions or [members]
