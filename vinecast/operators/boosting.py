"""Gradient-boosted trees whose rounds cost little, however many there are.

It takes the parameters of MLlib's ``GBTRegressor`` for squared error and is a stage of
a pipeline like it. Rows that one task can hold are fitted within it, all rounds in one
job. More rows are shared out once and kept; every level of a tree is then one short job
in which the tasks add up their sums per bin.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from vinecast.operators.forest import NODE, ForestModel, best_splits, binned, importances, pairs

# As for the forest, workers need no package of their own.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that are fitted within one task.
SMALL_TABLE = 600_000
#: Rounds after which the rows are stored with their predictions; until then every job follows the new trees again.
ROUNDS_KEPT = 5


class Share:
    """Rows that stay in one task: their bins by input, and what the trees so far predict for them."""

    def __init__(self, blocks: list[bytes], kind: np.dtype, bins: int, weighted: bool):
        rows = np.concatenate([np.zeros(0, kind), *(np.frombuffer(b, kind) for b in blocks)])
        self.x, self.y, self.bins = np.ascontiguousarray(rows["x"].T), rows["y"].copy(), bins
        self.w = rows["w"].copy() if weighted else None
        self.predicted, self.at, self.rest = np.zeros(len(rows)), np.zeros(len(rows), dtype=np.int32), self.y

    def follow(self, tree: np.ndarray) -> None:
        """Move the rows down to the lowest nodes that the tree has by now."""
        while True:
            feature = tree["feature"][self.at]
            moving = np.flatnonzero(feature >= 0)
            if not len(moving):
                return
            at = self.at[moving]
            self.at[moving] = tree["left"][at] + (self.x[feature[moving], moving] > tree["bin"][at])

    def sums(self, tree: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Rows, weight and weighted rest by node, input and bin."""
        self.follow(tree)
        slots = np.full(len(tree), -1)
        slots[wanted] = np.arange(len(wanted))
        slot = slots[self.at]
        own = np.flatnonzero(slot >= 0)
        first, x, rest = slot[own] * self.bins, self.x[:, own], self.rest[own]
        w = None if self.w is None else self.w[own]
        size, out = len(wanted) * self.bins, np.empty((3, len(wanted), len(x), self.bins))
        for f, column in enumerate(x):
            cell = first + column
            n = np.bincount(cell, minlength=size)
            found = n, n if w is None else np.bincount(cell, w, size), np.bincount(cell, rest if w is None else rest * w, size)
            out[:, :, f] = np.stack(found).reshape(3, len(wanted), self.bins)
        return out

    def add(self, tree: np.ndarray) -> Share:
        """Take a finished tree into the prediction; the next one fits the slope of the squared error that is left."""
        self.follow(tree)
        self.predicted = self.predicted + tree["value"][self.at]
        self.at, self.rest = np.zeros_like(self.at), 2 * (self.y - self.predicted)
        return self


class Shares:
    """The same for rows that are spread over many tasks."""

    def __init__(self, parts: RDD):
        self.parts, self.trees = parts.persist(StorageLevel.MEMORY_AND_DISK), []

    def sums(self, tree: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        trees = self.trees
        return sum(self.parts.map(lambda share: after(share, trees).sums(tree, wanted)).collect())

    def add(self, tree: np.ndarray) -> Shares:
        self.trees = [*self.trees, tree]
        if len(self.trees) == ROUNDS_KEPT:
            trees, before = self.trees, self.parts
            self.parts, self.trees = before.map(lambda share: after(share, trees)).persist(StorageLevel.MEMORY_AND_DISK), []
            self.parts.count()
            before.unpersist()
        return self


def after(share: Share, trees: list[np.ndarray]) -> Share:
    for tree in trees:
        share.add(tree)
    return share


def boosted_trees(rows: Share | Shares, width: int, rounds: int, depth: int, step: float, min_leaf: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each round's nodes, whose values are its part of the prediction, and the gain of each input."""
    out = []
    for done in range(rounds):
        tree, gains, level = np.array([(-1, 0, 0, 0.0)], dtype=NODE), np.zeros(width), np.arange(1)
        sums = rows.sums(tree, level)
        tree["value"] = sums[2, 0, 0].sum() / sums[1, 0, 0].sum()
        for further in reversed(range(depth)):
            found = best_splits(sums, np.tile(np.arange(width), (len(level), 1)), min_leaf)
            inner = found["feature"] >= 0
            if not inner.any():
                break
            split, above = found[inner], level[inner]
            tree["feature"][above], tree["bin"][above], tree["left"][above] = split["feature"], split["bin"], len(tree) + 2 * np.arange(len(above))
            np.add.at(gains, split["feature"], split["gain"])
            below = np.zeros(2 * len(above), dtype=NODE)
            below["feature"], below["value"] = -1, pairs(split, "left", "right")
            level = len(tree) + np.arange(len(below))
            tree = np.concatenate([tree, below])
            if further:
                # Only the smaller part of each node is summed up; the other one is what remains.
                less = 2 * np.arange(len(above)) + (split["n_right"] < split["n_left"])
                part, whole = rows.sums(tree, level[less]), sums[:, inner]
                sums = np.empty((3, len(below), *whole.shape[2:]))
                sums[:, less], sums[:, less ^ 1] = part, whole - part
                sums[1:, sums[0] == 0] = 0
        tree["value"] *= step if done else 1.0
        rows = rows.add(tree)
        out.append((tree, gains))
    return out


class Boosting(GBTRegressor):
    """MLlib's boosting parameters with a fit that takes one job, or one short job for each level of a tree."""

    def _fit(self, dataset: DataFrame) -> ForestModel:
        weight = self.getWeightCol() if self.isDefined(self.weightCol) else None
        bins = self.getMaxBins()
        blocks, total, edges, kind = binned(dataset, self.getFeaturesCol(), self.getLabelCol(), weight, bins)
        options = len(edges), self.getMaxIter(), self.getMaxDepth(), self.getStepSize(), self.getMinInstancesPerNode()
        tasks = 1 if total <= SMALL_TABLE else max(-(-total // SMALL_TABLE), dataset.sparkSession.sparkContext.defaultParallelism)
        parts = blocks.select("rows").repartition(tasks).rdd.mapPartitions(lambda rows: [Share([bytes(r.rows) for r in rows], kind, bins, weight is not None)])
        if tasks == 1:
            grown = parts.flatMap(lambda share: boosted_trees(share, *options)).collect()
        else:
            shares = Shares(parts)
            try:
                grown = boosted_trees(shares, *options)
            finally:
                shares.parts.unpersist()
        # All roots come first, then what is below them.
        made = len(grown)
        for tree, _ in grown:
            tree["left"] += made - 1
            made += len(tree) - 1
        nodes = np.concatenate([*(t[:1] for t, _ in grown), *(t[1:] for t, _ in grown)])
        return ForestModel(nodes, edges, len(grown), importances(np.stack([g for _, g in grown])), 1)
