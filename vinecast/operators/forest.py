"""A regression forest whose fit stays small however many rows and trees there are.

It takes the parameters of MLlib's ``RandomForestRegressor`` and is a stage of a
pipeline like it. Values are cut into bins once. Nodes of many rows are split by
Spark, level by level, from sums per bin that every task adds up for its own rows.
A node that has become small is grown to the end within one task, so the statistics
of the many lower nodes are never sent around.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's functions to the Python workers by value, so the worker
# needs numpy and pandas but not this package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of a node that one task grows to the end, and the bytes that they may take.
SMALL_NODE, NODE_BYTES = 500_000, 32_000_000
#: Bytes of rows whose sums one task adds up.
SUM_BYTES = 64_000_000
#: Ranks that the bins' edges are chosen from.
RANKS = 1_000
SPLIT = np.dtype([("feature", "i4"), ("bin", "i4"), ("gain", "f8"), ("n_left", "f8"), ("left", "f8"), ("n_right", "f8"), ("right", "f8")])
#: Inner nodes send rows whose bin is greater than ``bin`` to the node after ``left``, others to ``left``.
NODE = np.dtype([("feature", "i4"), ("bin", "i4"), ("left", "i4"), ("value", "f8")])


def bin_edges(ranked: list[float], bins: int) -> np.ndarray:
    """At most ``bins`` - 1 limits between known values: all of them if they are few, else with about as many rows in each bin."""
    values = np.asarray(ranked, dtype=float)
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    middle, before = (distinct[1:] + distinct[:-1]) / 2, np.cumsum(counts)
    if len(distinct) <= bins:
        return middle
    edges, step = [], before[-1] / bins
    for i, limit in enumerate(middle):
        target = step * (len(edges) + 1)
        if len(edges) < bins - 1 and abs(before[i] - target) < abs(before[i + 1] - target):
            edges.append(limit)
    return np.array(edges)


def packed(width: int, bins: int, weighted: bool) -> np.dtype:
    """A training row: times drawn, label, weight if there are any, and the bin of each input."""
    return np.dtype([("n", "u1"), ("y", "f8"), *([("w", "f8")] if weighted else []), ("x", "u1" if bins <= 256 else "u2", (width,))])


def binned(dataset: DataFrame, features: str, label: str, weight: str | None, bins: int) -> tuple[DataFrame, int, list[np.ndarray], np.dtype]:
    """The rows packed in blocks (part, rows), their number, the limits between each input's bins, and the type of a packed row."""
    rows = dataset.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"),
                          (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("w"))
    first = rows.first()
    if first is None:
        raise ValueError("a model needs at least one training row")
    width = len(first.x)
    ranks = F.expr(f"array({', '.join(f'{i / RANKS}D' for i in range(RANKS + 1))})")
    total, *ranked = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col("x")[i], ranks) for i in range(width)]).first()
    edges, kind = [bin_edges(r, bins) for r in ranked], packed(width, bins, weight is not None)

    def pack(batches):
        for i, b in enumerate(batches):
            if b.num_rows:
                x, out = b["x"].flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, width), np.zeros(b.num_rows, kind)
                for c in {"y", "w"} & set(kind.names):
                    out[c] = b[c].to_numpy(zero_copy_only=False)
                for f, e in enumerate(edges):
                    out["x"][:, f] = np.searchsorted(e, x[:, f])
                yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId() * 2**32 + i], "rows": [out.tobytes()]})

    return rows.mapInArrow(pack, "part long, rows binary"), total, edges, kind


def importances(gains: np.ndarray) -> np.ndarray:
    """The share of each input in the gains, every tree counting alike."""
    share = gains / np.maximum(gains.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    return share.sum(axis=0) / max(share.sum(), np.finfo(float).tiny)


def measured(rows: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The times that each row counts, its weight if rows have one, and its weighted label."""
    weight = [n * rows["w"]] if "w" in rows.dtype.names else []
    return np.stack([n, *weight, (weight or [n])[0] * rows["y"]]).astype(float)


def sums_per_bin(x: np.ndarray, own: np.ndarray, slot: np.ndarray, values: np.ndarray, picked: np.ndarray, bins: int) -> np.ndarray:
    """Sums of ``values`` by node (``slot``), picked input and bin over the rows ``own``."""
    nodes, k = picked.shape
    flat, start, first = x.reshape(-1), own * x.shape[1], slot * bins
    sums = np.empty((len(values), nodes, k, bins))
    for i in range(k):
        cell = first + flat[start + picked[:, i][slot]]
        for total, v in zip(sums, values):
            total[:, i] = np.bincount(cell, v, nodes * bins).reshape(nodes, bins)
    return sums


def best_splits(sums: np.ndarray, picked: np.ndarray, min_leaf: int) -> np.ndarray:
    """The split of each node that most reduces the squared error; feature -1 where none does.

    ``sums`` holds rows, weights and weighted labels; without weights every row weighs the same.
    """
    out = np.zeros(len(picked), dtype=SPLIT)
    out["feature"] = -1
    left = sums.cumsum(axis=-1)
    total, left = left[..., -1:], left[..., :-1]
    if not left.shape[-1]:
        return out
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = total[-1] ** 2 / total[-2]
        gain = left[-1] ** 2 / left[-2] + right[-1] ** 2 / right[-2] - whole
        fits = (left[0] >= min_leaf) & (right[0] >= min_leaf) & (gain > 1e-12 * whole)
    gain = np.where(fits, gain, 0.0).reshape(len(picked), -1)
    best, node = gain.argmax(axis=1), np.arange(len(picked))
    found = np.flatnonzero(gain[node, best] > 0)
    at = np.divmod(best[found], left.shape[-1])
    l, r = left[:, found, at[0], at[1]], right[:, found, at[0], at[1]]
    for name, value in {"feature": picked[found, at[0]], "bin": at[1], "gain": gain[found, best[found]],
                        "n_left": l[0], "left": l[-1] / l[-2], "n_right": r[0], "right": r[-1] / r[-2]}.items():
        out[name][found] = value
    return out


def pairs(split: np.ndarray, left: str, right: str) -> np.ndarray:
    """The values of both parts of each split, side by side."""
    return np.column_stack([split[left], split[right]]).ravel()


def pick(rng: np.random.Generator, nodes: int, width: int, k: int, wanted: np.ndarray | slice = slice(None)) -> np.ndarray:
    """``k`` of the inputs for each of the ``wanted`` nodes; what a node gets does not depend on which are wanted."""
    return rng.random((nodes, width))[wanted].argpartition(k - 1, axis=1)[:, :k]


def grow(x: np.ndarray, own: np.ndarray, values: np.ndarray, depth: int, k: int, min_leaf: int, bins: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The nodes below and including one of the rows ``own``, the two parts of a node side by side, and the gain of each input."""
    nodes = [np.array([(-1, 0, 0, values[-1].sum() / values[-2].sum())], dtype=NODE)]
    gains = np.zeros(x.shape[1])
    # Nodes of the last level that may be split, and the place of each row's node among them.
    wanted, slot, made = np.arange(1), np.zeros(len(own), dtype=np.int64), 1
    for _ in range(depth):
        picked = pick(rng, len(nodes[-1]), len(gains), k, wanted)
        found = best_splits(sums_per_bin(x, own, slot, values, picked, bins), picked, min_leaf)
        inner = np.flatnonzero(found["feature"] >= 0)
        if not len(inner):
            break
        level, above, split = nodes[-1], wanted[inner], found[inner]
        level["feature"][above], level["bin"][above], level["left"][above] = split["feature"], split["bin"], made + 2 * np.arange(len(inner))
        np.add.at(gains, split["feature"], split["gain"])
        below = np.zeros(2 * len(inner), dtype=NODE)
        below["feature"], below["value"] = -1, pairs(split, "left", "right")
        nodes.append(below)
        made += len(below)
        # Too few rows for two leaves need no further look.
        wanted = np.flatnonzero(pairs(split, "n_left", "n_right") >= 2 * min_leaf)
        if not len(wanted):
            break
        child, place = np.full(len(found), -1), np.full(len(below), -1)
        child[inner], place[wanted] = 2 * np.arange(len(inner)), np.arange(len(wanted))
        over = x.reshape(-1)[own * x.shape[1] + found["feature"][slot]] > found["bin"][slot]
        slot = np.where(child[slot] < 0, -1, place[child[slot] + over])
        stay = np.flatnonzero(slot >= 0)
        own, slot, values = own[stay], slot[stay], values[:, stay]
    return np.concatenate(nodes), gains


def ways(nodes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's feature, its limit and the node for values up to it; leaves lead to themselves."""
    leaf = nodes["feature"] < 0
    return np.where(leaf, 0, nodes["feature"]), np.where(leaf, np.inf, limits), np.where(leaf, np.arange(len(nodes)), nodes["left"])


def reached(way: tuple[np.ndarray, np.ndarray, np.ndarray], root: int, x: np.ndarray) -> np.ndarray:
    """The last node on each row's way down from ``root``."""
    feature, limit, left = way
    flat, start, at = x.reshape(-1), np.arange(len(x)) * x.shape[1], np.full(len(x), root)
    while True:
        below = left[at] + (flat[start + feature[at]] > limit[at])
        if np.array_equal(below, at):
            return at
        at = below


class Forest(RandomForestRegressor):
    """MLlib's forest parameters with a fit that ends small nodes within one task."""

    def _fit(self, dataset: DataFrame) -> ForestModel:
        weight = self.getWeightCol() if self.isDefined(self.weightCol) else None
        trees, seed, bins = self.getNumTrees(), self.getSeed() % 2**32, self.getMaxBins()
        blocks, total, edges, kind = binned(dataset, self.getFeaturesCol(), self.getLabelCol(), weight, bins)
        width = len(edges)
        k = {"sqrt": int(np.ceil(np.sqrt(width))), "onethird": int(np.ceil(width / 3)), "all": width,
             "auto": width if trees == 1 else int(np.ceil(width / 3))}[self.getFeatureSubsetStrategy()]
        rate = self.getSubsamplingRate()

        def drawn(part: int, tree: int, size: int) -> np.ndarray:
            return np.random.default_rng([seed, tree, part]).poisson(rate, size) if trees > 1 else np.ones(size, dtype=int)

        options = k, self.getMinInstancesPerNode(), bins
        small = min(SMALL_NODE, NODE_BYTES // kind.itemsize)
        if total <= small:
            nodes, owner, gains = np.zeros(trees, dtype=NODE), np.arange(trees), np.zeros((trees, width))
            grown = self._whole_trees(blocks, kind, options, drawn)
        else:
            blocks = blocks.persist()
            try:
                mean = dataset.agg(F.sum(F.col(self.getLabelCol()) * (F.col(weight) if weight else 1.0)) / F.sum(F.col(weight) if weight else F.lit(1.0))).first()[0]
                nodes, owner, gains, depth, ends = self._large_nodes(blocks, total, width, kind, small, mean, options, drawn)
                grown = self._small_nodes(blocks, kind, nodes, depth, ends, options, drawn)
            finally:
                blocks.unpersist()

        parts, made = [nodes], len(nodes)
        for node, below, gain in sorted(grown):
            below = np.frombuffer(below, NODE).copy()
            below["left"] += made - 1
            nodes[node] = below[0]
            parts.append(below[1:])
            made += len(below) - 1
            gains[owner[node]] += np.frombuffer(gain)
        return ForestModel(np.concatenate(parts), edges, trees, importances(gains), trees)

    def _whole_trees(self, blocks: DataFrame, kind: np.dtype, options: tuple, drawn) -> list[tuple[int, bytes, bytes]]:
        """Every tree from a table that one task can hold: each task takes all rows and its share of the trees."""
        trees, most, seed = self.getNumTrees(), self.getMaxDepth(), self.getSeed() % 2**32
        shares = min(trees, blocks.sparkSession.sparkContext.defaultParallelism)

        def grow_share(share, dealt):
            found = sorted((part, rows) for _, (part, rows) in dealt)
            rows = np.concatenate([np.frombuffer(r, kind) for _, r in found])
            x = np.ascontiguousarray(rows["x"])
            for tree in range(share, trees, shares):
                n = np.concatenate([drawn(part, tree, len(r) // kind.itemsize) for part, r in found])
                own = np.flatnonzero(n) if n.any() else np.arange(len(n))
                grown, gain = grow(x, own, measured(rows[own], np.maximum(n[own], 1)), most, *options, np.random.default_rng([seed, tree, 1]))
                yield tree, grown.tobytes(), gain.tobytes()

        copies = blocks.rdd.flatMap(lambda r: [(share, (r.part, bytes(r.rows))) for share in range(shares)])
        return copies.partitionBy(shares, int).mapPartitionsWithIndex(grow_share).collect()

    def _large_nodes(self, blocks: DataFrame, total: int, width: int, kind: np.dtype, small: int, mean: float, options: tuple, drawn) -> tuple:
        """The upper nodes of all trees, their trees, gains and depths, and which of them have become small."""
        trees, most, seed, (k, min_leaf, bins) = self.getNumTrees(), self.getMaxDepth(), self.getSeed() % 2**32, options
        nodes, owner, depth, gains = np.array([(-1, 0, 0, mean)] * trees, dtype=NODE), np.arange(trees), np.zeros(trees, dtype=int), np.zeros((trees, width))
        ends, wide = np.zeros(trees, dtype=bool), np.arange(trees)
        few = blocks.coalesce(max(blocks.sparkSession.sparkContext.defaultParallelism, -(-total * kind.itemsize // SUM_BYTES)))
        fields = "node int, feature int, bin int, gain double, n_left double, left double, n_right double, right double"

        while len(wide) and depth[wide[0]] < most:
            picked = pick(np.random.default_rng([seed, int(wide[0])]), len(wide), width, k)
            slots = np.full(len(nodes), -1)
            for tree in range(trees):
                own = wide[owner[wide] == tree]
                slots[own] = np.arange(len(own))
            way = ways(nodes, nodes["bin"])

            def add_up(batches):
                parts = [(p, np.frombuffer(r, kind)) for b in batches for p, r in zip(b["part"].to_pylist(), b["rows"].to_pylist())]
                parts = [(p, rows, np.ascontiguousarray(rows["x"])) for p, rows in parts]
                for tree in np.unique(owner[wide]) if parts else []:
                    sums = 0
                    for part, rows, x in parts:
                        n, slot = drawn(part, int(tree), len(x)), slots[reached(way, tree, x)]
                        own = np.flatnonzero((slot >= 0) & (n > 0))
                        sums = sums + sums_per_bin(x, own, slot[own], measured(rows[own], n[own]), picked[owner[wide] == tree], bins)
                    yield pa.RecordBatch.from_pydict({"tree": [int(tree)], "part": [parts[0][0]], "sums": [sums.tobytes()]})

            def choose(found: pd.DataFrame) -> pd.DataFrame:
                own = np.flatnonzero(owner[wide] == found["tree"].iloc[0])
                sums = sum(np.frombuffer(s) for s in found.sort_values("part")["sums"]).reshape(-1, len(own), k, bins)
                return pd.DataFrame(best_splits(sums, picked[own], min_leaf)).assign(node=wide[own])[[c.split()[0] for c in fields.split(", ")]]

            found = few.mapInArrow(add_up, "tree long, part long, sums binary").groupBy("tree").applyInPandas(choose, fields).where("feature >= 0").toPandas()
            if found.empty:
                break
            found = found.sort_values("node").to_records(index=False)
            at = found["node"]
            nodes["feature"][at], nodes["bin"][at], nodes["left"][at] = found["feature"], found["bin"], len(nodes) + 2 * np.arange(len(at))
            np.add.at(gains, (owner[at], found["feature"]), found["gain"])
            below = np.zeros(2 * len(at), dtype=NODE)
            below["feature"], below["value"] = -1, pairs(found, "left", "right")
            large = pairs(found, "n_left", "n_right") > small
            wide = len(nodes) + np.flatnonzero(large)
            nodes, ends = np.concatenate([nodes, below]), np.append(ends, ~large)
            owner, depth = np.append(owner, owner[at].repeat(2)), np.append(depth, depth[at].repeat(2) + 1)
        return nodes, owner, gains, depth, ends

    def _small_nodes(self, blocks: DataFrame, kind: np.dtype, nodes: np.ndarray, depth: np.ndarray, ends: np.ndarray, options: tuple, drawn) -> list[tuple[int, bytes, bytes]]:
        """What grows below the nodes that have become small, each within one task."""
        trees, most, seed, way = self.getNumTrees(), self.getMaxDepth(), self.getSeed() % 2**32, ways(nodes, nodes["bin"])
        cores = blocks.sparkSession.sparkContext.defaultParallelism

        def deal(batches):
            for b in batches:
                for part, packed_rows in zip(b["part"].to_pylist(), b["rows"].to_pylist()):
                    rows = np.frombuffer(packed_rows, kind)
                    x = np.ascontiguousarray(rows["x"])
                    for tree in range(trees):
                        n, at = drawn(part, tree, len(rows)), reached(way, tree, x)
                        own = np.flatnonzero((n > 0) & ends[at])
                        found, place = np.unique(at[own], return_inverse=True)
                        order = own[np.argsort(place.astype(np.uint16), kind="stable")]
                        sent = rows[order]
                        sent["n"] = n[order]
                        pieces = np.split(sent, np.cumsum(np.bincount(place, minlength=len(found)))[:-1]) if len(found) else []
                        yield pa.RecordBatch.from_pydict({"node": pa.array(found, pa.int32()), "part": pa.array([part] * len(found), pa.int64()),
                                                          "rows": pa.array([r.tobytes() for r in pieces], pa.binary())})

        def finish(found: pd.DataFrame) -> pd.DataFrame:
            node = int(found["node"].iloc[0])
            rows = np.concatenate([np.frombuffer(r, kind) for r in found.sort_values("part")["rows"]])
            grown, gain = grow(np.ascontiguousarray(rows["x"]), np.arange(len(rows)), measured(rows, rows["n"]), most - int(depth[node]), *options,
                               np.random.default_rng([seed, node, 1]))
            return pd.DataFrame({"node": [node], "nodes": [grown.tobytes()], "gains": [gain.tobytes()]})

        dealt = blocks.mapInArrow(deal, "node int, part long, rows binary").repartition(max(4 * cores, int(ends.sum()) // 50), "node")
        return [tuple(r) for r in dealt.groupBy("node").applyInPandas(finish, "node int, nodes binary, gains binary").collect()]


class ForestModel(Model, MLWritable, MLReadable):
    """Grown trees; the first ``trees`` nodes are their roots. A prediction is the sum of the trees' values over ``divisor``."""

    def __init__(self, nodes: np.ndarray, edges: list[np.ndarray] | np.ndarray, trees: int, importances: np.ndarray, divisor: int):
        super().__init__()
        self.nodes, self.trees, self.importances, self.divisor = nodes, trees, importances, divisor
        self.limits = edges if isinstance(edges, np.ndarray) else np.zeros(len(nodes))
        for f, e in enumerate(edges if isinstance(edges, list) else []):
            own = nodes["feature"] == f
            self.limits[own] = e[nodes["bin"][own]]

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values, way, trees, divisor = np.ascontiguousarray(self.nodes["value"]), ways(self.nodes, self.limits), self.trees, self.divisor

        def predict(x):
            rows = np.stack(x) if len(x) else np.zeros((0, 1))
            # A value that is no number goes the way of the greatest ones.
            rows = np.where(np.isnan(rows), np.inf, rows)
            return pd.Series(sum(values[reached(way, t, rows)] for t in range(trees)) / divisor)

        predict.__annotations__ = {"x": pd.Series, "return": pd.Series}
        return dataset.withColumn("prediction", F.pandas_udf(predict, "double")(vector_to_array("features")))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, {"trees": m.trees, "divisor": m.divisor, "importances": m.importances.tolist()})
        table = pa.table({"node": np.arange(len(m.nodes)), **{c: np.ascontiguousarray(m.nodes[c]) for c in NODE.names}, "limit": m.limits})
        self.sparkSession.createDataFrame(table).write.parquet(f"{path}/nodes")


class _Reader(MLReader):
    def load(self, path: str) -> ForestModel:
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        meta = DefaultParamsReader.loadMetadata(path, spark)
        table = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("node")
        nodes = np.zeros(table.num_rows, dtype=NODE)
        for c in NODE.names:
            nodes[c] = table[c].to_numpy()
        return ForestModel(nodes, table["limit"].to_numpy(), meta["trees"], np.array(meta["importances"]), meta.get("divisor", meta["trees"]))
