"""Isolation-forest outlier flags (Liu, Ting and Zhou, 2008).

Each tree is grown on a small random sample of the fit rows, so the work that
needs all of a tree's rows in one place is bounded by the sample size:

1. every fit row is offered to each tree with a small probability, drawn from a
   hash of its values and its number among equal rows, so a seed gives the same
   sample however the rows are stored; each tree keeps the ``sample_size`` rows
   with the smallest keys (a window over a few hundred rows per tree);
2. trees are grown in parallel, one ``applyInPandas`` group per tree;
3. the grown trees (a few hundred nodes each) are shipped to the tasks and all
   rows are scored in Arrow batches with ``mapInPandas``.
"""

from __future__ import annotations

import json
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to the Python workers by value, so the worker
# needs numpy and pandas but not this package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Equal rows numbered by one task.
COPIES_AT_ONCE = 10_000


def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of n keys."""
    if n <= 1:
        return 0.0
    return 2.0 * math.fsum(1 / i for i in range(1, int(n))) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, features: np.ndarray, rng: np.random.Generator) -> dict:
    """Split at random values of random features until every row is alone
    (or the remaining rows are equal on the tree's features)."""
    feat, thr, left, right, size = [], [], [], [], []
    stack = [(np.arange(len(x)), None, None)]
    while stack:
        idx, parent, side = stack.pop()
        node = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(int(len(idx)))
        if parent is not None:
            (left if side == "l" else right)[parent] = node
        if len(idx) <= 1:
            continue
        sub = x[idx][:, features]
        lo, hi = np.nanmin(sub, axis=0), np.nanmax(sub, axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            continue
        j = int(rng.choice(usable))
        f = int(features[j])
        t = float(rng.uniform(lo[j], hi[j]))
        feat[node], thr[node] = f, t
        go_left = x[idx, f] < t
        stack.append((idx[~go_left], node, "r"))
        stack.append((idx[go_left], node, "l"))
    return {"f": feat, "t": thr, "l": left, "r": right, "s": size}


def path_lengths(tree: dict, x: np.ndarray) -> np.ndarray:
    feat, thr = np.array(tree["f"]), np.array(tree["t"])
    left, right, size = np.array(tree["l"]), np.array(tree["r"]), np.array(tree["s"])
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    rows = np.arange(len(x))
    while active.any():
        r = rows[active]
        n = node[r]
        go_left = x[r, feat[n]] < thr[n]
        node[r] = np.where(go_left, left[n], right[n])
        depth[r] += 1
        active = feat[node] >= 0
    leaf_adjust = np.array([average_path(s) for s in size])
    return depth + leaf_adjust[node]


def fit_isolation_forest(df: DataFrame, cols: list[str], trees: int = 100, sample_size: int = 256,
                         max_features: float = 0.7, seed: int = 42) -> dict:
    """Grow ``trees`` isolation trees on samples of ``df``; returns the forest description."""
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    n = values.count()
    limit = int(min(1.0, 3.0 * sample_size / max(n, 1)) * 2**32)
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPIES_AT_ONCE)))
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * COPIES_AT_ONCE)
    rows = (values.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_chunk", chunk).repartition(*cols, "_chunk")
            .withColumn("_copy", F.explode(F.sequence(F.col("_chunk") * COPIES_AT_ONCE + 1, last))))
    draw = lambda tree: F.pmod(F.xxhash64(F.lit(seed), tree, *cols, "_copy"), F.lit(2**32))
    joined = F.filter(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(draw(t).alias("u"), t.alias("tree"))),
                      lambda d: d["u"] < limit)
    offered = rows.select(*cols, "_copy", F.explode(joined).alias("d")).select(*cols, "_copy", F.col("d.tree").alias("tree"), F.col("d.u").alias("_u"))
    w = Window.partitionBy("tree").orderBy("_u", *cols, "_copy")
    sample = offered.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_size)
    n_feat = max(1, int(max_features * len(cols)))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100_003 + tree_id)
        features = np.sort(rng.choice(len(cols), size=n_feat, replace=False))
        x = pdf.sort_values("_r")[cols].to_numpy(dtype=float)
        t = grow_tree(x, features, rng)
        t["n"] = int(len(x))
        return pd.DataFrame({"tree": [tree_id], "model": [json.dumps(t)]})

    grown = sample.groupBy("tree").applyInPandas(build, schema="tree int, model string")
    forest = [json.loads(r.model) for r in grown.orderBy("tree").collect()]
    used = max((t["n"] for t in forest), default=1)
    return {"cols": cols, "trees": forest, "norm": average_path(used)}


def isolation_scores(df: DataFrame, forest: dict, score_col: str = "iso_score",
                     flag_col: str = "iso_flag") -> DataFrame:
    """Anomaly score 2^(-mean path / c(sample)) and a -1 (outlier) / 1 flag per row."""
    cols, trees, norm = forest["cols"], forest["trees"], forest["norm"] or 1.0
    schema = T.StructType(list(df.schema.fields) + [T.StructField(score_col, T.DoubleType()),
                                                    T.StructField(flag_col, T.IntegerType())])

    def score(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            mean_path = np.mean([path_lengths(t, x) for t in trees], axis=0) if len(x) else np.zeros(0)
            s = np.power(2.0, -mean_path / norm)
            pdf[score_col] = s
            pdf[flag_col] = np.where(s > 0.5, -1, 1).astype("int32")
            yield pdf

    return df.mapInPandas(score, schema=schema)
