"""Exact k-nearest-neighbour search without pairing every query with every row.

Training rows are cut into cells. A cell of more than ``rows_per_cell`` rows is cut
again, by quantiles of the feature that varies most within it, so cells stay small
however many rows there are. Queries pass through the same cuts:

1. each query is compared with the training rows of its own cell, which gives an
   upper bound on its k-th distance;
2. from the whole table down, it enters every part whose bounding box lies within
   that bound, and is compared with the rows of the cells it reaches.

Wide rows are cut along the few directions in which they vary most. No row outside
those cells can be nearer. Ties at the k-th distance are broken by
row id, so of equal training rows only the first few ids can be neighbours, and the
others take no part. The cuts and boxes are tables too; nothing is gathered.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinecast.operators.components import covariance
from vinecast.session import reliable_checkpoint

# Workers get this module's functions by value and need no package of their own.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Parts that one cut makes of a cell.
PARTS = 16
#: Directions that cells of wider rows are cut along.
AXES = 8
#: Queries of a cell that one task compares with its rows.
QUERIES = 20_000
#: Queries compared at a time.
BLOCK = 200


def nearest_rows(asked: pd.DataFrame, known: pd.DataFrame, k: int, exclude_self: bool) -> pd.DataFrame:
    """The ``k`` nearest ``known`` rows of each query that lie within its bound; of equally near ones the smallest ids."""
    out = [pd.DataFrame({"_qid": asked["_qid"][:0], "_rid": known["_rid"][:0], "_d": np.zeros(0), "_y": np.zeros(0)})]
    if len(asked) and len(known):
        known = known.sort_values("_rid")
        ids, labels, values = known["_rid"].to_numpy(), known["_y"].to_numpy(dtype=float), np.stack(known["_v"]).T.copy()
        for start in range(0, len(asked), BLOCK):
            some = asked.iloc[start:start + BLOCK]
            own, points = some["_qid"].to_numpy(), np.stack(some["_qv"])
            squares = np.zeros((len(some), len(ids)))
            for i, column in enumerate(values):
                gap = points[:, i, None] - column
                gap *= gap
                squares += gap
            d = np.sqrt(squares)
            if exclude_self:
                d[own[:, None] == ids] = np.inf
            most = np.partition(d, k - 1, axis=1)[:, k - 1] if k < len(ids) else np.full(len(some), np.inf)
            query, row = np.nonzero(~(d > np.fmin(most, some["_bound"].to_numpy())[:, None]))
            if exclude_self:
                other = own[query] != ids[row]
                query, row = query[other], row[other]
            order = np.lexsort((row, d[query, row], query))
            query, row = query[order], row[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, row = query[first], row[first]
            out.append(pd.DataFrame({"_qid": own[query], "_rid": ids[row], "_d": d[query, row], "_y": labels[row]}))
    return pd.concat(out)


def _compared(asked: DataFrame, known: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """(_qid, _rid, _d, _y): the nearest rows of each query in each cell that it is asked in; many queries of a cell are dealt over tasks."""
    tasks = asked.groupBy("_node").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("_tasks"))
    dealt = asked.join(tasks, "_node").select("_node", F.pmod(F.hash("_qid"), "_tasks").alias("_task"), "_qid", "_qv", "_bound")
    copied = known.join(tasks, "_node").select(F.col("_node").alias("_cell"), F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1)).alias("_part"), "_rid", "_v", "_y")
    kinds = {f.name: f.dataType.simpleString() for f in [*asked.schema, *known.schema]}
    return dealt.groupBy("_node", "_task").cogroup(copied.groupBy("_cell", "_part")).applyInPandas(
        lambda a, b: nearest_rows(a, b, k, exclude_self), f"_qid {kinds['_qid']}, _rid {kinds['_rid']}, _d double, _y double")


def _box_distance(width: int, rest: bool, farthest: bool = False) -> Column:
    """A distance that no point of the box is nearer (or farther) than; with ``rest`` the last number is a length, not a place."""
    near = "greatest(_lo[{i}] - _qp[{i}], _qp[{i}] - _hi[{i}], 0D)"
    far = ["greatest(abs(_qp[{i}] - _lo[{i}]), abs(_hi[{i}] - _qp[{i}]))"] * (width - rest) + ["(_qp[{i}] + _hi[{i}])"] * rest
    return F.expr(f"sqrt({' + '.join(f'power({g.format(i=i)}, 2)' for i, g in enumerate(far if farthest else [near] * width))})")


def _places(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_v`` cut down to the place along the ``AXES`` directions in which training rows vary most, and the length of the rest."""
    vectors = rows.where("_train").select(array_to_vector("_v").alias("v"))
    stats = vectors.select(Summarizer.metrics("mean", "count").summary(F.col("v")).alias("s")).first().s
    means = stats["mean"].toArray()
    axes = np.linalg.eigh(covariance(vectors, means, np.ones(len(means)), stats["count"]))[1][:, -AXES:]

    def place(v):
        x = np.stack(v) - means if len(v) else np.zeros((0, len(means)))
        along = x @ axes
        return pd.Series(list(np.column_stack([along, np.linalg.norm(x - along @ axes.T, axis=1)])))

    place.__annotations__ = {"v": pd.Series, "return": pd.Series}
    return rows.withColumn("_v", F.pandas_udf(place, "array<double>")("_v"))


def _boxes(rows: DataFrame, width: int, size: int) -> DataFrame:
    """(_node, _parent, _n, _lo, _hi, _axis) of every cell's training rows; the axis to cut is null if it stays whole."""
    v = [F.col("_v")[i] for i in range(width)]
    found = rows.where("_train").groupBy("_node", "_parent").agg(
        F.count(F.lit(1)).alias("_n"), F.array(*map(F.min, v)).alias("_lo"), F.array(*map(F.max, v)).alias("_hi"),
        F.array(*(F.when(F.max(x) > F.min(x), F.var_pop(x)).otherwise(F.lit(-1.0)) for x in v)).alias("_spread"))
    widest = F.expr("CAST(array_position(_spread, array_max(_spread)) - 1 AS int)")
    return found.withColumn("_axis", F.when((F.col("_n") > size) & (F.col("_lo") != F.col("_hi")), widest)).drop("_spread")


def _cut(rows: DataFrame, boxes: DataFrame) -> DataFrame:
    """The rows of the cells that have an axis, each in its part of the cell."""
    inner = boxes.where("_axis IS NOT NULL").select("_node", "_axis", F.expr("_lo[_axis]").alias("_least"), F.expr("_hi[_axis]").alias("_most"))
    placed = rows.join(inner, "_node").withColumn("_x", F.expr("_v[_axis]"))
    edges = placed.where("_train").groupBy("_node").agg(
        F.percentile_approx("_x", [i / PARTS for i in range(1, PARTS)]).alias("_edges"))
    # Every part must hold a row, so no edge is the greatest value.
    part = F.expr("""size(filter(CASE WHEN exists(_edges, e -> e < _most) THEN array_distinct(filter(_edges, e -> e < _most))
                                      ELSE array(_least) END, e -> _x > e))""")
    return placed.join(edges, "_node").select(
        *[c for c in rows.columns if c not in ("_node", "_parent")], F.col("_node").alias("_parent"), F.concat_ws(".", "_node", part).alias("_node"))


def cells(rows: DataFrame, width: int, size: int) -> tuple[DataFrame, list[DataFrame]]:
    """The rows with their final cell (``_node``), and the boxes of each level of cuts.

    Only cells of equal training rows hold more than ``size`` of them.
    """
    levels, done = [], []
    while True:
        boxes = reliable_checkpoint(_boxes(rows, width, size))
        levels.append(boxes)
        done.append(rows.join(boxes.where("_axis IS NULL").select("_node"), "_node", "left_semi").drop("_parent"))
        if boxes.where("_axis IS NOT NULL").isEmpty():
            return reduce(DataFrame.unionByName, done), levels
        rows = reliable_checkpoint(_cut(rows, boxes))


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("_qid").orderBy("_d", "_rid")
    return pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def knn_pairs(train: DataFrame, test: DataFrame, features: list[str], query_id: str, k: int = 10,
              train_id: str | None = None, exclude_self: bool = False, rows_per_cell: int = 3000) -> DataFrame:
    """The ``k`` nearest training rows of every test row: (``query_id``, ``_rid``,
    ``_d``, ``_y``) with ``_y`` the training row's label if ``train`` has a
    ``_label`` column. With ``exclude_self`` (a table searched against itself,
    ``train_id`` naming the shared id) a row is not its own neighbour."""
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in features])
    label = F.col("_label").cast("double") if "_label" in train.columns else F.lit(None).cast("double")
    rid = F.col(train_id) if train_id else F.monotonically_increasing_id()
    known = reliable_checkpoint(train.select(F.lit(True).alias("_train"), rid.alias("_id"), vec.alias("_v"), label.alias("_y")))
    copies = Window.partitionBy("_v").orderBy("_id")
    known = known.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    asked = test.select(F.lit(False).alias("_train"), F.col(query_id).alias("_id"), vec.alias("_v"), F.lit(None).cast("double").alias("_y"))
    rows, rest = known.unionByName(asked).withColumn("_w", F.col("_v")), len(features) > AXES + 1 and not known.isEmpty()
    rows = reliable_checkpoint((_places(rows) if rest else rows).withColumns({"_parent": F.lit(None).cast("string"), "_node": F.lit("0")}))
    width = AXES + 1 if rest else len(features)
    placed, levels = cells(rows, width, rows_per_cell)
    known = placed.where("_train").select("_node", F.col("_id").alias("_rid"), F.col("_w").alias("_v"), "_y")
    asked = placed.where("NOT _train").select("_node", F.col("_id").alias("_qid"), F.col("_w").alias("_qv"), F.col("_v").alias("_qp"))

    best = _compared(asked.withColumn("_bound", F.lit(float("inf"))), known, k, exclude_self)
    if len(levels) > 1:
        bound = best.groupBy("_qid").agg(F.when(F.count(F.lit(1)) >= k, F.max("_d")).alias("_bound"))
        # Places are rounded, so the bound is a little wider than the distance.
        slack = F.expr("1e-9D * (1 + _bound + array_max(transform(_qv, x -> abs(x))))")
        search = asked.drop("_node").join(bound, "_qid", "left").select(
            "_qid", "_qv", "_qp", F.coalesce(F.col("_bound") + slack, F.lit(float("inf"))).alias("_bound"), F.lit(None).cast("string").alias("_at"))
        reached = []
        for boxes in levels:
            # A box of more than k rows bounds the distance too, which counts where the own cell held too few.
            far = F.when(F.col("_n") > k, _box_distance(width, rest, farthest=True) * (1 + 1e-9)).otherwise(F.lit(float("inf")))
            search = (search.join(boxes, F.col("_at").eqNullSafe(F.col("_parent")))
                      .where(_box_distance(width, rest) <= F.col("_bound"))
                      .withColumn("_bound", F.least("_bound", far)))
            reached.append(search.where("_axis IS NULL").select("_qid", "_qv", "_bound", "_node"))
            search = search.where("_axis IS NOT NULL").select("_qid", "_qv", "_qp", "_bound", F.col("_node").alias("_at"))
        best = _nearest(_compared(reliable_checkpoint(reduce(DataFrame.unionByName, reached)), known, k, exclude_self), k)
    return best.select(F.col("_qid").alias(query_id), "_rid", "_d", "_y")


def knn_mean(train: DataFrame, test: DataFrame, features: list[str], label: str, query_id: str,
             k: int = 10, rows_per_cell: int = 3000) -> DataFrame:
    """Mean ``label`` of each test row's ``k`` nearest training rows (Euclidean
    over ``features``; nulls count as -1). Returns ``query_id`` and ``prediction``."""
    pairs = knn_pairs(train.withColumn("_label", F.col(label)), test, features, query_id, k,
                      rows_per_cell=rows_per_cell)
    return pairs.groupBy(query_id).agg(F.avg("_y").alias("prediction"))


def local_outlier_factor(train: DataFrame, rows: DataFrame, features: list[str], train_id: str,
                         row_id: str, k: int = 20) -> DataFrame:
    """Local outlier factor of each of ``rows`` against ``train`` (Breunig et al.,
    2000): the mean local reachability density of its k nearest training rows
    over its own. Returns ``row_id`` and ``lof``."""
    eps = 1e-10
    own = knn_pairs(train, train, features, train_id, k, train_id=train_id, exclude_self=True)
    kdist = own.groupBy(F.col(train_id).alias("_rid")).agg(F.max("_d").alias("_kd"))
    reach = own.join(kdist, "_rid").withColumn("_reach", F.greatest("_kd", "_d"))
    lrd_train = reach.groupBy(F.col(train_id).alias("_rid")).agg(
        (1 / (F.avg("_reach") + eps)).alias("_lrd_o"))
    # A scored row that is also a training row is not its own neighbour.
    pairs = knn_pairs(train, rows, features, row_id, k, train_id=train_id, exclude_self=True)
    scored = pairs.join(kdist, "_rid").join(lrd_train, "_rid").withColumn("_reach", F.greatest("_kd", "_d"))
    return scored.groupBy(row_id).agg(
        (F.avg("_lrd_o") * (F.avg("_reach") + eps)).alias("lof"))
