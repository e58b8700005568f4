"""Model pipelines: fitted encoder steps in front of an MLlib regressor.

A :class:`ModelSpec` lists the encoders to fit (each refitted on every training
fold, so nothing leaks from the test season), the numeric columns passed
through, and the regressor. ``spec.fit(train)`` returns a :class:`FittedModel`
that scores any rows and saves and loads itself: encoder lookups as Parquet,
the assembler and regressor as an MLlib ``PipelineModel``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators import encoders as E
from vinecast.operators import fitted_inputs as I
from vinecast.operators.boosting import Boosting
from vinecast.operators.forest import Forest
from vinecast.session import reliable_checkpoint, run_concurrently

FILL = -1.0
#: Training rows for each task of a fit. Every task keeps and sends the statistics of every
#: tree node, so more tasks than the rows need cost more than they save.
ROWS_PER_TASK = 20_000


def fit_tree_input(fit: DataFrame, column: str, depth: int = 10) -> I.ModelStep:
    """A regression tree's prediction of ``column`` as an input."""
    spec = replace(tree_spec(), regressor="tree", params={"max_depth": depth}, label=column)
    return I.ModelStep("model", column, "tree_pred", model=spec.fit(fit))


# Encoder name -> fitting function; recipes refer to encoders by these names.
ENCODERS: dict[str, Callable] = {
    "ordinal": E.fit_ordinal,
    "quantile_rank": E.fit_quantile_rank,
    "threshold": E.fit_threshold,
    "bins": E.fit_quantile_bins,
    "minmax": E.fit_minmax,
    "standard": E.fit_standard,
    "base_n": E.fit_base_n,
    "target": E.fit_target,
    "ordered_target": E.fit_ordered_target,
    "one_hot": E.fit_one_hot,
    "tree": fit_tree_input,
    "isolation": I.fit_isolation,
    "density": I.fit_density,
    "components": I.fit_array_components,
}
# Encoders that fit many columns in one pass.
FITTED_TOGETHER = {"ordinal": E.fit_ordinals, "minmax": E.fit_minmaxes}


@dataclass
class ModelSpec:
    """What to fit: ``encoders`` as (encoder name, column, options), pass-through
    numeric ``columns``, array columns with their lengths, and the regressor's name and parameters."""
    encoders: list[tuple[str, str, dict]] = field(default_factory=list)
    columns: list[str] = field(default_factory=list)
    regressor: str = "forest"
    params: dict = field(default_factory=dict)
    label: str = "produccion"
    weight: str | None = None
    arrays: dict[str, int] = field(default_factory=dict)

    def with_params(self, **params) -> "ModelSpec":
        return replace(self, params={**self.params, **params})

    def encoded(self, train: DataFrame, *others: DataFrame) -> tuple["ModelSpec", list[DataFrame]]:
        """Fit the encoders once, for many fits on the same rows: a recipe without
        encoders, and ``train`` and the ``others`` with their outputs."""
        steps = self._fit_encoders(train)
        inputs = _input_columns(steps, self.columns, self.arrays)
        arrays = {c.removesuffix("_vec"): int(kind.split(":")[1]) for c, kind in inputs if kind != "scalar"}
        spec = replace(self, encoders=[], columns=[c for c, kind in inputs if kind == "scalar"], arrays=arrays)
        return spec, [reliable_checkpoint(_apply(steps, df)) for df in (train, *others)]

    def fit(self, train: DataFrame) -> "FittedModel":
        steps = self._fit_encoders(train)
        encoded = _apply(steps, train)
        inputs = _input_columns(steps, self.columns, self.arrays)
        vec_cols = [INPUT_PREFIX + c for c, _ in inputs]
        keep = vec_cols + [self.label] + ([self.weight] if self.weight else [])
        assembled = _assemble_inputs(encoded, inputs).where(F.col(self.label).isNotNull()).select(*keep)
        # The regressor makes several passes over its input (split finding, then
        # one per tree level); keep the encoded rows instead of re-joining them.
        assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
        hints = [VectorSizeHint(inputCol=INPUT_PREFIX + c, size=int(kind.split(":")[1]), handleInvalid="error")
                 for c, kind in inputs if kind != "scalar"]
        assembler = VectorAssembler(inputCols=vec_cols, outputCol="features", handleInvalid="keep")
        try:
            packed = assembled.coalesce(max(1, -(-assembled.count() // ROWS_PER_TASK)))
            model = Pipeline(stages=[*hints, assembler, make_regressor(self.regressor, self.params, self.label,
                                                                self.weight)]).fit(packed)
        finally:
            assembled.unpersist()
        return FittedModel(steps, inputs, model, self.regressor)


    def _fit_encoders(self, train: DataFrame) -> list[E.FittedStep]:
        """Ranges come from all rows, everything else from those with a label."""
        rows = {name: train if name == "minmax" else train.where(F.col(self.label).isNotNull()) for name in ENCODERS}
        columns = {name: [c for n, c, opts in self.encoders if n == name and not opts] for name in FITTED_TOGETHER}
        alone = [(i, e) for i, e in enumerate(self.encoders) if e[1] not in columns.get(e[0], [])]
        tasks = [lambda n=n: FITTED_TOGETHER[n](rows[n], columns[n]) for n in columns if columns[n]]
        tasks += [lambda n=n, c=c, o=opts: [ENCODERS[n](rows[n], c, **o)] for _, (n, c, opts) in alone]
        fitted = [step for steps in run_concurrently(tasks) for step in steps]
        order = [i for n in columns for i, e in enumerate(self.encoders) if e[0] == n and e[1] in columns[n]]
        order += [i for i, _ in alone]
        return [step for _, step in sorted(zip(order, fitted), key=lambda pair: pair[0])]


def make_regressor(kind: str, params: dict, label: str, weight: str | None):
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": "prediction"}
    if weight:
        common["weightCol"] = weight
    if kind == "forest":
        return Forest(
            numTrees=params.get("trees", 200), minInstancesPerNode=params.get("min_leaf", 3),
            featureSubsetStrategy=params.get("max_features", "sqrt"),
            subsamplingRate=params.get("subsample", 1.0), seed=params.get("seed", 42),
            maxDepth=params.get("max_depth", 12), maxBins=params.get("max_bins", 32),
            cacheNodeIds=True, maxMemoryInMB=params.get("max_memory_mb", 256), **common)
    if kind == "tree":
        return DecisionTreeRegressor(maxDepth=params.get("max_depth", 30), minInstancesPerNode=1,
                                     maxBins=params.get("max_bins", 256), seed=params.get("seed", 42),
                                     **common)
    if kind == "boosting":
        return Boosting(maxIter=params.get("rounds", 500), maxDepth=params.get("depth", 4),
                        stepSize=params.get("learning_rate", 0.05), seed=params.get("seed", 42),
                        maxBins=params.get("max_bins", 64), lossType="squared", **common)
    if kind == "linear":
        return LinearRegression(regParam=params.get("reg", 0.0), elasticNetParam=0.0,
                                solver=params.get("solver", "normal"), **common)
    raise ValueError(f"unknown regressor {kind!r}")


def _apply(steps: list[E.FittedStep], df: DataFrame) -> DataFrame:
    for s in steps:
        df = s.transform(df)
    return df


def _input_columns(steps: list[E.FittedStep], columns: list[str], arrays: dict[str, int]) -> list[tuple[str, str]]:
    """(assembled column, kind) pairs: the steps' outputs, then the columns and arrays passed through."""
    out = []
    for s in steps:
        if s.kind in ("one_hot", "base_n", "components"):
            out.append((s.output + "_vec", f"array:{s.params['width' if s.kind == 'base_n' else 'size']}"))
        else:
            out.append((s.output, "scalar"))
    out += [(c, "scalar") for c in columns]
    out += [(f"{c}_vec", f"array:{size}") for c, size in arrays.items()]
    return out


INPUT_PREFIX = "_x_"


def _assemble_inputs(df: DataFrame, inputs: list[tuple[str, str]]) -> DataFrame:
    """Add the model's input columns (prefixed, so the row's own columns stay
    untouched): scalars as doubles with nulls as the fill value, arrays as vectors."""
    cols = {}
    for name, kind in inputs:
        if kind == "scalar":
            cols[INPUT_PREFIX + name] = F.coalesce(F.col(name).cast("double"), F.lit(FILL))
        else:
            src = name[: -len("_vec")]
            cols[INPUT_PREFIX + name] = array_to_vector(F.transform(F.col(src), lambda x: x.cast("double")))
    return df.withColumns(cols)


@dataclass
class FittedModel:
    steps: list[E.FittedStep]
    inputs: list[tuple[str, str]]
    model: PipelineModel
    regressor: str

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Score ``df``; adds ``output`` and keeps its columns."""
        base = df.columns
        scored = self.model.transform(_assemble_inputs(_apply(self.steps, df), self.inputs))
        return scored.select(*base, F.col("prediction").alias(output))

    def feature_names(self) -> list[str]:
        names = []
        for name, kind in self.inputs:
            if kind == "scalar":
                names.append(name)
            else:
                width = int(kind.split(":")[1])
                names += [f"{name[:-4]}_{i}" for i in range(width)]
        return names

    def importances(self) -> list[tuple[str, float]]:
        imp = self.model.stages[-1].featureImportances.toArray()
        return list(zip(self.feature_names(), [float(x) for x in imp]))

    def save(self, path: str) -> None:
        """Save to a new ``path``; ``meta`` comes last, so a model that has it is complete."""
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        for i, s in enumerate(self.steps):
            s.save(f"{path}/step_{i:02d}")
        self.model.write().save(f"{path}/pipeline")
        meta = {"inputs": self.inputs, "regressor": self.regressor, "steps": len(self.steps)}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first().value)
        steps = [I.load_step(spark, f"{path}/step_{i:02d}") for i in range(meta["steps"])]
        inputs = [tuple(x) for x in meta["inputs"]]
        return FittedModel(steps, inputs, PipelineModel.load(f"{path}/pipeline"), meta["regressor"])


# ---------------------------------------------------------------------------
# presets

CATEGORICAL = ["id_finca", "id_zona", "id_estacion", "variedad", "modo", "tipo", "color",
               "prod_shift1_gt_shift2"]


def final_forest(trees: int = 200, min_leaf: int = 3, seed: int = 42, **params) -> ModelSpec:
    """The forecast model: ordinal codes for the eight categoricals, quartile
    codes of zone and farm, mean-threshold flags of altitude and variety, five
    altitude bins, min-max scaled season, area and lag trends; no weather; a
    forest of ``trees`` trees with leaves of at least ``min_leaf`` rows and the
    square root of the inputs tried per split."""
    enc = [("ordinal", c, {}) for c in CATEGORICAL]
    enc += [("quantile_rank", "id_zona", {}), ("quantile_rank", "id_finca", {}),
            ("threshold", "altitud", {}), ("threshold", "variedad", {}),
            ("bins", "altitud", {"bins": 5})]
    enc += [("minmax", c, {}) for c in ["campana", "superficie", "prod_shift_max", "prod_shift_avg",
                                         "prod_est_mean_change"]]
    return ModelSpec(enc, [], "forest", {"trees": trees, "min_leaf": min_leaf, "seed": seed, **params})


def subsampled_forest_spec(seed: int = 42) -> ModelSpec:
    """Binary codes of farm and variety, smoothed zone mean, ordinal station and
    mode, two altitude bins, standardised area and lag trends; 200 trees on 80%
    of rows with leaves of at least 4."""
    enc = [("base_n", "id_finca", {}), ("base_n", "variedad", {}), ("target", "id_zona", {}),
           ("ordinal", "id_estacion", {}), ("ordinal", "modo", {}), ("bins", "altitud", {"bins": 2})]
    enc += [("standard", c, {}) for c in ["superficie", "prod_shift_max", "prod_shift_change", "prod_shift_avg"]]
    return ModelSpec(enc, [], "forest", {"trees": 200, "min_leaf": 4, "subsample": 0.8, "seed": seed})


def boosted_spec(numeric: list[str], rounds: int = 500, depth: int = 4, learning_rate: float = 0.05) -> ModelSpec:
    """Ordered target codes of the eight categoricals plus the numeric panel
    features, into gradient-boosted trees."""
    enc = [("ordered_target", c, {}) for c in CATEGORICAL]
    return ModelSpec(enc, numeric, "boosting", {"rounds": rounds, "depth": depth, "learning_rate": learning_rate})


def tree_spec() -> ModelSpec:
    """One-hot variety, mode, type and colour plus area and altitude, into one deep tree."""
    enc = [("one_hot", c, {}) for c in ["variedad", "modo", "tipo", "color"]]
    return ModelSpec(enc, ["superficie", "altitud"], "tree", {})
