"""Model inputs that are fitted themselves: a tree's prediction, outlier flags, principal components.

Each is a step of a recipe like any encoder, so it is refitted on every training
fold, and it is saved and loaded with the model that uses it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators import encoders as E
from vinecast.operators.components import fit_components, project
from vinecast.operators.isolation import fit_isolation_forest, isolation_scores
from vinecast.operators.neighbours import local_outlier_factor
from vinecast.session import reliable_checkpoint

OUTLIER_COLUMNS = ["superficie", "altitud", "prod_shift1", "prod_shift2", "prod_he_shift1"]


@dataclass
class ModelStep(E.FittedStep):
    """Adds the prediction of a fitted model."""

    model: object = None

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df, output=self.output)

    def save(self, path: str) -> None:
        self.model.save(f"{path}/model")
        super().save(path)


class IsolationStep(E.FittedStep):
    """Adds -1 for rows that isolation trees separate quickly, else 1."""

    def transform(self, df: DataFrame) -> DataFrame:
        return isolation_scores(df, self.params, score_col="_score", flag_col=self.output).drop("_score")


class DensityStep(E.FittedStep):
    """Adds -1 for rows in sparser places than their nearest training rows, else 1."""

    def transform(self, df: DataFrame) -> DataFrame:
        scales, names = self.params["scales"], [f"_z{i}" for i in range(len(self.params["scales"]))]
        rows = reliable_checkpoint(df.withColumn("_row_id", F.monotonically_increasing_id()))
        scaled = rows.select("_row_id", *[((F.col(c) - mean) / (spread or 1.0)).alias(n) for n, (c, mean, spread) in zip(names, scales)])
        factor = local_outlier_factor(self.table, scaled, names, "_train_id", "_row_id", k=self.params["k"])
        flag = F.when(F.col("lof") > self.params["threshold"], -1).otherwise(1)
        return rows.join(factor, "_row_id", "left").select(*df.columns, flag.alias(self.output))


class ComponentsStep(E.FittedStep):
    """Adds the scores of an array column on its principal components, 0 where it is null."""

    def transform(self, df: DataFrame) -> DataFrame:
        zeros = F.array_repeat(F.lit(0.0), self.params["size"])
        return project(df, self.column, self.table, self.output).withColumn(self.output, F.coalesce(self.output, zeros))


def fit_isolation(fit: DataFrame, column: str, trees: int = 100, seed: int = 42) -> IsolationStep:
    return IsolationStep("isolation", column, "iso_flag", fit_isolation_forest(fit, OUTLIER_COLUMNS, trees=trees, seed=seed))


def fit_density(fit: DataFrame, column: str, k: int = 20, threshold: float = 1.5) -> DensityStep:
    found = fit.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(OUTLIER_COLUMNS) for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    scales = [[c, found[f"m{i}"] or 0.0, found[f"s{i}"] or 0.0] for i, c in enumerate(OUTLIER_COLUMNS)]
    table = fit.select(F.monotonically_increasing_id().alias("_train_id"),
                       *[((F.col(c) - mean) / (spread or 1.0)).alias(f"_z{i}") for i, (c, mean, spread) in enumerate(scales)])
    return DensityStep("density", column, "lof_flag", {"scales": scales, "k": k, "threshold": threshold}, reliable_checkpoint(table))


def fit_array_components(fit: DataFrame, column: str, keep: float | int = 0.9, rows: DataFrame | None = None) -> ComponentsStep:
    """Fitted on ``rows`` where they are given, such as the table that ``fit`` was joined with."""
    table = reliable_checkpoint(fit_components(fit if rows is None else rows, column, keep))
    return ComponentsStep("components", column, f"{column}_scores", {"size": table.count()}, table)


def load_step(spark: SparkSession, path: str) -> E.FittedStep:
    """Any saved step, encoders included."""
    step = E.FittedStep.load(spark, path)
    if step.kind == "model":
        from vinecast.operators.models import FittedModel
        return ModelStep(**vars(step), model=FittedModel.load(spark, f"{path}/model"))
    kinds = {"isolation": IsolationStep, "density": DensityStep, "components": ComponentsStep}
    return kinds[step.kind](**vars(step)) if step.kind in kinds else step
