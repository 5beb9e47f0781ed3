"""Cross-validated gradient boosting in small steps that can stop and go on.

Every round fits one MLlib regression tree to each fold's model, so that a run
may have thousands of rounds. A model's output so far, its margin, is a column
of its table. After each block of rounds the tables are written anew and the
AUC of every round is kept beside them: boosting ends when held-out rows no
longer gain, and a job that was stopped goes on after its last whole block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.models import auc_by, rounds_until_stop
from tidemark.sources.publish import is_committed


@dataclass(frozen=True)
class BoostingSettings:
    """``row_share`` of the rows and ``feature_share`` of the features are drawn anew for each tree; ``block`` rounds are kept at once."""

    rate: float = 0.005
    depth: int = 5
    row_share: float = 0.7
    feature_share: float = 0.2
    bins: int = 32
    block: int = 10
    seed: int = 1


def boost(rows: DataFrame, first: int, last: int, s: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Add ``margins``, the margin after each round from ``first`` to ``last``, and carry ``margin`` on to the last.

    ``rows`` has ``key``, ``held_out``, ``label``, ``features`` and ``margin``.
    A tree is fitted to the steps that Newton's method takes for the logistic
    loss, weighted by its curvature. What a round draws depends on its number
    and the keys alone, so a round is the same in whatever run it happens.
    """
    some = rows.select("features").first()
    if some is None:
        return rows.withColumn("margins", F.array().cast("array<double>"))
    width, rows = len(some.features), rows.withColumn("margins", F.array().cast("array<double>"))
    for turn in range(first, last + 1):
        drawn = np.random.default_rng([s.seed, turn]).permutation(width)[:max(1, round(s.feature_share * width))]
        narrow = VectorSlicer(inputCol="features", outputCol="drawn", indices=sorted(map(int, drawn))).transform(rows)
        chance = 1 / (1 + F.exp(-F.col("margin")))
        curvature = F.greatest(chance * (1 - chance), F.lit(1e-6))
        sampled = F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(1000)) < round(1000 * s.row_share)
        steps = narrow.where(~F.col("held_out") & sampled).select(
            "drawn", ((F.col("label") - chance) / curvature).alias("target"), curvature.alias("weight"))
        tree = DecisionTreeRegressor(featuresCol="drawn", labelCol="target", weightCol="weight", predictionCol="step",
                                     maxDepth=s.depth, maxBins=s.bins, minInstancesPerNode=5, seed=s.seed).fit(steps)
        margin = F.col("margin") + s.rate * F.col("step")
        rows = tree.transform(narrow).withColumn("margin", margin).withColumn(
            "margins", F.concat("margins", F.array("margin"))).drop("drawn", "step")
    return rows


def round_scores(margins: DataFrame, first: int) -> DataFrame:
    """Mean AUC over the models for each round: of the rows they learn from and of those held out, with its population deviation."""
    each = margins.select("model", "held_out", "label", F.posexplode("margins").alias("step", "margin"))
    auc = auc_by(each.withColumn("round", F.col("step") + first), ["model", "held_out", "round"], "margin", "label")
    held_out = F.when(F.col("held_out"), F.col("auc"))
    return auc.groupBy("round").agg(F.avg(F.when(~F.col("held_out"), F.col("auc"))).alias("train_auc_mean"),
                                    F.avg(held_out).alias("test_auc_mean"), F.stddev_pop(held_out).alias("test_auc_std"))


def _is_over(means: list[float | None], patience: int) -> bool:
    """Whether early stopping ends at one of these rounds."""
    return bool(means) and rounds_until_stop([*means, None], patience) <= len(means)


def boost_until_no_better(spark: SparkSession, rows_of: Callable[[int], DataFrame], models: int, folder: str, rounds: int, patience: int,
                          s: BoostingSettings = BoostingSettings()) -> DataFrame:
    """``round`` from 1, ``train_auc_mean``, ``test_auc_mean`` and ``test_auc_std`` up to where boosting ends.

    ``rows_of(m)`` gives the rows of model ``m``: ``key``, ``held_out``, ``label``
    and ``features``; it is called only for a new ``folder``. Boosting ends after
    ``rounds`` rounds, or ``patience`` rounds after the first best mean AUC of
    held-out rows. Called again with the same folder, it goes on after the last
    whole block there, up to another number of rounds if asked to.
    """
    at = lambda what, done: f"{folder.rstrip('/')}/{what}/rounds={done}"
    table = lambda m, done: at(f"model-{m}", done)
    for m in range(models):
        if not is_committed(spark, table(m, 0)):
            rows_of(m).select("key", "held_out", "label", "features", F.lit(0.0).alias("margin")).write.mode("overwrite").parquet(table(m, 0))
    done, means, parts = 0, [], []
    while done < rounds and not _is_over(means, patience):
        end = min(done + s.block, rounds)

        def run(m: int) -> None:
            if not is_committed(spark, table(m, end)):
                rows = spark.read.parquet(table(m, done)).drop("margins").persist()
                boost(rows, done + 1, end, s).write.mode("overwrite").parquet(table(m, end))
                rows.unpersist()

        if not is_committed(spark, at("scores", end)):
            # the models' small jobs run side by side
            with ThreadPool(models) as pool:
                pool.map(inheritable_thread_target(spark)(run), range(models))
            margins = [spark.read.parquet(table(m, end)).select(F.lit(m).alias("model"), "held_out", "label", "margins") for m in range(models)]
            every = margins[0]
            for other in margins[1:]:
                every = every.union(other)
            round_scores(every, done + 1).coalesce(1).write.mode("overwrite").parquet(at("scores", end))
        parts.append(at("scores", end))
        means += [r.test_auc_mean for r in spark.read.parquet(parts[-1]).orderBy("round").collect()]
        done = end
    return spark.read.parquet(*parts).where(F.col("round") <= rounds_until_stop(means, patience))
