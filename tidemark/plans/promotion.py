"""Promotion prediction job: fill, split, train, evaluate, threshold and export.

Labelled employees are split by a hash of their id into train (63%),
evaluation (27%) and validation (10%). A boosted-tree classifier learns on
train, with evaluation rows deciding when boosting stops; validation rows
are only measured. Age, length of service and training score are numeric;
every other column is categorical. Its values are numbered on the training
rows, or, where there are too many for a tree to sort, replaced by how often
training rows with that value are promoted, without the row's own fold.
"""

from __future__ import annotations

import logging

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import fold_of
from tidemark.operators import encoding as enc
from tidemark.operators import models as mdl
from tidemark.session import job_dir
from tidemark.sources.csv import read_csv, write_csv
from tidemark.sources.publish import publish, read_published
from tidemark.sources.tables import read_table

LOG = logging.getLogger("tidemark")
ID, LABEL = "employee_id", "is_promoted"
NUMERIC = ("age", "length_of_service", "avg_training_score")
CATEGORICAL = (
    "department", "region", "education", "gender", "recruitment_channel",
    "no_of_trainings", "previous_year_rating", "kpis_met_80", "awards_won",
)
# Probability thresholds for a positive label: evaluation, validation and export.
EVALUATION_THRESHOLD, VALIDATION_THRESHOLD, EXPORT_THRESHOLD = 0.26, 0.291, 0.296

#: Categories with more values than this are replaced by their promotion rate.
MANY_VALUES = 60
#: Rows at the overall rate that are added to each value's own, so that rare values stay near it.
RATE_PRIOR = 20
RATE_FOLDS = 5

GBT_PARAMS = dict(maxIter=60, stepSize=0.1, maxDepth=5, maxBins=64, subsamplingRate=0.8, seed=123)


def prepare(df: DataFrame) -> DataFrame:
    """Fill gaps (education ``unknown``, rating 0), type numeric and categorical columns."""
    out = df.na.fill({"education": "unknown", "previous_year_rating": 0})
    out = mdl.numeric_features(out, NUMERIC)
    return out.withColumns({f"{c}_cat": F.col(c).cast("string") for c in CATEGORICAL})


def feature_names() -> list[str]:
    return [*NUMERIC, *CATEGORICAL]


def wide_categories(train: DataFrame) -> list[str]:
    counts = train.agg(*[F.count_distinct(f"{c}_cat").alias(c) for c in CATEGORICAL]).first()
    return [c for c in CATEGORICAL if counts[c] > MANY_VALUES]


def with_rates(rows: DataFrame, train: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_idx``, the promotion rate of training rows with the same value, for each of ``columns``.

    A training row's own fold is left out, so its label is never part of its
    features. Values without such rows get the overall rate.
    """
    if not columns:
        return rows
    overall = train.agg(F.avg(LABEL)).first()[0] or 0.0
    learns = F.coalesce(F.col("split") == "train", F.lit(False)) if "split" in rows.columns else F.lit(False)
    rows = rows.withColumn("_fold", F.when(learns, fold_of("rates", ID, RATE_FOLDS)).otherwise(-1))
    for c in columns:
        counts = train.groupBy(F.col(f"{c}_cat").alias("_value"), fold_of("rates", ID, RATE_FOLDS).alias("_in")).agg(
            F.sum(LABEL).alias("_hits"), F.count(LABEL).alias("_rows"))
        folds = F.explode(F.array(*map(F.lit, range(-1, RATE_FOLDS)))).alias("_without")
        left = lambda of: F.sum(F.when(F.col("_in") != F.col("_without"), F.col(of)).otherwise(0))
        rates = counts.select("*", folds).groupBy("_value", "_without").agg(
            ((left("_hits") + RATE_PRIOR * overall) / (left("_rows") + RATE_PRIOR)).alias("_rate"))
        rows = rows.join(rates, (F.col(f"{c}_cat") == F.col("_value")) & (F.col("_fold") == F.col("_without")), "left").withColumn(
            f"{c}_idx", F.coalesce("_rate", F.lit(overall))).drop("_value", "_without", "_rate")
    return rows.drop("_fold")


def encoders(wide: Sequence[str] = ()) -> Pipeline:
    """Turns prepared rows into feature vectors; fitted on the training split only. ``wide`` categories have their rates already."""
    indexers = [
        StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL if c not in wide
    ]
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_idx" for c in CATEGORICAL]], outputCol="features")
    return Pipeline(stages=[*indexers, assembler])


@dataclass
class PromotionFit:
    model: PipelineModel
    labelled: DataFrame
    unlabelled: DataFrame
    cached: DataFrame | None = None
    losses: list[float] = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached training rows once results are written or collected."""
        if self.cached is not None:
            self.cached.unpersist()


def fit_split(labelled: DataFrame) -> tuple[PipelineModel, Callable[[DataFrame], DataFrame], list[float]]:
    """Fit on ``train``, keep as many rounds as suit ``evaluation`` best.

    All rounds are run once, and the trees up to the round with the least loss
    on the evaluation split are kept. Returns the model, a function that adds
    ``prob`` to prepared rows, and the losses.
    """
    train = labelled.where(F.col("split") == "train")
    wide = wide_categories(train)
    encoded = encoders(wide).fit(with_rates(train, train, wide))
    gbt = GBTClassifier(labelCol=LABEL, featuresCol="features", **GBT_PARAMS)
    rated = with_rates(labelled, train, wide)
    rows = encoded.transform(rated.where(F.col("split") == "train")).select("features", LABEL).cache()
    model = gbt.fit(rows)
    rows.unpersist()
    losses = model.evaluateEachIteration(encoded.transform(rated.where(F.col("split") == "evaluation")))
    whole = PipelineModel([*encoded.stages, mdl.first_rounds(model, losses.index(min(losses)) + 1)])
    return whole, lambda rows: mdl.positive_probability(whole.transform(with_rates(rows, train, wide)), "prob"), losses


def fit(spark: SparkSession, base_dir: str) -> PromotionFit:
    """Fit the model on the labelled employees; score them and the test rows."""
    labelled = enc.random_split(prepare(read_table(spark, base_dir, "employees")), ID).cache()
    model, score, losses = fit_split(labelled)
    return PromotionFit(model, score(labelled), score(prepare(read_table(spark, base_dir, "employees_test"))), labelled, losses)


def holdout_metrics(spark: SparkSession, fitted: PromotionFit) -> DataFrame:
    rows = []
    for name, thr in (("evaluation", EVALUATION_THRESHOLD), ("validation", VALIDATION_THRESHOLD)):
        part = fitted.labelled.where(F.col("split") == name).select("prob", LABEL)
        n, pos, f1 = mdl.f1_at(part, "prob", LABEL, thr)
        rows.append((name, thr, n, pos, mdl.auc(part, "prob", LABEL), f1))
    return spark.createDataFrame(
        rows, "holdout string, threshold double, rows bigint, positives bigint, auc double, f1 double"
    )


def promotion_labels_job(spark: SparkSession, base_dir: str, output: str) -> tuple[str, DataFrame]:
    """Train, report hold-out AUC and F1, and write (employee_id, is_promoted) as CSV."""
    fitted = fit(spark, base_dir)
    metrics = holdout_metrics(spark, fitted)
    for r in metrics.collect():
        LOG.info("promotion %s: threshold %s, AUC %s, F1 %s", r.holdout, r.threshold, r.auc, r.f1)
    labels = fitted.unlabelled.select(ID, mdl.threshold_label("prob", EXPORT_THRESHOLD).alias(LABEL))
    folder = write_csv(labels, output)
    fitted.release()
    return folder, metrics


LABELS_SCHEMA = T.StructType([T.StructField(ID, T.LongType()), T.StructField(LABEL, T.IntegerType())])


def promotion_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 0/1 promotion label for every unlabelled employee."""
    folder, _ = promotion_labels_job(spark, base_dir, job_dir(spark, "promotion_labels"))
    return read_csv(spark, folder, LABELS_SCHEMA)


def promotion_holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC and F1 on the evaluation and validation hold-outs."""
    fitted = fit(spark, base_dir)
    metrics = holdout_metrics(spark, fitted)
    fitted.release()
    return metrics


def promotion_feature_ranking(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """Features by importance with cumulative importance: the top ``top`` with positive importance."""
    fitted = fit(spark, base_dir)
    fitted.release()
    ranked = mdl.feature_importances(spark, fitted.model.stages[-1], feature_names())
    return ranked.where(F.col("importance") > 0).orderBy("rank").limit(top)


#: Columns whose values are audited as groups of employees, and the folds that are scored in turn.
AUDITED = ("department", "region", "education", "gender", "recruitment_channel")
AUDIT_FOLDS = 5


def group_audit(scored: DataFrame, columns: Sequence[str] = AUDITED, threshold: float = EXPORT_THRESHOLD) -> DataFrame:
    """Per value of each column, how often ``prob`` finds the promoted and how often it labels others."""
    groups = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    promoted, labelled = F.col(LABEL) == 1, F.col("prob") > threshold
    counts = scored.select(groups.alias("of"), promoted.alias("p"), labelled.alias("l")).groupBy("of.column_name", "of.value").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if("p").alias("promoted"),
        F.count_if("l").alias("labelled"), F.count_if(F.col("p") & F.col("l")).alias("hits"))
    return counts.withColumns({
        "hit_rate": F.try_divide(F.col("hits").cast("double"), "promoted"),
        "false_rate": F.try_divide((F.col("labelled") - F.col("hits")).cast("double"), F.col("employees") - F.col("promoted"))})


def promotion_group_audit_job(spark: SparkSession, base_dir: str, output: str) -> tuple[str, float | None]:
    """Audit the promotion model on employees that it never saw, and publish the result.

    Each fold is scored by a model fitted on the other folds, whose evaluation
    split also chooses the rounds. Returns the table's folder and the AUC over
    all employees.
    """
    employees = enc.hashed_folds(enc.random_split(prepare(read_table(spark, base_dir, "employees")), ID), ID, AUDIT_FOLDS).cache()
    scored = None
    for fold in range(AUDIT_FOLDS):
        _, score, _ = fit_split(employees.where(F.col("fold") != fold))
        held_out = score(employees.where(F.col("fold") == fold).drop("split")).select(ID, LABEL, *AUDITED, "prob").checkpoint()
        scored = held_out if scored is None else scored.unionByName(held_out)
    auc = mdl.auc(scored, "prob", LABEL)
    LOG.info("promotion audit: AUC %s over all employees", auc)
    folder = publish(group_audit(scored), output)
    employees.unpersist()
    return folder, auc


def promotion_group_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group of employees, how often the promotion model finds those promoted and labels others."""
    output = job_dir(spark, "promotion_group_audit")
    promotion_group_audit_job(spark, base_dir, output)
    return read_published(spark, output)
