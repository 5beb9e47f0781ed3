"""Splits, folds, out-of-fold target encoders and feature crosses.

Folds and splits come from the portable hash of a row key, so they are
repeatable on any engine and any partitioning. Target encoders give a
training row its key's statistic over the other folds only, and a test row
the mean of the per-fold statistics, so no row ever sees its own label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.functions.hashing import fold_of, h

SPLIT_SALT = "123"


def random_split(df: DataFrame, key: str, salt: str = SPLIT_SALT, validation: int = 100, evaluation: int = 370) -> DataFrame:
    """``u = h(salt, key) mod 1000``; validation below ``validation``, evaluation below ``evaluation``."""
    u = F.pmod(h(salt, key), F.lit(1000)).cast("int")
    split = F.when(u < validation, "validation").when(u < evaluation, "evaluation").otherwise("train")
    return df.withColumns({"u": u, "split": split})


def hashed_folds(df: DataFrame, key: str, k: int, salt: str = "fold", name: str = "fold") -> DataFrame:
    return df.withColumn(name, fold_of(salt, key, k))


def stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 3, salt: str = "strat", name: str = "fold_strat", buckets: int = 4096
) -> DataFrame:
    """Fold = (rank of the row within its label, by hash then key) mod k.

    The rank is exact and global but computed without a single-partition
    window: rows are bucketed by the top bits of their hash, ranked inside
    (label, bucket), and offset by the counts of earlier buckets, which form
    a table of at most labels × ``buckets`` rows.
    """
    hv = h(salt, key)
    bucket = F.floor(hv * buckets / F.lit(2**32)).cast("int")
    keyed = df.withColumns({"__h": hv, "__b": bucket})
    local = F.row_number().over(Window.partitionBy(label, "__b").orderBy("__h", key)) - 1
    ranked = keyed.withColumn("__local", local)
    sizes = keyed.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__n")
    out = ranked.join(offsets, [label, "__b"], "left").withColumn(
        name, F.pmod(F.col("__off") + F.col("__local"), F.lit(k)).cast("int")
    )
    return out.drop("__h", "__b", "__local", "__off")


def _fold_grid(k: int) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("__f")


def oof_mean_encoding(
    train: DataFrame, test: DataFrame, keys: Sequence[str], target: str, out: str, k: int = 5, fold: str = "fold", id_col: str = "id"
) -> DataFrame:
    """Out-of-fold target mean by ``keys``.

    Sums and counts per (key, fold) are completed to all ``k`` folds; the
    statistic for fold f is (total − fold f) ÷ (count − count in fold f). A
    training row takes its own fold's statistic; a test row the mean of the
    k statistics, nulls skipped; an unseen key gives null.
    """
    keys = list(keys)
    per_fold = train.groupBy(*keys, fold).agg(
        F.sum(target).alias("__s"), F.count(target).alias("__n")
    )
    totals = per_fold.groupBy(*keys).agg(F.sum("__s").alias("__ts"), F.sum("__n").alias("__tn"))
    grid = totals.select(*keys, "__ts", "__tn", _fold_grid(k))
    stats = grid.join(
        per_fold.withColumnRenamed(fold, "__f"), [*keys, "__f"], "left"
    ).select(
        *keys,
        "__f",
        safe_div(F.col("__ts") - F.coalesce("__s", F.lit(0)), F.col("__tn") - F.coalesce("__n", F.lit(0))).alias("__stat"),
    )
    return _attach(train, test, stats, keys, out, fold, id_col)


def _attach(train: DataFrame, test: DataFrame, stats: DataFrame, keys: list[str], out, fold: str, id_col: str) -> DataFrame:
    """Join per-(key, fold) statistics to training rows and their fold means to test rows."""
    outs = [out] if isinstance(out, str) else list(out)
    stat_cols = ["__stat"] if isinstance(out, str) else [f"__stat{i}" for i in range(len(outs))]
    tr = train.select(id_col, *keys, fold).join(
        stats.withColumnRenamed("__f", fold), [*keys, fold], "left"
    ).select(
        id_col, F.lit("train").alias("split"), F.col(fold).cast("int").alias("fold"),
        *[F.col(s).alias(o) for s, o in zip(stat_cols, outs)],
    )
    means = stats.groupBy(*keys).agg(*[F.avg(s).alias(s) for s in stat_cols])
    te = test.select(id_col, *keys).join(means, keys, "left").select(
        id_col, F.lit("test").alias("split"), F.lit(None).cast("int").alias("fold"),
        *[F.col(s).alias(o) for s, o in zip(stat_cols, outs)],
    )
    return tr.unionByName(te)


def oof_quantile_encoding(
    train: DataFrame,
    test: DataFrame,
    key: str,
    target: str,
    quantiles: dict[str, float],
    k: int = 5,
    fold: str = "fold",
    id_col: str = "id",
) -> DataFrame:
    """Out-of-fold interpolated quantiles of ``target`` by ``key``.

    Each training row is counted in the k − 1 folds it does not belong to,
    and one grouped ``percentile`` per (key, fold) gives every quantile. The
    percentile buffer holds a count per distinct target value, so its size is
    bounded by the value domain, not by the rows of a group.
    """
    names = list(quantiles)
    expanded = train.where(F.col(target).isNotNull()).select(key, target, fold, _fold_grid(k)).where(
        F.col("__f") != F.col(fold)
    )
    agg = expanded.groupBy(key, "__f").agg(
        F.percentile(F.col(target).cast("double"), F.array(*[F.lit(quantiles[n]) for n in names])).alias("__q")
    )
    keys_all = train.select(key).distinct().select(key, _fold_grid(k))
    stats = keys_all.join(agg, [key, "__f"], "left").select(
        key, "__f", *[F.col("__q")[i].alias(f"__stat{i}") for i in range(len(names))]
    )
    return _attach(train, test, stats, [key], names, fold, id_col)


def indicator_crosses(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Ordered pairs of set one-hot indicators ``column=value`` per row, in long form.

    A row has at most ``len(columns)`` indicators, so it yields at most
    ``len(columns)²`` pairs whatever the data.
    """
    inds = F.filter(
        F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c))) for c in columns]),
        lambda x: x.isNotNull(),
    )
    one = df.select(id_col, inds.alias("__i"))
    return one.select(id_col, F.explode("__i").alias("feature_a"), "__i").select(
        id_col, "feature_a", F.explode("__i").alias("feature_b")
    )


def pairwise_arithmetic(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Product, sum, ratio and difference of every ordered pair of columns, long form."""
    pairs = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            (F.col(a).cast("double") * F.col(b).cast("double")).alias("product"),
            (F.col(a).cast("double") + F.col(b).cast("double")).alias("sum"),
            safe_div(F.col(a), F.col(b)).alias("ratio"),
            (F.col(a).cast("double") - F.col(b).cast("double")).alias("difference"),
        )
        for a in columns
        for b in columns
    ]
    return df.select(id_col, F.inline(F.array(*pairs)))
