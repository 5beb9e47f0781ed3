"""Table profiling: shapes, missing values, summaries, quantiles and chart data.

All statistics are computed with built-in aggregates in one or two passes.
Wide inputs are turned long with ``stack`` so that a single grouped aggregate
covers every column, and only bounded results (one row per column, bin or
group) ever leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import safe_div, whole_number

QUARTILES = (0.25, 0.5, 0.75)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def present(field: T.StructField) -> F.Column:
    """True where a column holds a value: not null and, for floats, not NaN."""
    c = F.col(field.name)
    if _is_float(field.dataType):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def column_presence(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, rows, non-missing values, column count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(present(f)).alias(f"__c{i}") for i, f in enumerate(fields)],
    )
    entries = ", ".join(
        f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', __c{i}" for i, f in enumerate(fields)
    )
    long = counts.selectExpr(
        "__rows",
        f"stack({len(fields)}, {entries}) as (column_name, position, data_type, non_missing)",
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("column_name"),
        F.col("position").cast("int"),
        F.col("data_type"),
        F.col("__rows").alias("row_count"),
        F.col("non_missing").cast("bigint"),
        F.lit(len(fields)).cast("int").alias("column_count"),
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of several tables, one row per (table, column)."""
    parts = [column_presence(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (null, or NaN in floats) per column of several tables."""
    prof = table_profile(tables)
    missing = F.col("row_count") - F.col("non_missing")
    return prof.select(
        "table_name",
        "column_name",
        missing.alias("missing"),
        (100 * safe_div(missing, "row_count")).alias("missing_pct"),
    )


def _long(df: DataFrame, columns: Sequence[str], value_type: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Stack ``columns`` into (column_name, value) rows, keeping ``keep`` columns."""
    entries = ", ".join(f"'{c}', cast(`{c}` as {value_type})" for c in columns)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(columns)}, {entries}) as (column_name, value)")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column."""
    long = _long(df, columns).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(*[F.lit(q) for q in QUARTILES])).alias("__q"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    joined = names.join(stats, "column_name", "left")
    return joined.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "stddev",
        "min",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        "max",
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values of every column."""
    cols = df.columns
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"__d{i}") for i, c in enumerate(cols)])
    entries = ", ".join(f"'{c}', __d{i}" for i, c in enumerate(cols))
    return row.selectExpr(f"stack({len(cols)}, {entries}) as (column_name, distinct_count)")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value of each column, with its share."""
    long = _long(df, columns, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("__total"))
    return counts.join(totals, "column_name").select(
        "column_name", "value", "count", (100 * safe_div("count", "__total")).alias("pct")
    )


def grouped_quartiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows, q1, median and q3 of ``value`` per non-null ``key``, interpolated."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile(value, F.array(*[F.lit(q) for q in QUARTILES])).alias("__q"),
        )
        .select(key, "orders", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    )


def approx_grouped_quartiles(df: DataFrame, key: str, value: str, rank_error: float = 0.01) -> DataFrame:
    """Quartiles from a bounded-memory sketch, for groups too large for exact ones.

    ``percentile_approx`` returns stored values whose rank is within
    ``rank_error × n`` of the exact rank; its accuracy parameter is
    ``1 / rank_error``, and partial sketches merge across partitions.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx(value, F.array(*[F.lit(q) for q in QUARTILES]), accuracy).alias("__q"),
        )
        .select(key, "orders", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    )


def _moments(df: DataFrame, columns: Sequence[str], count: str) -> DataFrame:
    """The sums behind ``correlation_matrix`` for rows that stand for ``count`` equal rows each.

    Values are taken from their mean first, so that large ones lose no digits.
    """
    means = df.agg(*[(F.sum(F.col(c) * F.col(count)) / F.sum(F.when(F.col(c).isNotNull(), F.col(count)))).alias(f"__m_{c}") for c in columns])
    sums, out = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = (F.when(both, F.col(c) - F.col(f"__m_{c}")) for c in (a, b))
            n, sx, sy, sxy, sxx, same = (f"__{s}_{i}_{j}" for s in ("n", "x", "y", "sxy", "sxx", "same"))
            w = F.col(count)
            sums += [F.coalesce(F.sum(F.when(both, w)), F.lit(0)).alias(n), F.sum(w * x).alias(sx), F.sum(w * y).alias(sy),
                     F.sum(w * x * y).alias(sxy), F.sum(w * x * x).alias(sxx), (F.min(x) == F.max(x)).alias(same)]
            out += [n, (F.col(sxy) - F.try_divide(F.col(sx) * F.col(sy), F.col(n))).alias(sxy),
                    F.when(F.col(same), 0.0).otherwise(F.col(sxx) - F.try_divide(F.col(sx) * F.col(sx), F.col(n))).alias(sxx),
                    F.when(F.col(f"__same_{j}_{i}"), 0.0).otherwise(
                        F.col(f"__sxx_{j}_{i}") - F.try_divide(F.col(sy) * F.col(sy), F.col(n))).alias(f"__syy_{i}_{j}")]
    return df.crossJoin(F.broadcast(means)).agg(*sums).select(*out)


def correlation_matrix(df: DataFrame, columns: Sequence[str], count: str | None = None) -> DataFrame:
    """Pearson r and pair count for every ordered pair, over rows where both are present.

    One aggregate computes all pairs; a constant variable or fewer than two
    rows gives null instead of an error. With ``count``, each row stands for
    that many equal rows.
    """
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1))).alias(f"__n_{i}_{j}"),
                F.regr_sxy(y, x).alias(f"__sxy_{i}_{j}"),
                F.regr_sxx(y, x).alias(f"__sxx_{i}_{j}"),
                F.regr_syy(y, x).alias(f"__syy_{i}_{j}"),
            ]
    row = _moments(df, columns, count) if count else df.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            r = (
                f"case when __n_{i}_{j} < 2 then null else "
                f"try_divide(__sxy_{i}_{j}, sqrt(__sxx_{i}_{j} * __syy_{i}_{j})) end"
            )
            entries.append(f"'{a}', '{b}', __n_{i}_{j}, {r}")
    k = len(entries)
    return row.selectExpr(f"stack({k}, {', '.join(entries)}) as (column_a, column_b, n, r)").select(
        "column_a", "column_b", F.col("n").cast("bigint"), F.col("r").cast("double")
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin holds max.

    A constant column gets a single bin. Empty bins are listed with count 0.
    Bounds come from one aggregate; counting is a grouped aggregate over
    (column, bin), joined to the bin list, which is bounded by columns × bins.
    """
    long = _long(df, columns).where(F.col("value").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    binned = long.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        F.when(F.col("hi") > F.col("lo"), F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins)))
        .otherwise(F.lit(1))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        "column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), nb)).alias("bin")
    )
    lower = F.when(F.col("hi") > F.col("lo"), F.col("lo") + (F.col("bin") - 1) * width).otherwise(F.col("lo"))
    upper = F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * width).otherwise(F.col("hi"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per non-null key plus one overall row.

    Rows are counted by key and value first. Everything else follows from these
    counts, so no later step sees more than the distinct values of each group,
    and a key that most rows share costs no more than the others.
    """
    v = F.col(value).cast("double").alias("v")
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("g"), v).agg(F.count(F.lit(1)).alias("c"))
    whole = F.struct(F.lit(None).cast(df.schema[key].dataType).alias("g"), F.lit(True).alias("overall"))
    own = F.struct("g", F.lit(False).alias("overall"))
    groups = F.when(F.col("g").isNull(), F.array(whole)).otherwise(F.array(own, whole))
    per = counts.select(F.explode(groups).alias("k"), "v", "c").groupBy("k", "v").agg(F.sum("c").alias("c"))
    quart = per.groupBy("k").agg(
        F.sum("c").alias("n"), F.percentile("v", F.array(*[F.lit(q) for q in QUARTILES]), F.col("c")).alias("q"))
    reach = 1.5 * (F.col("q")[2] - F.col("q")[0])
    fences = quart.select(F.col("k").alias("fk"), "n", "q", (F.col("q")[0] - reach).alias("low"), (F.col("q")[2] + reach).alias("high"))
    inside = F.col("v").between(F.col("low"), F.col("high"))
    return per.join(fences, F.col("k") == F.col("fk")).groupBy("k", "n", "q").agg(
        F.min(F.when(F.col("v") >= F.col("low"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("high"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("outliers"),
    ).select(
        F.col("k.g").alias(key), "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))],
        "lower_whisker", "upper_whisker", "outliers")


def group_mean_interval(df: DataFrame, key: str, measures: Sequence[str], z: float = 1.96) -> DataFrame:
    """Mean of each measure per non-null key with a normal interval of ``z`` deviations."""
    long = _long(df.where(F.col(key).isNotNull()), measures, keep=[key]).withColumnRenamed("column_name", "measure")
    stats = long.groupBy(key, "measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    half = F.when(F.col("n") >= 2, z * F.col("sd") / F.sqrt(F.col("n")))
    return stats.select(
        key, "measure", "n", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper")
    )


def crosstab_rate(df: DataFrame, row_key: str, col_key: str, levels: Sequence, names: Sequence[str], rate_name: str = "perc") -> DataFrame:
    """Counts of ``row_key`` by the given levels of ``col_key``, and the share of the last level.

    An empty cell is null; the share is 100 × last ÷ (first + last), null when
    either count is null.
    """
    counts = df.groupBy(row_key).pivot(col_key, list(levels)).agg(F.count(F.lit(1)))
    for lvl, name in zip(levels, names):
        counts = counts.withColumnRenamed(str(lvl), name)
    first, last = names[0], names[-1]
    counts = counts.select(
        row_key,
        *[F.when(F.col(n) > 0, F.col(n)).cast("bigint").alias(n) for n in names],
    )
    return counts.withColumn(rate_name, 100 * safe_div(F.col(last), F.col(first) + F.col(last)))


def whole_number_rating(df: DataFrame, column: str = "rating", alias: str = "rating_value") -> DataFrame:
    return df.withColumn(alias, whole_number(column))


def value_drift(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each column's values in ``test`` differ from those in ``train``.

    Both tables are counted by column and value before any comparison, so a
    value that most rows share is added up inside each task. Null is one more
    value. ``distance`` is half the sum of absolute differences between the
    values' shares; a table without rows has shares of 0.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        each = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
        return df.select(F.inline(F.array(*each)), F.lit(side).alias("side"))

    both = values(train, 0).unionByName(values(test, 1))
    counts = both.groupBy("column_name", "value").agg(F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))
    totals = counts.groupBy("column_name").agg(F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"))
    shares = counts.join(F.broadcast(totals), "column_name").select(  # one row for each column
        "*", *[F.coalesce(F.try_divide(x, f"rows_{x}"), F.lit(0.0)).alias(f"share_{x}") for x in ("a", "b")])
    missing = F.col("value").isNull()

    def total(rows: Column, side: str) -> Column:
        # whole rows are added up, so the share does not depend on their order
        return F.coalesce(F.try_divide(F.sum(F.when(rows, F.col(side)).otherwise(0)), F.max(f"rows_{side}")), F.lit(0.0))

    return shares.groupBy("column_name").agg(
        total(missing, "a").alias("train_null_share"), total(missing, "b").alias("test_null_share"),
        total(~missing & (F.col("a") == 0), "b").alias("unseen_share"),
        (F.sum(F.abs(F.col("share_a") - F.col("share_b"))) / 2).alias("distance"))
