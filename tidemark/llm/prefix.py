"""Running totals over rows in a global order, computed by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import staged


def running_totals(rows: DataFrame, values: dict[str, str], order: list[str], within: list[str]) -> DataFrame:
    """Add, for each ``new: old`` in ``values``, the sum of ``old`` over all earlier rows.

    Rows are sorted by ``order`` inside each group of the columns ``within``.
    They are dealt to tasks by ranges, so that even a group with most of the
    rows is spread. Each range's total is summed first; the totals of the
    earlier ranges, a few numbers for each range, are added to the running
    sums inside it. Rows that are equal in ``order`` come in any order.
    """
    ranged = staged(rows.repartitionByRange(*within, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*within, "_range").agg(*[F.sum(old).alias(new) for new, old in values.items()])
    offsets = totals.select("_range", *[F.col(c).alias(f"_{c}") for c in within],
                            *[F.coalesce(F.sum(new).over(earlier), F.lit(0)).alias(f"_{new}") for new in values])
    inside = Window.partitionBy("_range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumns({new: F.coalesce(F.sum(old).over(inside), F.lit(0)) for new, old in values.items()})
    same = summed["_range"] == offsets["_range"]
    for c in within:
        same &= summed[c].eqNullSafe(offsets[f"_{c}"])
    return summed.join(offsets, same).select(
        *rows.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in values])
