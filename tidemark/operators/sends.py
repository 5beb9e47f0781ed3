"""Email-send operators: time features, funnel rates and history features.

Rates are built from one grouped aggregate over the send rows, which Spark
combines partially on each partition before shuffling on the key, so a
shared mailbox holding a tenth of all sends costs one partial row per
partition. History joins back to sends go through a shuffled join on the
user key; adaptive execution splits a skewed user partition on the send side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.functions.hashing import fold_of
from tidemark.functions.times import WEEKDAY_NAMES, parse_send_time, weekday_name

OFFICE_START, OFFICE_END = 10, 18


def with_send_ts(sends: DataFrame, source: str = "send_date", target: str = "send_ts") -> DataFrame:
    return sends.withColumn(target, parse_send_time(source))


def time_features(sends: DataFrame, ts: str = "send_ts") -> DataFrame:
    """Hour, month, office-hours flag, weekday name and seven weekday flags."""
    t = F.col(ts)
    hour = F.hour(t)
    day = weekday_name(t)
    cols = {
        "hour_var": hour.cast("int"),
        "month_var": F.month(t).cast("int"),
        "office_hours": F.when(t.isNotNull(), hour.between(OFFICE_START, OFFICE_END).cast("int")),
        "day_of_week": day,
    }
    for number, name in enumerate(WEEKDAY_NAMES):
        cols[name] = F.coalesce((F.weekday(t) == number).cast("int"), F.lit(0))
    return sends.withColumns(cols)


def funnel_aggregates() -> list[F.Column]:
    """sends (non-null opens), opens and clicks of a group of sends."""
    return [
        F.count("is_open").alias("sends"),
        F.coalesce(F.sum("is_open"), F.lit(0)).cast("bigint").alias("opens"),
        F.coalesce(F.sum("is_click"), F.lit(0)).cast("bigint").alias("clicks"),
    ]


def rate_columns(sends: Column | str, opens: Column | str, clicks: Column | str) -> dict[str, Column]:
    """Open, click and click-among-opens rate of counted sends."""
    opened = F.col(opens) if isinstance(opens, str) else opens
    return {
        "open_rate": safe_div(opens, sends),
        "click_rate": safe_div(clicks, sends),
        "click_if_open": F.when(opened == 0, F.lit(0.0)).otherwise(safe_div(clicks, opens)),
    }


def funnel_rates(df: DataFrame) -> DataFrame:
    """Add open, click and click-among-opens rates to sends/opens/clicks counts."""
    return df.withColumns(rate_columns("sends", "opens", "clicks"))


def user_funnel_rates(sends: DataFrame, key: str = "user_id") -> DataFrame:
    """Per-key sends, opens, clicks and their three rates."""
    return funnel_rates(sends.groupBy(key).agg(*funnel_aggregates()))


def channel_funnel_rates(sends: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The three rates per communication type; sends of unknown campaigns are left out.

    The campaign table is one row per campaign, so the join broadcasts it when
    its size, checked by the planner, is below the broadcast threshold.
    """
    typed = sends.join(campaigns.select("campaign_id", "communication_type"), "campaign_id")
    return user_funnel_rates(typed, key="communication_type")


def weekday_click_rate(sends: DataFrame, ts: str = "send_ts") -> DataFrame:
    """Clicks ÷ sends per weekday of sending; untimed sends are left out."""
    timed = sends.where(F.col(ts).isNotNull()).withColumn("day_of_week", weekday_name(ts))
    agg = timed.groupBy("day_of_week").agg(
        F.count("is_click").alias("sends"), F.coalesce(F.sum("is_click"), F.lit(0)).cast("bigint").alias("clicks")
    )
    return agg.withColumn("dow_click_rate", safe_div("clicks", "sends"))


def cold_start_rates(test_sends: DataFrame, user_rates: DataFrame) -> DataFrame:
    """Attach user rates to sends; unseen users get the mean of per-user rates.

    The three means are one aggregate row, read as literals, so no cross join
    is needed; ``new_user`` flags the filled rows.
    """
    rate_cols = ["open_rate", "click_rate", "click_if_open"]
    means = user_rates.agg(*[F.avg(c).alias(c) for c in rate_cols]).first()
    known = user_rates.select("user_id", F.lit(1).alias("__known"), *rate_cols)
    joined = test_sends.join(known, "user_id", "left")
    new = F.col("__known").isNull()
    return joined.select(
        "id",
        "user_id",
        new.cast("int").alias("new_user"),
        *[F.when(new, F.lit(means[c]).cast("double")).otherwise(F.col(c)).alias(c) for c in rate_cols],
    )


def other_fold_lookup(with_fold: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key and fold, the key's funnel rates over its rows in the other folds."""
    per_fold = with_fold.groupBy(key, "fold").agg(*funnel_aggregates())
    totals = per_fold.groupBy(key).agg(
        F.sum("sends").alias("t_sends"), F.sum("opens").alias("t_opens"), F.sum("clicks").alias("t_clicks")
    )
    other = per_fold.join(totals, key).select(
        key,
        "fold",
        (F.col("t_sends") - F.col("sends")).alias("sends"),
        (F.col("t_opens") - F.col("opens")).alias("opens"),
        (F.col("t_clicks") - F.col("clicks")).alias("clicks"),
    )
    return funnel_rates(other)


def other_fold_rates(sends: DataFrame, k: int = 5, salt: str = "fold", key: str = "user_id") -> DataFrame:
    """Per send, the key's funnel rates over its rows in the other folds.

    Counts are summed per (key, fold) and per key; a row's out-of-fold counts
    are the key's totals minus its own fold's, so its own label never enters
    its own value. Only the (key, fold) table is joined back.
    """
    with_fold = sends.withColumn("fold", fold_of(salt, "id", k))
    return with_fold.select("id", key, "fold").join(other_fold_lookup(with_fold, key), [key, "fold"], "left").select(
        "id", key, "fold", "sends", "open_rate", "click_rate", "click_if_open"
    )
