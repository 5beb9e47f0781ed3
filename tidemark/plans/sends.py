"""Email-send jobs: ingest, time features, funnel rates and send profiles.

Labelled sends come from ``email_sends`` and unlabelled ones from
``email_sends_test``; both are read with declared schemas and exact repeats
are kept once. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import safe_div
from tidemark.functions.times import SEND_TS_SQL, WEEKDAY_NAMES, WEEKDAY_SQL, parse_send_time
from tidemark.operators import sends as ops
from tidemark.operators.profile import correlation_matrix
from tidemark.session import job_dir
from tidemark.sources.publish import publish, read_published
from tidemark.sources.tables import read_distinct, read_table

_TRAIN = "WITH s AS (SELECT DISTINCT * FROM email_sends)"
_BOTH = (
    "WITH s AS (SELECT DISTINCT * FROM email_sends), "
    "t AS (SELECT DISTINCT * FROM email_sends_test)"
)


def train_sends(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct labelled sends; with ``columns``, only those (and the id) are read."""
    return read_distinct(spark, base_dir, "email_sends", list(columns) if columns else None)


def test_sends(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct unlabelled sends; with ``columns``, only those (and the id) are read."""
    return read_distinct(spark, base_dir, "email_sends_test", list(columns) if columns else None)


def all_sends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both send tables stacked with a ``split`` tag; test rows have null labels."""
    tr = train_sends(spark, base_dir).withColumn("split", F.lit("train"))
    te = test_sends(spark, base_dir).withColumn("split", F.lit("test"))
    return tr.unionByName(te, allowMissingColumns=True)


# ---------------------------------------------------------------- ingest

SEND_COLUMNS = ["id", "user_id", "campaign_id", "send_ts", "is_open", "is_click", "split"]


def sends_ingest_job(spark: SparkSession, base_dir: str, output: str, quarantine: str) -> str:
    """Parse send times of both tables, quarantine unparseable rows, publish one send table.

    Parsing is deterministic, so the quarantine and the send table are two
    filtered scans of the same inputs.
    """
    raw = all_sends(spark, base_dir).withColumn("send_ts", parse_send_time("send_date"))
    bad = F.col("send_date").isNotNull() & F.col("send_ts").isNull()
    checked = raw.withColumn("reason", F.when(bad, F.lit("send_date fits no known format")))
    publish(checked.where(F.col("reason").isNotNull()).drop("send_ts"), quarantine)
    return publish(checked.where(F.col("reason").isNull()).select(*SEND_COLUMNS), output)


def sends_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed send table of both splits."""
    base = job_dir(spark, "sends_ingest")
    sends_ingest_job(spark, base_dir, f"{base}/sends", f"{base}/quarantine")
    return read_published(spark, f"{base}/sends")


SENDS_INGEST_SQL = f"""{_BOTH},
a AS (SELECT id, user_id, campaign_id, send_date, is_open, is_click, 'train' AS split FROM s
      UNION ALL SELECT id, user_id, campaign_id, send_date, NULL, NULL, 'test' FROM t),
p AS (SELECT *, {SEND_TS_SQL} AS send_ts FROM a)
SELECT id, user_id, campaign_id, send_ts, is_open, is_click, split FROM p
WHERE send_date IS NULL OR send_ts IS NOT NULL"""


# ---------------------------------------------------------------- time features

def send_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour, month, office hours and weekday flags of every send."""
    tr = read_table(spark, base_dir, "email_sends").select("id", "send_date")
    te = read_table(spark, base_dir, "email_sends_test").select("id", "send_date")
    sends = tr.unionByName(te).distinct().withColumn("send_ts", parse_send_time("send_date"))
    feats = ops.time_features(sends)
    return feats.select("id", "hour_var", "month_var", "office_hours", "day_of_week", *WEEKDAY_NAMES)


SEND_TIME_FEATURES_SQL = f"""WITH a AS (SELECT DISTINCT id, send_date FROM
      (SELECT id, send_date FROM email_sends UNION ALL SELECT id, send_date FROM email_sends_test)),
p AS (SELECT id, {SEND_TS_SQL} AS ts FROM a),
f AS (SELECT id, hour(ts)::INTEGER AS hour_var, month(ts)::INTEGER AS month_var,
             CASE WHEN ts IS NOT NULL THEN (hour(ts) BETWEEN 10 AND 18)::INTEGER END AS office_hours,
             {WEEKDAY_SQL.format(ts='ts')} AS day_of_week FROM p)
SELECT id, hour_var, month_var, office_hours, day_of_week,
""" + ",\n".join(f"       coalesce((day_of_week = '{n}')::INTEGER, 0) AS {n}" for n in WEEKDAY_NAMES) + "\nFROM f"


# ---------------------------------------------------------------- rates

def user_funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user open, click and click-among-opens rates."""
    return ops.user_funnel_rates(train_sends(spark, base_dir, "user_id", "is_open", "is_click"))


def response_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each user's rates with the opens and clicks of single sends.

    Shows how well history predicts a response. Every send counts once, so a
    user with many sends weighs more. Sends equal in all five variables are
    counted first, so the correlations are taken over different rows only.
    """
    columns = ["is_open", "is_click", "open_rate", "click_rate", "click_if_open"]
    sends = train_sends(spark, base_dir, "user_id", "is_open", "is_click").where(F.col("user_id").isNotNull())
    responses = sends.groupBy("user_id", "is_open", "is_click").agg(F.count(F.lit(1)).alias("n"))
    users = responses.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_open").isNotNull(), F.col("n"))), F.lit(0)).alias("sends"),
        *[F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0)).alias(name) for c, name in (("is_open", "opens"), ("is_click", "clicks"))],
        F.collect_list(F.struct("is_open", "is_click", "n")).alias("each"))
    rated = ops.funnel_rates(users).select("open_rate", "click_rate", "click_if_open", F.inline("each"))
    return correlation_matrix(rated.groupBy(*columns).agg(F.sum("n").alias("n")), columns, count="n")


_RATES = """sends::BIGINT AS sends, opens::BIGINT AS opens, clicks::BIGINT AS clicks,
       opens / nullif(sends, 0) AS open_rate, clicks / nullif(sends, 0) AS click_rate,
       CASE WHEN opens = 0 THEN 0.0 ELSE clicks / opens END AS click_if_open"""
_COUNTS = "count(is_open) AS sends, coalesce(sum(is_open), 0) AS opens, coalesce(sum(is_click), 0) AS clicks"

USER_FUNNEL_RATES_SQL = f"""{_TRAIN},
g AS (SELECT user_id, {_COUNTS} FROM s GROUP BY user_id)
SELECT user_id, {_RATES} FROM g"""


def channel_funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three rates per communication type."""
    return ops.channel_funnel_rates(
        train_sends(spark, base_dir, "campaign_id", "is_open", "is_click"), read_table(spark, base_dir, "campaigns")
    )


CHANNEL_FUNNEL_RATES_SQL = f"""{_TRAIN},
g AS (SELECT communication_type, {_COUNTS} FROM s JOIN campaigns c USING (campaign_id) GROUP BY communication_type)
SELECT communication_type, {_RATES} FROM g"""


def weekday_click_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click rate per weekday of sending."""
    return ops.weekday_click_rate(ops.with_send_ts(train_sends(spark, base_dir, "send_date", "is_click")))


WEEKDAY_CLICK_RATE_SQL = f"""{_TRAIN},
p AS (SELECT *, {SEND_TS_SQL} AS ts FROM s)
SELECT {WEEKDAY_SQL.format(ts='ts')} AS day_of_week, count(is_click)::BIGINT AS sends,
       coalesce(sum(is_click), 0)::BIGINT AS clicks, sum(is_click) / nullif(count(is_click), 0) AS dow_click_rate
FROM p WHERE ts IS NOT NULL GROUP BY 1"""


def cold_start_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled sends with their user's rates, unseen users filled with the mean."""
    rates = ops.user_funnel_rates(train_sends(spark, base_dir, "user_id", "is_open", "is_click"))
    return ops.cold_start_rates(test_sends(spark, base_dir, "user_id"), rates)


COLD_START_RATES_SQL = f"""{_BOTH},
g AS (SELECT user_id, {_COUNTS} FROM s GROUP BY user_id),
r AS (SELECT user_id, {_RATES} FROM g),
m AS (SELECT avg(open_rate) AS mo, avg(click_rate) AS mc, avg(click_if_open) AS mi FROM r)
SELECT t.id, t.user_id, (r.user_id IS NULL)::INTEGER AS new_user,
       CASE WHEN r.user_id IS NULL THEN m.mo ELSE r.open_rate END AS open_rate,
       CASE WHEN r.user_id IS NULL THEN m.mc ELSE r.click_rate END AS click_rate,
       CASE WHEN r.user_id IS NULL THEN m.mi ELSE r.click_if_open END AS click_if_open
FROM t LEFT JOIN r ON t.user_id = r.user_id CROSS JOIN m"""


def user_rates_oof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled send, its user's rates over the other four folds."""
    return ops.other_fold_rates(train_sends(spark, base_dir, "user_id", "is_open", "is_click"), k=5)


_H = "('0x' || substr(md5('fold:' || id), 1, 8))::BIGINT"
USER_RATES_OOF_SQL = f"""{_TRAIN},
f AS (SELECT *, ({_H} % 5)::INTEGER AS fold FROM s),
o AS (SELECT a.id, a.user_id, a.fold, count(b.is_open) AS sends, coalesce(sum(b.is_open), 0) AS opens,
             coalesce(sum(b.is_click), 0) AS clicks
      FROM f a LEFT JOIN f b ON a.user_id = b.user_id AND a.fold <> b.fold
      GROUP BY a.id, a.user_id, a.fold)
SELECT id, user_id, fold, sends::BIGINT AS sends, opens / nullif(sends, 0) AS open_rate,
       clicks / nullif(sends, 0) AS click_rate, CASE WHEN opens = 0 THEN 0.0 ELSE clicks / opens END AS click_if_open
FROM o"""


# ---------------------------------------------------------------- campaign and month profiles

def campaign_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: type, audience, opens, clicks, rates and unlabelled volume."""
    tr = train_sends(spark, base_dir, "user_id", "campaign_id", "is_open", "is_click").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("is_open"), F.lit(0)).cast("bigint").alias("opens"),
        F.coalesce(F.sum("is_click"), F.lit(0)).cast("bigint").alias("clicks"),
        F.count("is_open").alias("__opened_rows"),
    )
    te = test_sends(spark, base_dir, "user_id", "campaign_id").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("test_sends"), F.count_distinct("user_id").alias("test_users")
    )
    camp = read_table(spark, base_dir, "campaigns").select("campaign_id", "communication_type")
    joined = camp.join(tr, "campaign_id", "full").join(te, "campaign_id", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "campaign_id",
        "communication_type",
        F.coalesce("sends", zero).alias("sends"),
        F.coalesce("users", zero).alias("users"),
        F.coalesce("opens", zero).alias("opens"),
        F.coalesce("clicks", zero).alias("clicks"),
        safe_div("opens", "__opened_rows").alias("open_rate"),
        safe_div("clicks", "sends").alias("click_rate"),
        F.coalesce("test_sends", zero).alias("test_sends"),
        F.coalesce("test_users", zero).alias("test_users"),
    )


CAMPAIGN_PERFORMANCE_SQL = f"""{_BOTH},
a AS (SELECT campaign_id, count(*) AS sends, count(DISTINCT user_id) AS users, coalesce(sum(is_open), 0) AS opens,
             coalesce(sum(is_click), 0) AS clicks, count(is_open) AS opened_rows FROM s GROUP BY campaign_id),
b AS (SELECT campaign_id, count(*) AS test_sends, count(DISTINCT user_id) AS test_users FROM t GROUP BY campaign_id),
k AS (SELECT campaign_id FROM campaigns UNION SELECT campaign_id FROM a UNION SELECT campaign_id FROM b)
SELECT k.campaign_id, c.communication_type, coalesce(a.sends, 0)::BIGINT AS sends, coalesce(a.users, 0)::BIGINT AS users,
       coalesce(a.opens, 0)::BIGINT AS opens, coalesce(a.clicks, 0)::BIGINT AS clicks,
       a.opens / nullif(a.opened_rows, 0) AS open_rate, a.clicks / nullif(a.sends, 0) AS click_rate,
       coalesce(b.test_sends, 0)::BIGINT AS test_sends, coalesce(b.test_users, 0)::BIGINT AS test_users
FROM k LEFT JOIN campaigns c USING (campaign_id) LEFT JOIN a USING (campaign_id) LEFT JOIN b USING (campaign_id)"""


def month_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months 1 to 10 train and 11 to 12 hold out, for labelled sends with a time."""
    timed = ops.with_send_ts(train_sends(spark, base_dir, "send_date")).where(F.col("send_ts").isNotNull())
    month = F.month("send_ts").cast("int")
    return timed.select(
        "id", month.alias("month_var"), F.when(month <= 10, F.lit("train")).otherwise(F.lit("holdout")).alias("split")
    )


MONTH_HOLDOUT_SPLIT_SQL = f"""{_TRAIN},
p AS (SELECT id, month({SEND_TS_SQL})::INTEGER AS month_var FROM s)
SELECT id, month_var, CASE WHEN month_var <= 10 THEN 'train' ELSE 'holdout' END AS split
FROM p WHERE month_var IS NOT NULL"""


def approx_distinct_users_per_campaign(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact sends and an HLL++ estimate of distinct recipients per campaign.

    The sketch is a fixed-size register array per campaign, merged across
    partitions, so memory does not grow with the number of users; the target
    relative error ``rsd`` keeps estimates well within 5%.
    """
    cols = ["campaign_id", "user_id"]
    both = read_table(spark, base_dir, "email_sends").select(*cols).unionByName(
        read_table(spark, base_dir, "email_sends_test").select(*cols)
    )
    return both.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sends"), F.approx_count_distinct("user_id", rsd).alias("approx_users")
    )


def sends_month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, users, opens, clicks and late sends per year, month and split."""
    sends = ops.with_send_ts(all_sends(spark, base_dir))
    first = sends.groupBy("split", "campaign_id").agg(F.min("send_ts").alias("__first"))
    with_first = sends.join(first, ["split", "campaign_id"], "left")
    late = F.col("send_ts") >= F.col("__first") + F.expr("INTERVAL 7 DAYS")
    grouped = with_first.groupBy(
        F.year("send_ts").cast("int").alias("year"), F.month("send_ts").cast("int").alias("month"), "split"
    ).agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_distinct("user_id").alias("users"),
        F.sum("is_open").cast("bigint").alias("opens"),
        F.sum("is_click").cast("bigint").alias("clicks"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_sends"),
    )
    return grouped


SENDS_MONTH_PROFILE_SQL = f"""{_BOTH},
a AS (SELECT user_id, campaign_id, is_open, is_click, 'train' AS split, {SEND_TS_SQL} AS ts FROM s
      UNION ALL SELECT user_id, campaign_id, NULL, NULL, 'test', {SEND_TS_SQL} FROM t),
f AS (SELECT split, campaign_id, min(ts) AS first_ts FROM a GROUP BY split, campaign_id)
SELECT year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, a.split, count(*)::BIGINT AS sends,
       count(DISTINCT user_id)::BIGINT AS users, sum(is_open)::BIGINT AS opens, sum(is_click)::BIGINT AS clicks,
       count(*) FILTER (WHERE ts >= first_ts + INTERVAL 7 DAY)::BIGINT AS late_sends
FROM a LEFT JOIN f ON a.split = f.split AND a.campaign_id = f.campaign_id
GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- schema comparison

def _schema_rows(pair: str, train: T.StructType, test: T.StructType) -> list[tuple]:
    tr = {f.name: f.dataType.simpleString() for f in train.fields}
    te = {f.name: f.dataType.simpleString() for f in test.fields}
    names = list(dict.fromkeys([*tr, *te]))
    return [
        (pair, n, n in tr, n in te, tr.get(n), te.get(n), n in tr and n in te and tr[n] == te[n])
        for n in names
    ]


def train_test_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns present on one side only, and type agreement, for each train/test pair.

    Only the Parquet footers are read: the schemas are metadata, a few rows
    per table however large the tables grow.
    """
    rows = []
    for pair, a, b in (("sends", "email_sends", "email_sends_test"), ("employees", "employees", "employees_test")):
        sa = spark.read.parquet(f"{base_dir.rstrip('/')}/{a}.parquet").schema
        sb = spark.read.parquet(f"{base_dir.rstrip('/')}/{b}.parquet").schema
        rows += _schema_rows(pair, sa, sb)
    schema = (
        "pair string, column_name string, in_train boolean, in_test boolean, "
        "train_type string, test_type string, same_type boolean"
    )
    return spark.createDataFrame(rows, schema)

