"""Weekly demand jobs: weather fill, dormant products, forecast calendar, panel.

Inputs are ``weekly_sales``, ``promotions``, ``weather`` and
``week_calendar``. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import timeseries as ts
from tidemark.session import job_dir
from tidemark.sources.publish import publish, read_published
from tidemark.sources.tables import read_table

TRAIN_END = 201648  # first week not used to fit the baseline; dropped from the panel
TEST_START = 201649  # first week scored by the regression


def weather_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather for every calendar week, gaps filled from the same week of earlier years."""
    return ts.weather_fill(read_table(spark, base_dir, "weather"), read_table(spark, base_dir, "week_calendar"))


_W = [f"W{i}" for i in range(1, 8)]
_WEATHER_FILLED_SQL = (
    "SELECT c.Date, "
    + ", ".join(
        f"last_value(CASE WHEN isnan(w.{c}) THEN NULL ELSE w.{c} END IGNORE NULLS) OVER "
        f"(PARTITION BY c.Date % 100 ORDER BY c.Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
        for c in _W
    )
    + " FROM (SELECT DISTINCT Date FROM week_calendar) c LEFT JOIN weather w ON c.Date = w.Date"
)
WEATHER_FILL_SQL = _WEATHER_FILLED_SQL


def dormant_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with no sale in weeks 201640 to 201647."""
    return ts.dormant_products(read_table(spark, base_dir, "weekly_sales"))


DORMANT_PRODUCTS_SQL = """WITH s AS (SELECT DISTINCT * FROM weekly_sales)
SELECT Product_Key, count(*) FILTER (WHERE Date BETWEEN 201640 AND 201647)::BIGINT AS window_rows,
       max(Date) FILTER (WHERE Sales IS NOT NULL AND Sales <> 0 AND Date < 201648)::INTEGER AS last_sale_week
FROM s GROUP BY Product_Key
HAVING count(*) FILTER (WHERE Date BETWEEN 201640 AND 201647 AND Sales IS NOT NULL AND Sales <> 0) = 0"""


def future_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, history Sundays before 201648 and the next five Sundays."""
    return ts.future_frame(read_table(spark, base_dir, "weekly_sales"), read_table(spark, base_dir, "week_calendar"))


FUTURE_FRAME_SQL = """WITH h AS (SELECT DISTINCT s.Product_Key, c.ds FROM weekly_sales s JOIN week_calendar c ON s.Date = c.Date
           WHERE s.Date < 201648),
l AS (SELECT Product_Key, max(ds) AS last_ds FROM h GROUP BY Product_Key)
SELECT Product_Key, ds, FALSE AS is_future FROM h
UNION ALL
SELECT Product_Key, (last_ds + (7 * i)::INTEGER)::DATE AS ds, TRUE FROM l, range(1, 6) r(i)"""


def demand_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regression panel as a lazy DataFrame."""
    return ts.demand_features(
        read_table(spark, base_dir, "weekly_sales"),
        read_table(spark, base_dir, "promotions"),
        read_table(spark, base_dir, "weather"),
        read_table(spark, base_dir, "week_calendar"),
        skip_week=TRAIN_END,
    )


def demand_features_job(spark: SparkSession, base_dir: str, output: str) -> str:
    """Build the panel and publish it as the stage table for the regression job."""
    return publish(demand_panel(spark, base_dir), output)


def demand_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly regression panel, written as a stage table and read back."""
    out = job_dir(spark, "demand_features")
    demand_features_job(spark, base_dir, out)
    return read_published(spark, out)


_SHIFTS = ", ".join(
    [f"lag(Sales, {k}) OVER w AS s{k}" for k in ts.SALES_LAGS]
    + [f"lag(Promo_Count, {k}) OVER w AS p{k}" for k in ts.PROMO_LAGS]
)
_FILLS = ", ".join(
    [f"first_value(s{k} IGNORE NULLS) OVER f::DOUBLE AS Sales_shift_{k}" for k in ts.SALES_LAGS]
    + [f"first_value(p{k} IGNORE NULLS) OVER f::DOUBLE AS Promo_shift_{k}" for k in ts.PROMO_LAGS]
)

DEMAND_FEATURES_SQL = f"""WITH s AS (SELECT DISTINCT * FROM weekly_sales WHERE Date <> 201648),
p AS (SELECT DISTINCT Product_Key, Date, Promo_Count FROM promotions),
wf AS ({_WEATHER_FILLED_SQL}),
b AS (SELECT s.Product_Key, s.Date, s.Sales, (s.Date // 100)::INTEGER AS Year, (s.Date % 100)::INTEGER AS Week,
             month(c.ds)::INTEGER AS Month, {", ".join("wf." + c for c in _W)}, p.Promo_Count
      FROM s LEFT JOIN week_calendar c ON s.Date = c.Date LEFT JOIN wf ON s.Date = wf.Date
      LEFT JOIN p ON s.Product_Key = p.Product_Key AND s.Date = p.Date),
l AS (SELECT *, {_SHIFTS} FROM b WINDOW w AS (PARTITION BY Product_Key ORDER BY Date))
SELECT Product_Key, Date, Sales, Year, Week, Month, {", ".join(_W)}, Promo_Count, {_FILLS}
FROM l WINDOW f AS (PARTITION BY Product_Key ORDER BY Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

UPSERT_COLUMNS = [
    "Product_Key", "Date", "Sales", "Promo_Count",
    *[f"Sales_shift_{k}" for k in ts.SALES_LAGS], *[f"Promo_shift_{k}" for k in ts.PROMO_LAGS],
]


def _waiting_promotions(spark: SparkSession, panel_location: str, new_promotions: DataFrame) -> DataFrame:
    """Promotions of earlier updates that had no sales row yet and that ``new_promotions`` doesn't replace."""
    try:
        waiting = read_published(spark, f"{panel_location}/waiting")
    except FileNotFoundError:
        return new_promotions.limit(0)
    return waiting.join(new_promotions.select(ts.KEY, ts.WEEK), [ts.KEY, ts.WEEK], "left_anti")


def upsert_job(spark: SparkSession, panel_location: str, new_sales: DataFrame, new_promotions: DataFrame) -> str:
    """Merge an update into the latest published panel and publish the result.

    The merge reads the latest committed panel, recomputes the products the
    update touches and publishes a new run; readers switch to it only when
    the write commits, so a stopped merge leaves the earlier panel in place.

    A promotion may arrive before the sales of its week. It waits in a table
    beside the panel and joins the sales row when that is first inserted. The
    panel is published first, so a merge stopped in between can be run again.
    """
    panel = read_published(spark, panel_location).select(*UPSERT_COLUMNS)
    new_promotions = new_promotions.select(ts.KEY, ts.WEEK, "Promo_Count").distinct()
    waiting = _waiting_promotions(spark, panel_location, new_promotions)
    place = [ts.KEY, ts.WEEK]
    due = waiting.join(new_sales, place, "left_semi").join(panel, place, "left_anti")
    folder = publish(ts.upsert_panel(panel, new_sales, new_promotions.unionByName(due), skip_week=TRAIN_END), panel_location)
    # weeks that the panel leaves out never get a sales row
    unmet = new_promotions.unionByName(waiting).where(F.col(ts.WEEK) != TRAIN_END)
    publish(unmet.join(spark.read.parquet(folder), place, "left_anti"), f"{panel_location}/waiting")
    return folder
