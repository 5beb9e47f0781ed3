"""Declared schemas of the domain tables and readers that apply them.

Every reader takes the folder that holds ``<name>.parquet`` and applies the
declared schema instead of inferring one, so that train and test sides always
share one schema. A file whose column has another type fails to read; a column
that a file lacks reads as null, which the table profile brings to light.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FOOD_ORDERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("restaurant_name", _S), ("cuisine_type", _S),
    ("cost_of_the_order", _D), ("day_of_the_week", _S), ("rating", _S),
    ("food_preparation_time", _I), ("delivery_time", _I),
)

CAMPAIGNS = _schema(
    ("campaign_id", _I), ("communication_type", _S), ("total_links", _I),
    ("no_of_internal_links", _I), ("no_of_images", _I), ("no_of_sections", _I),
    ("email_body", _S), ("subject", _S), ("email_url", _S),
)

EMAIL_SENDS = _schema(
    ("id", _S), ("user_id", _L), ("campaign_id", _I), ("send_date", _S),
    ("is_open", _I), ("is_click", _I),
)

EMAIL_SENDS_TEST = _schema(("id", _S), ("user_id", _L), ("campaign_id", _I), ("send_date", _S))

_EMPLOYEE_FIELDS = (
    ("employee_id", _L), ("department", _S), ("region", _S), ("education", _S), ("gender", _S),
    ("recruitment_channel", _S), ("no_of_trainings", _I), ("age", _I),
    ("previous_year_rating", _I), ("length_of_service", _I), ("kpis_met_80", _I),
    ("awards_won", _I), ("avg_training_score", _I),
)
EMPLOYEES = _schema(*_EMPLOYEE_FIELDS, ("is_promoted", _I))
EMPLOYEES_TEST = _schema(*_EMPLOYEE_FIELDS)

WEEKLY_SALES = _schema(("Product_Key", _S), ("Date", _I), ("Sales", _D))
PROMOTIONS = _schema(("Product_Key", _S), ("Date", _I), ("Promo_Count", _I))
WEEK_CALENDAR = _schema(("Date", _I), ("ds", T.DateType()))
WEATHER = _schema(("Date", _I), *[(f"W{i}", _D) for i in range(1, 8)])
MODEL_PARAMS = _schema(
    ("Product_Key", _S), ("eta", _D), ("rounds", _I), ("max_depth", _I),
    ("subsample", _D), ("colsample_bytree", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "food_orders": FOOD_ORDERS,
    "campaigns": CAMPAIGNS,
    "email_sends": EMAIL_SENDS,
    "email_sends_test": EMAIL_SENDS_TEST,
    "employees": EMPLOYEES,
    "employees_test": EMPLOYEES_TEST,
    "weekly_sales": WEEKLY_SALES,
    "promotions": PROMOTIONS,
    "week_calendar": WEEK_CALENDAR,
    "weather": WEATHER,
    "model_params": MODEL_PARAMS,
}

DOMAIN_TABLES = list(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one domain table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# Columns that identify a row: rows equal in these columns are copies of each other.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "food_orders": ("order_id",),
    "email_sends": ("id",),
    "email_sends_test": ("id",),
    "weekly_sales": ("Product_Key", "Date"),
    "promotions": ("Product_Key", "Date"),
}


def read_distinct(spark: SparkSession, base_dir: str, name: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read a table and keep each exactly repeated row once.

    With ``columns``, only the row key and those columns are read: rows equal
    in the key are copies, so de-duplicating the narrower rows gives one row
    per original row, and the Parquet scan reads fewer columns. The
    de-duplication hashes whole (narrow) rows, so a hot key (a chain, a
    shared mailbox) does not concentrate rows in one task; later aggregates
    on that key combine partially before their own shuffle.
    """
    df = read_table(spark, base_dir, name)
    if columns is not None and name in ROW_KEYS:
        keep = list(dict.fromkeys([*ROW_KEYS[name], *columns]))
        df = df.select(*keep)
    return df.distinct()
