"""Employee promotion jobs: splits, folds, target encoders and interaction features.

``employees`` holds labelled rows and ``employees_test`` unlabelled ones; the
two never share an ``employee_id``. Folds and splits hash the employee id,
so every job here sees the same folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import encoding as enc
from tidemark.operators.profile import crosstab_rate
from tidemark.sources.tables import read_table

ID = "employee_id"
NUMERIC_COLUMNS = ("age", "length_of_service", "avg_training_score", "no_of_trainings")
CROSS_COLUMNS = ("department", "education", "gender")


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees")


def unlabelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees_test")


def employee_random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 63/27/10 train, evaluation and validation split."""
    return enc.random_split(labelled(spark, base_dir), ID).select(ID, "u", "split")


_HSQL = "('0x' || substr(md5('{salt}:' || {key}::VARCHAR), 1, 8))::BIGINT"

EMPLOYEE_RANDOM_SPLIT_SQL = f"""SELECT employee_id, ({_HSQL.format(salt='123', key='employee_id')} % 1000)::INTEGER AS u,
  CASE WHEN {_HSQL.format(salt='123', key='employee_id')} % 1000 < 100 THEN 'validation'
       WHEN {_HSQL.format(salt='123', key='employee_id')} % 1000 < 370 THEN 'evaluation' ELSE 'train' END AS split
FROM employees"""


def with_folds(df: DataFrame) -> DataFrame:
    return enc.hashed_folds(df, ID, 5, salt="fold", name="fold")


def employee_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five hashed folds and three label-stratified folds per labelled employee."""
    df = enc.hashed_folds(labelled(spark, base_dir), ID, 5, salt="fold", name="fold5")
    df = enc.stratified_folds(df, ID, "is_promoted", k=3, salt="strat", name="fold3_strat")
    return df.select(ID, "fold5", "fold3_strat")


EMPLOYEE_FOLDS_SQL = f"""SELECT employee_id, ({_HSQL.format(salt='fold', key='employee_id')} % 5)::INTEGER AS fold5,
  ((row_number() OVER (PARTITION BY is_promoted ORDER BY {_HSQL.format(salt='strat', key='employee_id')}, employee_id) - 1) % 3)::INTEGER AS fold3_strat
FROM employees"""


def oof_mean_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold promotion rate per department."""
    tr = with_folds(labelled(spark, base_dir))
    return enc.oof_mean_encoding(
        tr, unlabelled(spark, base_dir), ["department"], "is_promoted",
        "department_mean_encoding_is_promoted", id_col=ID,
    )


def oof_pair_mean_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold promotion rate per department and region pair."""
    tr = with_folds(labelled(spark, base_dir))
    return enc.oof_mean_encoding(
        tr, unlabelled(spark, base_dir), ["department", "region"], "is_promoted",
        "department_region_is_promoted_mean", id_col=ID,
    )


def _oof_mean_sql(keys: list[str], out: str) -> str:
    on = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    ks = ", ".join(keys)
    return f"""WITH tr AS (SELECT *, ({_HSQL.format(salt='fold', key='employee_id')} % 5)::INTEGER AS fold FROM employees),
fk AS (SELECT DISTINCT {ks}, f FROM tr, range(5) r(f)),
s AS (SELECT {", ".join("a." + k for k in keys)}, a.f, avg(b.is_promoted) AS stat FROM fk a LEFT JOIN tr b ON {on} AND b.fold <> a.f
      GROUP BY ALL),
m AS (SELECT {ks}, avg(stat) AS stat FROM s GROUP BY ALL)
SELECT tr.employee_id, 'train' AS split, tr.fold, s.stat AS {out}
FROM tr LEFT JOIN s ON {" AND ".join(f"tr.{k} = s.{k}" for k in keys)} AND tr.fold = s.f
UNION ALL
SELECT t.employee_id, 'test', NULL::INTEGER, m.stat FROM employees_test t LEFT JOIN m ON {" AND ".join(f"t.{k} = m.{k}" for k in keys)}"""


OOF_MEAN_ENCODING_SQL = _oof_mean_sql(["department"], "department_mean_encoding_is_promoted")
OOF_PAIR_MEAN_ENCODING_SQL = _oof_mean_sql(["department", "region"], "department_region_is_promoted_mean")

QUANTILE_OUTPUTS = {
    "department_median_avg_training_score": 0.5,
    "department_q1_avg_training_score": 0.25,
    "department_q3_avg_training_score": 0.75,
}


def oof_quantile_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold median and quartiles of training score per department."""
    tr = with_folds(labelled(spark, base_dir))
    return enc.oof_quantile_encoding(
        tr, unlabelled(spark, base_dir), "department", "avg_training_score", QUANTILE_OUTPUTS, id_col=ID
    )


OOF_QUANTILE_ENCODING_SQL = f"""WITH tr AS (SELECT *, ({_HSQL.format(salt='fold', key='employee_id')} % 5)::INTEGER AS fold FROM employees),
fk AS (SELECT DISTINCT department, f FROM tr, range(5) r(f)),
s AS (SELECT a.department, a.f,
             quantile_cont(b.avg_training_score, 0.5) AS q50, quantile_cont(b.avg_training_score, 0.25) AS q25,
             quantile_cont(b.avg_training_score, 0.75) AS q75
      FROM fk a LEFT JOIN tr b ON a.department = b.department AND b.fold <> a.f GROUP BY ALL),
m AS (SELECT department, avg(q50) AS q50, avg(q25) AS q25, avg(q75) AS q75 FROM s GROUP BY ALL)
SELECT tr.employee_id, 'train' AS split, tr.fold, s.q50 AS department_median_avg_training_score,
       s.q25 AS department_q1_avg_training_score, s.q75 AS department_q3_avg_training_score
FROM tr LEFT JOIN s ON tr.department = s.department AND tr.fold = s.f
UNION ALL
SELECT t.employee_id, 'test', NULL::INTEGER, m.q50, m.q25, m.q75 FROM employees_test t LEFT JOIN m USING (department)"""


def _both(spark: SparkSession, base_dir: str, cols) -> DataFrame:
    return labelled(spark, base_dir).select(ID, *cols).unionByName(unlabelled(spark, base_dir).select(ID, *cols))


def one_hot_crosses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs of set department, education and gender indicators per employee."""
    return enc.indicator_crosses(_both(spark, base_dir, CROSS_COLUMNS), ID, CROSS_COLUMNS)


ONE_HOT_CROSSES_SQL = f"""WITH e AS (SELECT employee_id, {", ".join(CROSS_COLUMNS)} FROM employees
  UNION ALL SELECT employee_id, {", ".join(CROSS_COLUMNS)} FROM employees_test),
i AS ({" UNION ALL ".join(f"SELECT employee_id, '{c}=' || {c} AS f FROM e WHERE {c} IS NOT NULL" for c in CROSS_COLUMNS)})
SELECT a.employee_id, a.f AS feature_a, b.f AS feature_b FROM i a JOIN i b USING (employee_id)"""


def numeric_pairwise_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, sums, ratios and differences of every ordered pair of numeric columns."""
    return enc.pairwise_arithmetic(_both(spark, base_dir, NUMERIC_COLUMNS), ID, NUMERIC_COLUMNS)


NUMERIC_PAIRWISE_INTERACTIONS_SQL = f"""WITH e AS (SELECT employee_id, {", ".join(NUMERIC_COLUMNS)} FROM employees
  UNION ALL SELECT employee_id, {", ".join(NUMERIC_COLUMNS)} FROM employees_test)
""" + "\nUNION ALL\n".join(
    f"SELECT employee_id, '{a}' AS column_a, '{b}' AS column_b, {a}::DOUBLE * {b} AS product, {a}::DOUBLE + {b} AS sum, "
    f"{a}::DOUBLE / nullif({b}, 0) AS ratio, {a}::DOUBLE - {b} AS difference FROM e"
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)


def promotion_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department by promotion outcome, with the promoted percentage."""
    return crosstab_rate(labelled(spark, base_dir), "department", "is_promoted", [0, 1], ["not_promoted", "promoted"])


PROMOTION_CROSSTAB_SQL = """WITH c AS (SELECT department, count(*) FILTER (WHERE is_promoted = 0) AS n0,
  count(*) FILTER (WHERE is_promoted = 1) AS n1 FROM employees GROUP BY department)
SELECT department, nullif(n0, 0)::BIGINT AS not_promoted, nullif(n1, 0)::BIGINT AS promoted,
       100.0 * nullif(n1, 0) / (nullif(n0, 0) + nullif(n1, 0)) AS perc FROM c"""

