"""Employee splits, folds, encoders and crosses against DuckDB and hand cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tidemark.functions.hashing import h_py
from tidemark.operators import encoding as enc
from tidemark.plans import employees as plans

CASES = [
    (plans.employee_random_split, plans.EMPLOYEE_RANDOM_SPLIT_SQL),
    (plans.employee_folds, plans.EMPLOYEE_FOLDS_SQL),
    (plans.oof_mean_encoding, plans.OOF_MEAN_ENCODING_SQL),
    (plans.oof_pair_mean_encoding, plans.OOF_PAIR_MEAN_ENCODING_SQL),
    (plans.oof_quantile_encoding, plans.OOF_QUANTILE_ENCODING_SQL),
    (plans.one_hot_crosses, plans.ONE_HOT_CROSSES_SQL),
    (plans.numeric_pairwise_interactions, plans.NUMERIC_PAIRWISE_INTERACTIONS_SQL),
    (plans.promotion_crosstab, plans.PROMOTION_CROSSTAB_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


def test_hash_known_value():
    assert h_py("123", 7) == 1219595150


def test_oof_mean_hand_case(spark):
    train = spark.createDataFrame([(1, "k", 0, 1), (2, "k", 0, 1), (3, "k", 1, 0)], "id long, key string, fold int, y int")
    test = spark.createDataFrame([(9, "k"), (10, "unseen")], "id long, key string")
    got = {r.id: r.enc for r in enc.oof_mean_encoding(train, test, ["key"], "y", "enc").collect()}
    assert got[1] == 0.0 and got[2] == 0.0 and got[3] == 1.0
    assert abs(got[9] - 0.6) < 1e-12 and got[10] is None


def test_oof_encoding_ignores_own_label(spark, sf001):
    tr = plans.with_folds(plans.labelled(spark, sf001))
    te = plans.unlabelled(spark, sf001)
    out = "m"
    base = {r.employee_id: r.m for r in enc.oof_mean_encoding(tr, te, ["department"], "is_promoted", out, id_col="employee_id").collect()}
    victim = min(k for k in base)
    flipped = tr.withColumn("is_promoted", F.when(F.col("employee_id") == victim, 1 - F.col("is_promoted")).otherwise(F.col("is_promoted")))
    again = {r.employee_id: r.m for r in enc.oof_mean_encoding(flipped, te, ["department"], "is_promoted", out, id_col="employee_id").collect()}
    assert base[victim] == again[victim]


def test_stratified_folds_balanced(spark, sf001):
    folds = plans.employee_folds(spark, sf001).join(plans.labelled(spark, sf001), "employee_id")
    counts = {(r.is_promoted, r.fold3_strat): r["count"] for r in folds.groupBy("is_promoted", "fold3_strat").count().collect()}
    for y in (0, 1):
        sizes = [counts[(y, f)] for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_crosses_counts(spark):
    df = spark.createDataFrame([(1, "a", "b", "m"), (2, "a", None, "f")], "employee_id long, department string, education string, gender string")
    rows = enc.indicator_crosses(df, "employee_id", plans.CROSS_COLUMNS).groupBy("employee_id").count().collect()
    assert {r.employee_id: r["count"] for r in rows} == {1: 9, 2: 4}
