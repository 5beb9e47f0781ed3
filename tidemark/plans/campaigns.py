"""Campaign text jobs: plain text, cleaned text, text features, TF-IDF, CSV round trip.

``campaigns`` has one row per campaign with its subject line and email body.
Campaigns up to ``TRAIN_LAST`` are the training campaigns; those after it,
up to ``TEST_LAST``, are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text as tx
from tidemark.operators import text as ops
from tidemark.session import job_dir, shared_dir
from tidemark.sources.csv import read_csv, write_csv
from tidemark.sources.tables import CAMPAIGNS, read_table

TRAIN_LAST, TEST_LAST = 54, 80
SUBJECT_NGRAMS, BODY_NGRAMS = 3, 1


def campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "campaigns")


def strip_html(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain text of each campaign body."""
    return campaigns(spark, base_dir).select("campaign_id", tx.strip_html("email_body").alias("body_text"))


def clean_text(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    """Cleaned, stop-word-free, stemmed subject and body per campaign."""
    stop = stop_words if stop_words is not None else ops.english_stop_words(spark)
    return ops.clean_texts(campaigns(spark, base_dir), stop)


def _with_clean(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    return campaigns(spark, base_dir).join(clean_text(spark, base_dir, stop_words), "campaign_id", "left")


def subject_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen counts, ratios and flags per subject line."""
    return ops.subject_features(_with_clean(spark, base_dir)).select("campaign_id", *ops.SUBJECT_FEATURES)


def body_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen counts and ratios per email body, raw and cleaned."""
    return ops.body_features(_with_clean(spark, base_dir)).select("campaign_id", *ops.BODY_FEATURES)


def campaign_ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight link, image, section and length ratios per campaign."""
    return ops.ratio_features(_with_clean(spark, base_dir)).select("campaign_id", *ops.RATIO_FEATURES)


def tfidf_long(cleaned: DataFrame, stop_words, train_last: int = TRAIN_LAST, test_last: int | None = TEST_LAST) -> DataFrame:
    """(campaign_id, field, term, tf, weight) for subjects (1-3-grams) and bodies (words).

    Campaigns after ``test_last`` are left out; None keeps them all.
    """
    if test_last is not None:
        cleaned = cleaned.where(F.col("campaign_id") <= test_last)
    parts = []
    for field, column, n_max in (("subject", "clean_subject", SUBJECT_NGRAMS), ("body", "clean_email", BODY_NGRAMS)):
        docs = cleaned.select("campaign_id", tx.word_tokens(column, tx.WORD_RUN_2).alias("tokens"))
        docs = tx.remove_stop_words(docs, "tokens", stop_words)
        weights = ops.tfidf(docs, ["campaign_id"], "tokens", F.col("campaign_id") <= train_last, max_df=0.95, n_max=n_max)
        parts.append(weights.withColumn("field", F.lit(field)))
    out = parts[0].unionByName(parts[1])
    return out.select("campaign_id", "field", "term", "tf", "weight")


def campaign_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of cleaned subjects and bodies, vocabulary fitted on training campaigns."""
    shared_dir(spark)  # checkpoints go there
    stop = ops.english_stop_words(spark)
    return tfidf_long(clean_text(spark, base_dir, stop).checkpoint(), stop)


def tfidf_maps(weights: DataFrame, field: str, name: str) -> DataFrame:
    """One term → weight map per campaign from long TF-IDF weights of one field.

    A map keeps the row sparse and readable; it is built once per campaign,
    not per send, and a campaign's terms are bounded by its text.
    """
    grouped = weights.where(F.col("field") == field).groupBy("campaign_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("term", "weight")))).alias(name)
    )
    return grouped


def campaign_features(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    """Whole campaign feature job: one row per campaign up to the last test campaign.

    Carries the split (``train`` up to campaign 54, ``test`` after), one 0/1
    column per communication type seen in training, the subject, body and
    ratio features, and the TF-IDF weights of subject and body as term → weight maps.
    Open models use the subject columns; click models use all of them.
    """
    shared_dir(spark)  # checkpoints go there
    stop = stop_words if stop_words is not None else ops.english_stop_words(spark)
    camp = campaigns(spark, base_dir).where(F.col("campaign_id") <= TEST_LAST)
    cleaned = ops.clean_texts(camp, stop).checkpoint()
    base = camp.join(cleaned, "campaign_id", "left")
    feats = ops.ratio_features(ops.body_features(ops.subject_features(base)))
    types = sorted(
        r[0]
        for r in camp.where(F.col("campaign_id") <= TRAIN_LAST).select("communication_type").distinct().collect()
        if r[0] is not None
    )
    dummies = {f"type_{t}": (F.col("communication_type") == t).cast("int") for t in types}
    feats = feats.withColumns(dummies).withColumn(
        "split", F.when(F.col("campaign_id") <= TRAIN_LAST, "train").otherwise("test")
    )
    weights = tfidf_long(cleaned, stop)
    vectors = tfidf_maps(weights, "subject", "subject_tfidf").join(
        tfidf_maps(weights, "body", "body_tfidf"), "campaign_id", "full"
    )
    cols = ["campaign_id", "split", "communication_type", *dummies, *ops.SUBJECT_FEATURES, *ops.BODY_FEATURES, *ops.RATIO_FEATURES]
    return feats.select(*cols).join(vectors, "campaign_id", "left")


def campaigns_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns written as headed CSV and read back with the declared schema."""
    out = job_dir(spark, "campaigns_csv")
    folder = write_csv(campaigns(spark, base_dir), out)
    return read_csv(spark, folder, CAMPAIGNS)


CAMPAIGNS_CSV_SCAN_SQL = "SELECT * FROM campaigns"
