"""Campaign text operators: cleaning, stemming, text features and TF-IDF.

Texts are processed once per campaign, before any join to sends. Cleaning is
built from Spark expressions; only stemming crosses to Python, and then only
once per distinct token of the vocabulary, after Spark has de-duplicated it.
TF-IDF stays in long form (one row per document and term) so that no
document-term matrix is ever made dense.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import text as tx
from tidemark.functions.columns import safe_div
from tidemark.functions.stemmer import stem
from tidemark.session import ship_package

MISSING_TEXT = "text na"
SUBJECT, BODY = "subject", "body"


def english_stop_words(spark: SparkSession) -> list[str]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


@F.pandas_udf(T.StringType())
def stem_tokens(tokens: pd.Series) -> pd.Series:
    return tokens.map(stem)


def prepared_tokens(text: Column) -> Column:
    """Markup stripped, word runs lower-cased, greetings and digits removed."""
    t = tx.word_tokens(tx.strip_html(F.coalesce(text, F.lit(MISSING_TEXT))))
    t = tx.drop_words(tx.lower_all(t), tx.GREETING_WORDS)
    return tx.drop_digits(t)


def stem_token_lists(df: DataFrame, keys: Sequence[str], tokens: str, out: str) -> DataFrame:
    """Replace each token of an array column by its stem, keeping order.

    Tokens are exploded with their positions; the distinct vocabulary is
    stemmed by a vectorised UDF and joined back, then each document's stems
    are put back in position order. A document with no tokens gets an
    empty list.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    exploded = df.select(*keys, F.posexplode_outer(tokens).alias("__pos", "__tok"))
    vocab = exploded.where(F.col("__tok").isNotNull()).select("__tok").distinct()
    stems = vocab.withColumn("__stem", stem_tokens("__tok"))
    joined = exploded.join(stems, "__tok", "left")
    regrouped = joined.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("__tok").isNotNull(), F.struct("__pos", "__stem")))).alias("__s")
    )
    return regrouped.select(*keys, F.transform("__s", lambda s: s["__stem"]).alias(out))


def clean_texts(campaigns: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """``clean_subject`` and ``clean_email`` per campaign: cleaned, stemmed, space-joined."""
    long = campaigns.select(
        "campaign_id",
        F.inline(
            F.array(
                F.struct(F.lit(SUBJECT).alias("field"), F.col("subject").alias("text")),
                F.struct(F.lit(BODY).alias("field"), F.col("email_body").alias("text")),
            )
        ),
    ).select("campaign_id", "field", prepared_tokens(F.col("text")).alias("tokens"))
    long = tx.remove_stop_words(long, "tokens", stop_words)
    stemmed = stem_token_lists(long, ["campaign_id", "field"], "tokens", "stems")
    joined = stemmed.select("campaign_id", "field", F.array_join("stems", " ").alias("clean"))
    return joined.groupBy("campaign_id").agg(
        F.max(F.when(F.col("field") == SUBJECT, F.col("clean"))).alias("clean_subject"),
        F.max(F.when(F.col("field") == BODY, F.col("clean"))).alias("clean_email"),
    )


# Case-sensitive literal counts shared by subject and body features.
KEYWORD_COUNTS = {
    "ML": ("Machine Learning",),
    "hacks": ("Hackathon", "DataHack", "Hackathons"),
    "AI": ("A.I.",),
}
PUNCTUATION_CHARS = ".,;:"
SYMBOL_CHARS = "*&$%"
HIGHLIGHT_PATTERN = r"^[\[a-z]*\]"
PRIZE_PATTERN = r"(?U)\binr|win|rs|prizes|prize\b"


def _counts(raw: Column, suffix: str) -> dict[str, Column]:
    cols = {
        f"num_exclamation_marks{suffix}": tx.literal_count(raw, "!"),
        f"num_question_marks{suffix}": tx.literal_count(raw, "?"),
    }
    for name, words in KEYWORD_COUNTS.items():
        total = None
        for w in words:
            c = tx.literal_count(raw, w)
            total = c if total is None else total + c
        cols[f"{name}{suffix}"] = total
    cols[f"num_punctuation{suffix}"] = tx.char_class_count(raw, PUNCTUATION_CHARS)
    cols[f"num_symbols{suffix}"] = tx.char_class_count(raw, SYMBOL_CHARS)
    return cols


def _words(raw: Column, suffix: str) -> dict[str, Column]:
    ps = tx.pieces(raw)
    words = F.size(ps)
    unique = F.size(F.array_distinct(ps))
    return {
        f"num_words{suffix}": words.cast("int"),
        f"num_unique_words{suffix}": unique.cast("int"),
        f"words_vs_unique{suffix}": safe_div(unique, words),
    }


def _null_when(missing: Column, cols: dict[str, Column]) -> dict[str, Column]:
    return {k: F.when(~missing, v) for k, v in cols.items()}


SUBJECT_FEATURES = [
    "len_subject", "capitals", "caps_vs_length", "num_exclamation_marks", "num_question_marks", "ML",
    "hacks", "AI", "num_punctuation", "num_symbols", "num_words", "num_unique_words", "words_vs_unique",
    "highlighter", "prize_money",
]
BODY_FEATURES = [
    "len_email", "total_length_b", "capitals_b", "caps_vs_length_b", "num_exclamation_marks_b",
    "num_question_marks_b", "ML_b", "hacks_b", "AI_b", "num_punctuation_b", "num_symbols_b",
    "num_words_b", "num_unique_words_b", "words_vs_unique_b",
]


def subject_features(df: DataFrame) -> DataFrame:
    """Fifteen subject-line features; needs ``subject`` and ``clean_subject``."""
    raw = F.col("subject")
    low = F.lower(raw)
    length = F.length("clean_subject").cast("int")
    capitals = tx.regex_count(raw, tx.UPPER)
    cols = {"len_subject": length, "capitals": capitals, "caps_vs_length": safe_div(capitals, length)}
    cols.update(_counts(raw, ""))
    cols.update(_words(raw, ""))
    cols["highlighter"] = low.rlike(HIGHLIGHT_PATTERN).cast("int")
    cols["prize_money"] = low.rlike(PRIZE_PATTERN).cast("int")
    return df.withColumns(_null_when(raw.isNull(), cols))


def body_features(df: DataFrame) -> DataFrame:
    """Fourteen body features; needs ``email_body`` and ``clean_email``."""
    raw = F.col("email_body")
    total = F.length(raw).cast("int")
    capitals = tx.regex_count(raw, tx.UPPER)
    cols = {
        "len_email": F.length("clean_email").cast("int"),
        "total_length_b": total,
        "capitals_b": capitals,
        "caps_vs_length_b": safe_div(capitals, total),
    }
    cols.update(_counts(raw, "_b"))
    cols.update(_words(raw, "_b"))
    return df.withColumns(_null_when(raw.isNull(), cols))


RATIO_FEATURES = {
    "internal_link_percent": ("no_of_internal_links", "total_links"),
    "image_per_section": ("no_of_images", "no_of_sections"),
    "image_to_links": ("no_of_images", "total_links"),
    "link_per_section": ("total_links", "no_of_sections"),
    "image_per_internal": ("no_of_images", "no_of_internal_links"),
    "int_link_per_section": ("no_of_internal_links", "no_of_sections"),
    "section_size": ("no_of_sections", "len_email"),
    "sub_to_body": ("len_subject", "len_email"),
}


def ratio_features(df: DataFrame) -> DataFrame:
    """Eight link, image, section and length ratios; zero or null divisors give null.

    Needs the campaign counts and ``clean_subject`` and ``clean_email``; the
    text lengths are those of the cleaned texts.
    """
    lengths = {"len_email": F.length("clean_email"), "len_subject": F.length("clean_subject")}

    def operand(name: str) -> Column:
        return lengths.get(name, F.col(name))

    return df.withColumns({k: safe_div(operand(a), operand(b)) for k, (a, b) in RATIO_FEATURES.items()})


def tfidf(
    docs: DataFrame,
    keys: Sequence[str],
    tokens: str,
    is_train: Column,
    max_df: float = 0.95,
    n_max: int = 1,
) -> DataFrame:
    """Long-form TF-IDF: one row per document key and vocabulary term.

    The vocabulary and document frequencies come from the training documents
    only; terms in more than ``max_df`` of them are dropped. Weight is
    tf × (ln((1 + N) ÷ (1 + df)) + 1), divided by the document's L2 norm over
    vocabulary terms. ``tokens`` holds the document's tokens after stop-word
    removal; 1- to ``n_max``-grams of them are the terms.
    """
    keys = list(keys)
    grams = F.flatten(F.array(*[tx.ngrams(F.col(tokens), n) for n in range(1, n_max + 1)]))
    terms = docs.select(*keys, is_train.alias("__train"), F.explode(grams).alias("term"))
    tf = terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"), F.max("__train").alias("__train"))
    n_train = docs.where(is_train).count()
    df_ = tf.where("__train").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    vocab = df_.where(F.col("df") <= max_df * n_train).select(
        "term", (F.log((1.0 + n_train) / (1.0 + F.col("df"))) + 1.0).alias("idf")
    )
    raw = tf.join(vocab, "term").withColumn("__raw", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(*keys).agg(F.sqrt(F.sum(F.col("__raw") * F.col("__raw"))).alias("__norm"))
    return raw.join(norms, keys).select(*keys, "term", "tf", (F.col("__raw") / F.col("__norm")).alias("weight"))
