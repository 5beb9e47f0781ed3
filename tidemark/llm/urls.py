"""Filtering URLs by lists and a model of their wording.

A list of rules decides the URLs it covers. For the others, gradient-boosted
trees judge lexical features: length, depth, shares of digits, entropy,
parameters, and how often URLs with the same suffix or first path part were
blocked. The trees learn from labelled URLs; those that a list decides serve
as labels where there are no others. A labelled URL's own part of the labels is
left out of its features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import let, read, staged

#: Labelled URLs that the trees learn from at most, drawn at random.
TRAINING_ROWS = 20_000
TREES, DEPTH = 10, 4
#: Labelled URLs are dealt into so many parts, each with block rates from the others.
PARTS = 5


@dataclass(frozen=True)
class ListRule:
    """Covers ``host`` with all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Which parts of the web to take by default.
RULES = (
    ListRule("allow", "org", "/"),
    ListRule("block", "example.org", "/es/"),
    ListRule("block", "example.org", "/en/1"),
    ListRule("allow", "com", "/fr/"),
    ListRule("block", "com", "/de/"),
)
FEATURES = ("url_length", "host_length", "path_length", "host_parts", "depth", "digit_share", "hyphens",
            "parameters", "query_length", "entropy", "suffix_blocked", "first_part_blocked")


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), upper, upper.lower())


def path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[ListRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits for each character, from how often each occurs in the text."""
    chars = F.split(text, "")
    counts = let(chars, lambda c: F.transform(F.array_distinct(c), lambda x: F.size(F.filter(c, lambda y: y == x)) / F.size(c)))
    return F.coalesce(F.aggregate(counts, F.lit(0.0), lambda a, p: a - p * F.log2(p)), F.lit(0.0))


def lexical(urls: DataFrame) -> DataFrame:
    """Add features of the wording to rows of ``url``, ``host`` and ``path``. A null url counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_parts": F.size(F.split("host", r"\.")), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / size, "hyphens": F.regexp_count(url, F.lit("-")),
        "parameters": F.regexp_count(query, F.lit("[^&]+")), "query_length": F.length(query), "entropy": _entropy(url),
        "suffix": F.substring_index("host", ".", -1), "first_part": F.regexp_extract("path", "^/([^/]*)", 1)})


def _part() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(PARTS)).cast("int")


def block_rates(labelled: DataFrame, column: str) -> DataFrame:
    """How often labelled URLs with each value of a column are blocked, drawn towards one half where they are few.

    There is a row for all of them, ``part`` -1, and one without each part.
    """
    counts = labelled.groupBy(column, _part().alias("_part")).agg(F.sum("label").alias("_blocked"), F.count("label").alias("_all"))
    without = counts.select("*", F.explode(F.array(*map(F.lit, range(-1, PARTS)))).alias("part"))
    left = lambda of: F.sum(F.when(F.col("_part") != F.col("part"), F.col(of)).otherwise(0))
    return without.groupBy(column, "part").agg(((left("_blocked") + 1) / (left("_all") + 2)).alias(f"{column}_blocked"))


def _with_rates(urls: DataFrame, rates: list[DataFrame], own: bool = False) -> DataFrame:
    """Add the rates and the vector of all features; ``own`` URLs are among the labelled ones."""
    for r in rates:
        if own:
            urls = urls.withColumn("part", _part()).join(r, [r.columns[0], "part"], "left").drop("part")
        else:
            urls = urls.join(r.where("part = -1").drop("part"), r.columns[0], "left")
    known = {r.columns[2]: F.coalesce(F.col(r.columns[2]), F.lit(0.5)) for r in rates}
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls.withColumns(known))


def train(labelled: DataFrame, rates: list[DataFrame], rows: int = TRAINING_ROWS) -> GBTClassificationModel | None:
    """Boosted trees over lexical features with ``label`` 1 for blocked; None where a label is missing."""
    seen = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(seen) < 2:
        return None
    share = min(1.0, rows / sum(seen.values()))
    sample = staged(labelled.sample(share, seed=7), "labelled-urls")
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, maxMemoryInMB=64).fit(_with_rates(sample, rates, own=True))


def judge(urls: DataFrame, rules: tuple[ListRule, ...] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``url``; columns of these names are replaced.

    ``labels`` has ``url`` and ``label`` (1: block); without it the URLs that
    rules decide are the labels. Where only one kind of label exists, all other
    URLs are allowed. A null url, or one without ``://``, has an empty host and
    path and goes to the model. Repeated rows are judged alike.
    """
    def parsed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"host": host(F.coalesce("url", F.lit(""))), "path": path(F.coalesce("url", F.lit("")))})

    ruled = parsed(urls).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    if labels is None:
        labels = ruled.where("_rule is not null").select("url", (F.col("_rule.verdict") == "block").cast("double").alias("label"))
    labelled = staged(lexical(parsed(labels.select("url", F.col("label").cast("double")))), "url-labels")
    rates = [block_rates(labelled, c) for c in ("suffix", "first_part")]
    rates = [staged(r, "block-rates") for r in rates]
    model = train(labelled, rates)
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    # only the url goes through the features, beside the columns packed away under one name
    packed = ruled.select(F.struct(*own).alias("_own"), "url", "host", "path", "_rule")
    if model is None:
        judged = packed.withColumn("prediction", F.lit(0.0))
    else:
        judged = model.transform(_with_rates(lexical(packed), rates))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("_own.*", "host", "path", F.col("_rule.name").alias("rule"),
                         F.coalesce(F.col("_rule.verdict"), guess).alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every page, and the rule behind it if there is one."""
    return judge(read(spark, folder, "pages").select("page_id", "url")).drop("url")
