"""Formatting chat turns with typed content parts for training.

A turn's content is a list of parts: text, or an image, audio clip or document
that is stored elsewhere. A visitor, one expression per kind of part, turns
each part into a segment of the formatted conversation. Text is escaped, and
an attachment becomes a placeholder; the attachments are listed in the order
of their placeholders with the number of tokens each will expand to.

The template reads ``<|turn|>ROLE<|says|>CONTENT<|end|>`` for each turn. In
texts and roles every ``<`` is followed by ``!``, so no text can form a marker
and ``unescape`` gives back the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Image pixels along each side of the patch that one token stands for.
PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 600

#: ``text`` holds the text of a text part and the location of any other;
#: ``size`` holds width and height in pixels, seconds, or pages.
PART = "struct<kind:string,text:string,size:array<double>>"
_SEGMENT = "array<struct<text:string,loss:boolean,ref:string,tokens:bigint>>"


def escape(text: Column) -> Column:
    """The text with every ``<`` marked; empty for null."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<!"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<!"), F.lit("<"))


def text_content(text: Column) -> Column:
    """Content of a single text part; a null text is an empty one."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("array<double>").alias("size"))).cast(f"array<{PART}>")


def _tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; one where its size is unknown."""
    first, second = F.get(part["size"], F.lit(0)), F.get(part["size"], F.lit(1))
    n = (F.when(part["kind"] == "image", F.ceil(first / PATCH) * F.ceil(second / PATCH))
         .when(part["kind"] == "audio", F.ceil(first * AUDIO_TOKENS_PER_SECOND))
         .when(part["kind"] == "document", F.ceil(first * DOCUMENT_TOKENS_PER_PAGE)))
    return F.greatest(F.coalesce(n, F.lit(1)), F.lit(1)).cast("long")


def _segment(text: Column, loss: Column, ref: Column | None = None, tokens: Column | None = None) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"),
                    (F.lit(None) if ref is None else ref).cast("string").alias("ref"),
                    (F.lit(None) if tokens is None else tokens).cast("long").alias("tokens"))


def visit(part: Column, learned: Column) -> Column:
    """The segment of one part; only text is learned, placeholders never are.

    A placeholder is named after its part's kind. Names of the template's own
    markers get an underscore, so no part can form a marker.
    """
    kind = F.coalesce(part["kind"], F.lit("text"))
    name = F.regexp_replace(F.regexp_replace(kind, r"[^A-Za-z0-9_]", "_"), "^(turn|says|end)$", "$1_")
    return F.when(kind == "text", _segment(escape(part["text"]), learned)).otherwise(
        _segment(F.concat(F.lit("<|"), name, F.lit("|>")),
                 F.lit(False), F.coalesce(part["text"], F.lit("")), _tokens(part)))


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Add ``segments`` to each row with ``role`` and ``content``, row by row.

    The learning loss applies to the texts of ``learned_role``. A null role is
    an empty one; null content has no parts.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    fixed = F.lit(False)
    body = F.transform(F.coalesce(F.col("content"), F.array().cast(f"array<{PART}>")),
                       lambda p: visit(p, role == learned_role))
    return turns.withColumn("segments", F.concat(
        F.array(_segment(F.concat(F.lit(TURN), escape(role), F.lit(SAYS)), fixed)), body,
        F.array(_segment(F.lit(END), fixed))).cast(_SEGMENT))


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One formatted conversation per key, its turns in order.

    Returns the key, ``formatted``, ``segments`` (the same string in pieces,
    each with its loss flag) and ``attachments`` (reference and token count, in
    the order of their placeholders). Turns with equal numbers are ordered by
    role and content, null numbers first; repeated rows all stay. An empty
    table gives no rows. A conversation is one training example and has to fit
    a row; the formatting itself happens before the turns come together.
    """
    parts = format_turns(turns).groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(F.col(order), F.col("role"), F.col("segments")))).alias("turns"))
    segments = parts.select(key, F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"))
    return segments.select(
        key, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments",
        F.transform(F.filter("segments", lambda s: s["ref"].isNotNull()),
                    lambda s: F.struct(s["ref"].alias("ref"), s["tokens"].alias("tokens"))).alias("attachments"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text.

    Attachments stay in the text as their placeholders.
    """
    pieces = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(p, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SAYS, -1), END, 1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that the loss applies to, unescaped, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, read back from the formatted text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. They show
    whether a formatted data set still holds every turn unchanged.
    """
    turns = turns.select("conv_id", "turn", "role", text_content(F.col("text")).alias("content"))
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
