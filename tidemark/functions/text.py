"""Text expressions: markup stripping, tokenising, counting.

Everything here is a built-in Spark expression (regular expressions and
higher-order array functions), so it runs inside whole-stage code generation
on the executors with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col_

WORD_RUN = r"[\p{L}\p{N}_]+"
WORD_RUN_2 = r"[\p{L}\p{N}_]{2,}"
PIECE = r"(?U)\S+"
UPPER = r"\p{IsUppercase}"

# Named character references decoded besides numeric ones.
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"'}

# Greeting words dropped from campaign texts before stop words.
GREETING_WORDS = ("dear", "hi", "avians")


# Characters that get a space on either side before a text is split into words.
PUNCTUATION = ".,!#?()=<>*/&}~^@|{"


def normalize_punctuation(text: Column | str) -> Column:
    """Set punctuation apart from words and squeeze runs of white space to one space."""
    spaced = F.regexp_replace(F.regexp_replace(col_(text), r"\.+", ". "), f"[{PUNCTUATION}]", " $0 ")
    return F.regexp_replace(spaced, r"(?U)\s{2,}", " ")


def _decode_numeric(code: Column) -> Column:
    """A code point number as a one-character string, or null outside Unicode."""
    valid = (code >= 1) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    as_hex = F.lpad(F.hex(code), 8, "0")
    return F.when(valid, F.decode(F.unhex(as_hex), "UTF-32"))


def _decode_chunk(chunk: Column) -> Column:
    """Decode one character reference at the start of a chunk that begins with ``&``."""
    dec = F.regexp_extract(chunk, r"^&#([0-9]{1,7});", 1)
    hx = F.regexp_extract(chunk, r"^&#[xX]([0-9a-fA-F]{1,6});", 1)
    named = F.regexp_extract(chunk, r"^&(amp|lt|gt|quot);", 1)
    dec_char = _decode_numeric(dec.try_cast("int"))
    hex_char = _decode_numeric(F.conv(hx, 16, 10).try_cast("int"))
    names = F.create_map(*[x for k, v in NAMED_ENTITIES.items() for x in (F.lit(k), F.lit(v))])
    named_char = F.element_at(names, named)

    def after(consumed: Column) -> Column:
        return F.substr(chunk, consumed + 1)

    return (
        F.when((F.length(dec) > 0) & dec_char.isNotNull(), F.concat(dec_char, after(F.length(dec) + 3)))
        .when((F.length(hx) > 0) & hex_char.isNotNull(), F.concat(hex_char, after(F.length(hx) + 4)))
        .when(F.length(named) > 0, F.concat(named_char, after(F.length(named) + 2)))
        .otherwise(chunk)
    )


def decode_entities(text: Column | str) -> Column:
    """Decode ``&amp; &lt; &gt; &quot;`` and numeric references in one pass.

    The text is cut before every ``&``; each piece decodes at most the one
    reference it starts with, so decoded output is never decoded again.
    """
    pieces = F.split(col_(text), "(?=&)")
    return F.array_join(F.transform(pieces, _decode_chunk), "")


def strip_html(text: Column | str) -> Column:
    """Markup removed, entities decoded, line breaks and tabs made spaces.

    Comments and script or style elements go with their content; any other
    tag (``<`` then a letter, ``/`` or ``!``, up to the next ``>``) is dropped
    and the text between tags kept. Runs of newline, tab and carriage return
    at either end are removed; each one left inside becomes one space.
    """
    t = col_(text)
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "")
    t = F.regexp_replace(t, r"<[a-zA-Z/!][^>]*>", "")
    t = decode_entities(t)
    t = F.regexp_replace(t, r"^[\n\t\r]+|[\n\t\r]+$", "")
    return F.regexp_replace(t, r"[\n\t\r]", " ")


def word_tokens(text: Column | str, pattern: str = WORD_RUN) -> Column:
    return F.regexp_extract_all(col_(text), F.lit(pattern), 0)


def lower_all(tokens: Column) -> Column:
    return F.transform(tokens, lambda x: F.lower(x))


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Remove tokens equal to any of ``words``, keeping order and repeats."""
    if not words:
        return tokens
    listed = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda x: ~F.array_contains(listed, x))


def drop_digits(tokens: Column) -> Column:
    return F.transform(tokens, lambda x: F.regexp_replace(x, r"\p{Nd}", ""))


def drop_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words; an empty token never matches one.

    Fine for short lists; for a full stop-word list over long texts use
    ``remove_stop_words``, which looks tokens up in a hash set on the JVM.
    """
    listed = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda x: (F.length(x) == 0) | ~F.array_contains(listed, x))


def remove_stop_words(df: DataFrame, column: str, stop_words: Sequence[str], out: str | None = None) -> DataFrame:
    """Drop stop words from an array column, keeping order and repeats.

    Uses MLlib's ``StopWordsRemover`` (a hash-set lookup per token, on the
    JVM), case-sensitive, so tokens must already be in the list's case.
    """
    from pyspark.ml.feature import StopWordsRemover

    target = out or column
    tmp = f"__{column}_kept"
    remover = StopWordsRemover(inputCol=column, outputCol=tmp, stopWords=list(stop_words), caseSensitive=True)
    kept = remover.transform(df)
    return kept.drop(column).withColumnRenamed(tmp, target) if target == column else kept.withColumnRenamed(tmp, target)


def literal_count(text: Column | str, literal: str) -> Column:
    """Non-overlapping occurrences of ``literal`` (case-sensitive)."""
    t = col_(text)
    return ((F.length(t) - F.length(F.replace(t, F.lit(literal), F.lit("")))) / len(literal)).cast("int")


def char_class_count(text: Column | str, chars: str) -> Column:
    """Characters of ``text`` that are any of ``chars``."""
    t = col_(text)
    return (F.length(t) - F.length(F.translate(t, chars, ""))).cast("int")


def regex_count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(col_(text), F.lit(pattern)).cast("int")


def pieces(text: Column | str) -> Column:
    """White-space separated pieces, with Unicode white space."""
    return F.regexp_extract_all(col_(text), F.lit(PIECE), 0)


def ngrams(tokens: Column, n: int) -> Column:
    """Adjacent ``n``-token sequences joined by one space."""
    if n == 1:
        return tokens
    size = F.size(tokens)
    idx = F.sequence(F.lit(1), size - n + 1)
    grams = F.transform(idx, lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))
