"""Finding personal data and secrets in text.

Strict patterns find e-mail and IP addresses, card and phone numbers. A
semi-Markov conditional random field then reads the surroundings of digits, ``@``
signs, assigned secrets and long unbroken tokens, and adds what the patterns miss, such as access tokens. It scores
whole candidate spans of up to ``LONGEST`` tokens by their features, and
dynamic programming picks the best division of the tokens into spans with
their kinds. The field is trained on the strict patterns' finds
and assigned secrets, a bounded number of each kind drawn from all texts.
Some are learned in a second form as well, so that the field doesn't lean on
a plus sign or on digits where another writer would leave them out.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read
from tidemark.session import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
#: Tokens in a span at most: account numbers in groups of four have up to nine, phone numbers in pairs up to seven.
LONGEST = 10
#: Stretches that the field is trained on at most: of each kind, and without any.
TRAINING_EACH, TRAINING_PLAIN = 100, 300
#: Tokens on either side of an example, and characters of a stretch, in training at most.
AROUND, TRAINING_CHARS = 4, 2000
ROUNDS, RATE = 20, 0.5
#: Tokens of a stretch whose features are held at a time.
AT_ONCE = 4096

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i)\b(?:token|secret|password|api_?key)\s*[=:]\s*[\"']([^\"'\s]{12,})[\"']")
# a name and its = or : are a token of their own where a value follows at once; web addresses stay whole
_TOKEN = re.compile(r"[^\s=:]*[=:]+[\"']?(?=[^\s=:\"'/])|\S+")
_MARK = re.compile(r"[0-9@]")
_NAMED = r"(?i:token|secret|password|api_?key)[\"']?\s*[=:]"
_LONG = r"[A-Za-z0-9+/_=-]{20}"
#: What a text must hold to have anything to find, for Spark and Python alike.
MARKS = f"[0-9@]|{_NAMED}|{_LONG}"
_OPENS = re.compile(rf"{_NAMED}\s*[\"']?\S|{_LONG}")
_ASSIGNED = re.compile(rf"{_NAMED}\s*[\"']?")
_EDGE = "\"'.,;:!?()[]{}<>#$%&*|"
_OPENING = _EDGE.replace("(", "")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as in card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """Finds of the strict patterns by start, then kind; those of one kind never overlap."""
    found: list[Span] = []
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens around those with a digit or ``@``, assigned secrets and long tokens, with one more token on either side."""
    before, run, open_ = None, [], False
    opens = _OPENS.finditer(text)
    at = next(opens, None)
    for m in _TOKEN.finditer(text):
        while at and at.end() <= m.start():
            at = next(opens, None)
        if _MARK.search(m[0]) or at and at.start() < m.end():
            run += [before] if before and not run else []
            run.append(m.span())
            open_ = True
        elif open_:
            run.append(m.span())
            open_ = False
        elif run:
            yield run
            run = []
        before = m.span()
    if run:
        yield run


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its edges; an opening bracket or plus sign of a number stays."""
    span = text[start:end]
    start = end - len(span.lstrip(_OPENING))
    return start, max(start, end - len(span) + len(span.rstrip(_EDGE)))


FEATURES = 26


def _before(marks: np.ndarray) -> np.ndarray:
    """How many marks lie before each place, and before the end."""
    return np.concatenate([[0], np.cumsum(marks)])


def _luhn_sums(digits: np.ndarray) -> np.ndarray:
    """Running checksums with every even and every odd digit doubled."""
    doubled, odd = 2 * digits - 9 * (digits > 4), np.arange(len(digits)) % 2 == 1
    return np.stack([_before(np.where(odd, digits, doubled)), _before(np.where(odd, doubled, digits))])


def all_features(text: str, tokens: list[tuple[int, int]], count: int | None = None) -> np.ndarray:
    """What the spans look like that start at each of the first ``count`` tokens, by size, as zeros and ones."""
    low = max(0, tokens[0][0] - 40)
    part = text[low:tokens[-1][1] + 2]
    codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
    digit = (codes >= 48) & (codes <= 57)
    used = np.unique(codes)
    letter = np.isin(codes, used[[chr(c).isalpha() for c in used]])
    digits, letters, ats, dots, joins = map(_before, (digit, letter, codes == 64, codes == 46, (codes == 40) | (codes == 45)))
    gives = _before((codes == 61) | (codes == 58))
    assigned = np.zeros(len(codes) + 1, bool)
    assigned[[m.end() for m in _ASSIGNED.finditer(part)]] = True
    checks = _luhn_sums(codes[digit].astype(np.int64) - 48)
    at_places = np.append(np.flatnonzero(codes == 64), len(codes))
    # a number goes on where one space parts two digits
    on = np.zeros(len(codes) + 1, bool)
    on[1:-2] = digit[:-2] & (codes[1:-1] == 32) & digit[2:]

    whole = np.array(tokens) - low
    inner = np.array([_trim(part, a, b) for a, b in whole.tolist()])
    is_ip = np.array([b - a < 16 and dots[b] - dots[a] == 3 and bool(_IP.fullmatch(part, a, b)) and all(int(p) < 256 for p in part[a:b].split("."))
                      for a, b in inner.tolist()])
    marked = digits[whole[:, 1]] + ats[whole[:, 1]] > digits[whole[:, 0]] + ats[whole[:, 0]]
    marks = _before(marked)

    first = np.arange(len(tokens) if count is None else count)[:, None]
    size = np.arange(1, LONGEST + 1)[None, :]
    last = np.minimum(first + size, len(tokens)) - 1
    a, start = inner[first, 0], whole[first, 0]
    b = np.maximum(inner[last, 1], a)
    length, n, words = b - a, digits[b] - digits[a], letters[b] - letters[a]
    opens, one = codes[np.minimum(a, len(codes) - 1)], size == 1
    at = at_places[np.searchsorted(at_places, a)]
    check = checks[digits[b] % 2, digits[b]] - checks[digits[b] % 2, digits[a]]
    cut = on[np.maximum(start - 1, 0)] & digit[np.minimum(start, len(codes) - 1)] | on[whole[last, 1]]
    out = np.stack(np.broadcast_arrays(
        True, one, size == 2, size > 2, n == 0, (n > 0) & (n < 9), (n >= 9) & (n < 12), (n >= 12) & (n < 20), n >= 20,
        words == 0, (words > 0) & (n > 0), ats[b] - ats[a] == 1, dots[b] > dots[np.minimum(at, b)], one & is_ip[first],
        (n >= 12) & (n < 20) & (words == 0) & (check % 10 == 0), opens == 43, opens == 48, joins[b] > joins[a],
        one & (length >= 20), (length >= 12) & (words + n == length) & (words > 0) & (n > 3),
        gives[start] > gives[np.maximum(start - 3, 0)], marked[first] & marked[last], marks[last + 1] - marks[first] == size,
        one & (length >= 12), one & (length >= 12) & assigned[a], cut), axis=-1)
    return out * (first + size <= len(tokens))[..., None].astype(float)


def _parts(text: str, tokens: list[tuple[int, int]]) -> Iterator[np.ndarray]:
    """The features of a stretch, a bounded number of tokens at a time."""
    for i in range(0, len(tokens), AT_ONCE):
        yield all_features(text, tokens[i:i + AT_ONCE + LONGEST - 1], min(AT_ONCE, len(tokens) - i))


class SpanField:
    """Weights of span features for each kind, and of a kind following another; kind 0 is plain text."""

    def __init__(self, weights: np.ndarray | None = None, follows: np.ndarray | None = None):
        k = len(KINDS) + 1
        self.weights = np.zeros((k, FEATURES)) if weights is None else weights
        self.follows = np.zeros((k, k)) if follows is None else follows

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each start, size and kind; plain text has one token a span."""
        out = features @ self.weights.T
        out[:, 1:, 0] = -np.inf
        return out

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        """Log-sum of all divisions up to each place that end in each kind."""
        sums = np.full((len(scores) + 1, len(self.weights)), -np.inf)
        sums[0, 0] = 0
        goes_on = np.empty_like(sums)
        for end in range(1, len(sums)):
            goes_on[end - 1] = np.logaddexp.reduce(sums[end - 1][:, None] + self.follows, axis=0)
            sizes = np.arange(1, min(LONGEST, end) + 1)
            sums[end] = np.logaddexp.reduce(goes_on[end - sizes] + scores[end - sizes, sizes - 1], axis=0)
        return sums

    def _backward(self, scores: np.ndarray) -> np.ndarray:
        """Log-sum of all divisions of what follows each place, after each kind; places past the end have none."""
        sums = np.full((len(scores) + LONGEST, len(self.weights)), -np.inf)
        sums[len(scores)] = 0
        for start in range(len(scores) - 1, -1, -1):
            ways = np.logaddexp.reduce(scores[start] + sums[start + 1:start + LONGEST + 1], axis=0)
            sums[start] = np.logaddexp.reduce(self.follows + ways, axis=1)
        return sums

    def learn(self, features: np.ndarray, spans: list[tuple[int, int, int]], rate: float) -> None:
        """One step up the likelihood of the given division into spans of (start, size, kind)."""
        scores = self.scores(features)
        before, after = self._forward(scores), self._backward(scores)
        rest = scores + after[np.arange(len(scores))[:, None] + np.arange(1, LONGEST + 1)]
        chance = np.exp(before[:-1, None, :, None] + self.follows + rest[:, :, None, :] - np.logaddexp.reduce(before[-1]))
        weights = -np.einsum("nsk,nsf->kf", chance.sum(axis=2), features)
        follows = -chance.sum(axis=(0, 1))
        last = 0
        for start, size, kind in spans:
            weights[kind] += features[start, size - 1]
            follows[last, kind] += 1
            last = kind
        self.weights += rate * weights / len(features)
        self.follows += rate * follows / len(features)

    def best(self, parts: Iterable[np.ndarray], count: int) -> list[tuple[int, int, int]]:
        """The most likely division of ``count`` tokens, as (start, size, kind) of the spans that aren't plain text.

        ``parts`` holds the tokens' features in order, so that those of a long stretch need not be held at once.
        """
        k = len(self.weights)
        top = np.full((count + LONGEST, k), -np.inf)
        top[0, 0] = 0
        sizes, earlier = np.zeros(top.shape, np.int8), np.zeros((count, k), np.int8)
        size = np.broadcast_to(np.arange(1, LONGEST + 1, dtype=np.int8)[:, None], (LONGEST, k))
        start = 0
        for features in parts:
            for scores in self.scores(features):
                ways = top[start][:, None] + self.follows
                earlier[start] = ways.argmax(axis=0)
                reached = scores + ways.max(axis=0)
                start += 1
                ahead = top[start:start + LONGEST]
                np.copyto(sizes[start:start + LONGEST], size, where=reached > ahead)
                np.maximum(ahead, reached, out=ahead)
        found, end, kind = [], count, int(top[count].argmax())
        while end:
            size = int(sizes[end, kind])
            if kind:
                found.append((end - size, size, kind))
            end, kind = end - size, int(earlier[end - size, kind])
        return found[::-1]


def _known(text: str) -> list[Span]:
    return sorted(strict_spans(text) + [("secret", *m.span(1)) for m in _SECRET.finditer(text)], key=lambda s: s[1:])


def _surroundings(text: str) -> Iterator[tuple[int, str]]:
    """Each known span's number of its kind and the text around it, up to the next known span; 0 for stretches without any."""
    known, at = _known(text), 0
    for tokens in stretches(text):
        starts, plain = [a for a, _ in tokens], True
        while at < len(known) and known[at][1] < tokens[-1][1]:
            kind, start, end = known[at]
            first, last = max(bisect_right(starts, start) - 1, 0), bisect_left(starts, end)
            low, high = max(first - AROUND, 0), min(last + AROUND, len(tokens))
            while at and low < first and tokens[low][0] < known[at - 1][2]:
                low += 1
            while at + 1 < len(known) and high > last and tokens[high - 1][1] > known[at + 1][1]:
                high -= 1
            yield KINDS.index(kind) + 1, text[tokens[low][0]:tokens[high - 1][1]]
            at, plain = at + 1, False
        if plain:
            yield 0, text[starts[0]:tokens[:2 * AROUND][-1][1]]


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each kind, the stretches with the lowest hashes in a task."""
    drawn: list[dict[str, int]] = [{} for _ in range(len(KINDS) + 1)]

    def lowest(kind: int) -> dict[str, int]:
        return dict(sorted(drawn[kind].items(), key=lambda x: (x[1], x[0]))[:TRAINING_EACH if kind else TRAINING_PLAIN])

    for batch in batches:
        for value in batch.column(0):
            for kind, part in _surroundings(value.as_py()):
                if len(part) <= TRAINING_CHARS:
                    drawn[kind][part] = crc32(part.encode("utf-8", "surrogatepass"))
                    if len(drawn[kind]) > 2000:
                        drawn[kind] = lowest(kind)
    rows = [(kind, part, n) for kind in range(len(drawn)) for part, n in lowest(kind).items()]
    yield pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(zip(*rows) if rows else ((),) * 3, (pa.int32(), pa.string(), pa.int64()))], names=["kind", "text", "n"])


Example = tuple[np.ndarray, list[tuple[int, int, int]]]


def _examples(text: str, known: list[Span] | None = None) -> Iterator[Example]:
    """Stretches of a text, divided by the known spans; none with a longer one than a span can be.

    Unless given, these are what the strict patterns and assigned secrets show.
    """
    known = _known(text) if known is None else known
    for tokens in stretches(text):
        spans, at = [], 0
        while at < len(tokens):
            start = tokens[at][0]
            hit = next((k for k in known if k[1] < tokens[at][1] and k[2] > start), None)
            size = sum(s < hit[2] and e > hit[1] for s, e in tokens[at:]) if hit else 1
            spans.append((at, size, KINDS.index(hit[0]) + 1 if hit else 0))
            at += size
        if all(size <= LONGEST for _, size, _ in spans):
            yield all_features(text, tokens), spans


def _other_forms(text: str) -> Iterator[Example]:
    """A lone phone number written at home in pairs, beside a plain row of numbers; a lone secret in letters, half as long."""
    known = _known(text)
    if len(known) != 1 or known[0][0] not in ("phone", "secret"):
        return
    (kind, start, end), = known
    if kind == "secret":
        letters = "".join(chr(ord("g") + int(c)) if "0" <= c <= "9" else c for c in text[start:end])
        short = letters[:max(12, len(letters) // 2)]
        yield from _examples(text[:start] + short + text[end:], [(kind, start, start + len(short))])
        return
    digits = _digits(text[start:end])[-9:]
    for lead, kinds in (("0", [kind]), ("3", [])):
        pairs = " ".join((lead + digits)[i:i + 2] for i in range(0, 10, 2))
        yield from _examples(text[:start] + pairs + text[end:], [(x, start, start + len(pairs)) for x in kinds])


def train(docs: DataFrame, text: str = "text") -> SpanField | None:
    """A field trained on a bounded number of stretches of each kind, from all texts; None where no text has an example."""
    ship_package(docs.sparkSession)
    drawn = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(MARKS)).mapInArrow(_draw, "kind int, text string, n long").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("n", "text"))
    rows = drawn.withColumn("place", place).where(
        F.col("place") <= F.when(F.col("kind") > 0, TRAINING_EACH).otherwise(TRAINING_PLAIN)).orderBy("n", "text", "kind").collect()
    examples = [e for r in rows for form in (_examples, _other_forms) for e in form(r["text"])]
    if not any(kind for _, spans in examples for _, _, kind in spans):
        return None
    field = SpanField()
    for n in range(ROUNDS):
        for features, spans in examples:
            field.learn(features, spans, RATE / (1 + n / 4))
    return field


def added_spans(text: str, known: list[Span], field: SpanField) -> list[Span]:
    """What the field finds outside the known spans, which are sorted by start."""
    starts = [start for _, start, _ in known]
    ends = list(accumulate((end for _, _, end in known), max))
    found = []
    for tokens in stretches(text):
        for first, size, kind in field.best(_parts(text, tokens), len(tokens)):
            start, end = _trim(text, tokens[first][0], tokens[first + size - 1][1])
            earlier = bisect_left(starts, end)
            if start < end and not (earlier and ends[earlier - 1] > start):
                found.append((KINDS[kind - 1], start, end))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))


def _finder(field: SpanField | None):
    @F.arrow_udf("array<struct<kind:string,start:long,end:long,strict:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for value in batch:
                text = value.as_py()
                strict = strict_spans(text) if text else []
                more = added_spans(text, strict, field) if text and field else []
                both = [(*s, True) for s in strict] + [(*s, False) for s in more]
                out.append([{"kind": k, "start": a, "end": b, "strict": s}
                            for k, a, b, s in sorted(both, key=lambda s: (s[1], KINDS.index(s[0])))])
            yield pa.array(out, _SPANS)

    return find


def find_personal_data(docs: DataFrame, into: str, text: str = "text", field: SpanField | None = None) -> DataFrame:
    """Add column ``into``: spans of ``kind``, ``start``, ``end`` (code points) and ``strict``, by start and kind.

    ``strict`` is true for the patterns' finds. Null and empty texts have no
    spans, repeated rows have equal ones, and an empty table stays empty. Very
    long texts are read whole, in time that grows with their length. A column
    named like ``into`` is replaced. Without a trained field only the patterns
    are used.
    """
    ship_package(docs.sparkSession)
    # other texts have no stretch and no strict find, so they needn't reach Python
    return docs.withColumn(into, _finder(field)(F.when(F.col(text).rlike(MARKS), F.col(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where each lies."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, "found", field=train(docs))
    strict = F.filter("found", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
