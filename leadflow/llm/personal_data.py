"""Personal data in texts: fixed patterns find the plain cases, and the words around these find more."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from leadflow.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Characters before the @ of an email address.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Possessive, and only from the first digit of a number on: long digit strings take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Anything else that could identify someone: groups of digits with capitals, such as 0221 555-17 or AB 123456 C.
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[A-Z]{0,4}[0-9][A-Z0-9]*+(?:[\x20().+/-]{1,2}[A-Z]{0,2}[0-9][A-Z0-9]*+)*+(?![A-Za-z0-9])")
_HANDLE = re.compile(r"[A-Za-z0-9._-]*[A-Za-z0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_MIN_DIGITS = 5

# Characters beside an identifier in which its neighbouring words are looked for.
_NEAR = 60
_LABEL_ENDS = (":", "=", "#")


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[bool, int, int]]:
    """Each @ with the characters that belong to it: (is an address, start, end)."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield True, start, done
        else:
            done = at + 1
            if handle := _HANDLE.match(text, at + 1):
                yield False, start, handle.end()
        at = text.find("@", done)


def plain_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every entity that the fixed patterns find, in order.

    Per kind the leftmost matches count, without overlaps: email addresses,
    IP addresses with parts up to 255, card numbers of 14 to 19 digits with a
    right check digit, and phone numbers of 10 to 15 digits after a plus.
    """
    found = [(start, 0, end) for is_address, start, end in _emails(text) if is_address]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGITS.sub("", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _candidates(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans that look like an identifier and touch none that was ``found``."""
    spans = [(start, end) for is_address, start, end in _emails(text) if not is_address]
    spans += [m.span() for m in _NUMBER.finditer(text) if m.end() - m.start() >= _MIN_DIGITS]
    free, place, reached = [], 0, 0
    for start, end in sorted(spans):
        while place < len(found) and found[place][0] < end:
            reached = max(reached, found[place][2])
            place += 1
        many_digits = "@" in text[start:end] or len(_NOT_DIGITS.sub("", text[start:end])) >= _MIN_DIGITS
        if start >= reached and many_digits:
            free.append((start, end))
            reached = end
    return free


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: a label before it, or two words before it, or one on each side."""
    words = lambda part: ["0" if any(c.isdigit() for c in w) else w.lower() for w in part.split()]
    left, right = words(text[max(0, start - _NEAR) : start]), words(text[end : end + _NEAR])
    if not left:
        return []
    if left[-1].endswith(_LABEL_ENDS):
        return [" ".join(left[-2:] if left[-1] in _LABEL_ENDS else left[-1:]) + " _"]
    two_before = [f"{left[-2]} {left[-1]} _"] if len(left) > 1 else []
    return two_before + ([f"{left[-1]} _ {right[0]}"] if right else [])


_SPAN = StructType().add("start", IntegerType()).add("kind", IntegerType()).add("end", IntegerType())
_MENTION = StructType(_SPAN.fields).add("text", StringType()).add("patterns", ArrayType(StringType()))


@F.arrow_udf(ArrayType(_MENTION))
def _mentions(texts: pa.Array) -> pa.Array:
    """Every entity and candidate of a text with the patterns around it; a candidate's kind is null."""
    rows = []
    for value in texts:
        text = value.as_py()
        found = plain_entities(text)
        spans = found + [(start, None, end) for start, end in _candidates(text, found)]
        rows.append(
            [
                {"start": s, "kind": k, "end": e, "text": "".join(text[s:e].lower().split()), "patterns": _contexts(text, s, e)}
                for s, k, e in spans
            ]
        )
    return pa.array(rows, pa.list_(pa.struct(
        [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("text", pa.string()), ("patterns", pa.list_(pa.string()))]
    )))


def trusted_patterns(mentions: DataFrame, min_confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """(pattern, kind, confidence) of the patterns that mostly surround one kind of personal data.

    ``mentions`` has one row for each (pattern, instance, kind); the kind is
    null for instances that no fixed pattern knows. Patterns and instances
    form a graph. Known instances score 1 for their kind. A pattern's
    confidence is the sum of its instances' scores over their number plus one,
    so a pattern needs several different instances, and repeated texts add
    nothing. Patterns of at least ``min_confidence`` then give their
    confidence to their unknown instances, which raises further patterns in
    the next round.
    """
    edges = materialize(mentions.distinct(), "pattern-instances")
    sizes = materialize(edges.groupBy("pattern").agg(F.count_distinct("instance").alias("n")), "pattern-sizes")
    known = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").cast("double").alias("score"))
    known = materialize(known, "pattern-seeds")
    unknown = edges.where("kind is null").select("pattern", "instance")

    def trusted(scores: DataFrame) -> DataFrame:
        rated = scores.groupBy("pattern", "kind").agg(F.sum("score").alias("score")).join(sizes, "pattern")
        rated = rated.select("pattern", "kind", F.round(F.col("score") / (F.col("n") + 1), 9).alias("confidence"))
        return materialize(rated.where(F.col("confidence") >= min_confidence), "trusted-patterns")

    patterns = trusted(known)
    for _ in range(rounds - 1):
        reached = unknown.join(patterns, "pattern").groupBy("instance", "kind").agg(F.max("confidence").alias("score"))
        learned = unknown.join(materialize(reached, "reached-instances"), "instance").select("pattern", "kind", "score")
        patterns = trusted(known.unionByName(learned))
    return patterns


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.8, rounds: int = 3, text_col: str = "text", into: str = "personal_data"
) -> DataFrame:
    """``docs`` without the text and with ``into``: an array of (start, kind, end, learned), in order.

    ``kind`` is the place in ``KINDS``; offsets count code points, and ``end``
    is exclusive. Entities in plain form are found by fixed patterns (see
    :func:`plain_entities`) and are always listed, also where kinds overlap.
    They teach which words stand around personal data, and identifiers of
    other forms between such words are added as ``learned``: phone numbers
    without a plus, card numbers with a typing error, addresses that lack a
    domain. Only strings with an @ or at least 5 digits are considered.

    Null and empty texts have none. Rows are scanned on their own, so repeated
    rows have equal results. Other columns pass through; one named ``into`` is
    replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, into)]
    found = docs.select(
        F.struct(*kept).alias("row") if kept else F.lit(None).alias("row"),
        F.monotonically_increasing_id().alias("number"),
        _mentions(F.coalesce(F.col(text_col), F.lit(""))).alias("mentions"),
    )
    hashed = F.transform(
        "mentions",
        lambda m: F.struct(m["start"], m["kind"], m["end"], F.xxhash64(m["text"]).alias("instance"), m["patterns"].alias("patterns")),
    )
    found = materialize(found.withColumn("mentions", hashed), "mentions")

    each = found.select("number", F.explode("mentions").alias("m")).select("number", "m.*")
    each = each.withColumn("pattern", F.explode("patterns")).drop("patterns")
    patterns = trusted_patterns(each.select("pattern", "instance", "kind"), min_confidence, rounds)

    best = F.max_by("kind", F.struct("confidence", -F.col("kind")))
    learned = (
        each.where("kind is null").drop("kind").join(patterns, "pattern")
        .groupBy("number", "start", "end").agg(best.alias("kind"))
        .groupBy("number").agg(F.collect_list(F.struct("start", "kind", "end", F.lit(True).alias("learned"))).alias("learned"))
    )
    plain = F.transform(
        F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["start"], m["kind"], m["end"], F.lit(False).alias("learned"))
    )
    spans = F.when(F.col("learned").isNull(), plain).otherwise(F.array_sort(F.concat(plain, "learned")))
    joined = found.join(materialize(learned, "learned-spans"), "number", "left")
    return joined.select(*(F.col("row")[c].alias(c) for c in kept), spans.alias(into))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
