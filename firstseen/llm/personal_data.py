"""Find personal data by patterns, and unseen identifiers by the contexts that patterns lead to.

Pattern matches are the seeds. The words around seeds induce lexical patterns: the two words before
a value. Patterns and the values they extract form a graph, which is scored in rounds: a pattern is as
good as the values it finds, a value as good as the patterns that find it. Patterns of high confidence
mark values that no base pattern matches, and these are seeds for the next patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins with a run of digits and takes runs as a whole, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_DIGIT = re.compile(r"[0-9]")
# What a context may reveal: a token with at least this many digits.
_TOKEN = re.compile(r"[^\s\"'<>(),;=]+")
_DIGITS = 5
_WORD = re.compile(r"[^\W\d_]+")
_REACH = 60  # characters before a value in which its two context words stand


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each run of address characters before an @ is looked at once, however long it is."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = len(text[done:at].rstrip(_LOCAL)) + done
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        done = max(done, at + 1)
        at = text.find("@", done)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _luhn(digits: str) -> bool:
    twice = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def find_base(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every base match, by start and then kind."""
    found = [(i, j, "email") for i, j in _emails(text)]
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _context(text: str, start: int) -> str | None:
    """The two words before a value, lower-cased; none if there are fewer."""
    words = _WORD.findall(text[max(0, start - _REACH):start])
    return " ".join(words[-2:]).lower() if len(words) > 1 else None


def find_values(text: str) -> list[dict]:
    """Every base match and every other identifier-like token, with its context."""
    if "@" not in text and not _DIGIT.search(text):
        return []
    base = find_base(text)
    found = [{"start": i, "end": j, "kind": kind} for i, j, kind in base]
    ends, last = sorted((i, j) for i, j, _ in base), 0
    for m in _TOKEN.finditer(text):
        token = m[0].rstrip(".:!?")
        if len(token) < _DIGITS or len(_NOT_DIGIT.sub("", token)) < _DIGITS:
            continue
        while last < len(ends) and ends[last][1] <= m.start():
            last += 1
        if last == len(ends) or ends[last][0] >= m.start() + len(token):
            found.append({"start": m.start(), "end": m.start() + len(token), "kind": None})
    for v in found:
        v |= {"context": _context(text, v["start"]), "value": text[v["start"]:v["end"]]}
    return found


_SPAN = "start: int, end: int, kind: string"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("found", pa.list_(pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("context", pa.string()), ("value", pa.string())])))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            found = [find_values(text) if text else [] for text in map(pa.StringScalar.as_py, rows.column("text"))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, _SCHEMA.field("found").type)], schema=_SCHEMA)


def score_contexts(edges: DataFrame, rounds: int = 3) -> DataFrame:
    """Columns context, confidence and seeds from edges (context, value, seed).

    In each round a context is as good as the mean of its distinct values, with one bad value
    added, and a value that is no seed becomes as good as its best context.
    """
    edges = edges.withColumn("worth", F.col("seed").cast("double"))
    for step in range(rounds):
        scored = edges.groupBy("context").agg(
            (F.sum("worth") / (F.count("*") + 1)).alias("confidence"), F.sum(F.col("seed").cast("int")).alias("seeds"))
        if step < rounds - 1:
            worth = edges.join(scored, "context").groupBy("value").agg(F.max("confidence").alias("best"))
            edges = edges.drop("worth").join(worth, "value").select(
                "context", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("worth")).checkpoint()
    return scored


def _learn(edges: DataFrame, confidence: float, seeds: int, hops: int) -> DataFrame:
    """The contexts that introduce personal data, from edges (context, value, seed).

    Values after such contexts are seeds of the next hop, until a hop finds no further context.
    """
    known = 0
    for hop in range(hops):
        useful = edges.groupBy("context").agg(F.max("seed").alias("any")).where("any").select("context")
        good = (score_contexts(edges.join(useful, "context")).where((F.col("confidence") >= confidence) & (F.col("seeds") >= seeds))
                .select("context").checkpoint())
        now = good.count()
        if now == known or hop == hops - 1:
            break
        known = now
        found = edges.where("not seed").join(good, "context").select("value").distinct().withColumn("found", F.lit(True))
        edges = edges.join(found, "value", "left").select(
            "context", "value", (F.col("seed") | F.col("found").isNotNull()).alias("seed")).checkpoint()
    return good


def find_personal_data(docs: DataFrame, confidence: float = 0.6, seeds: int = 3, hops: int = 4) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id and spans, an array of start, end (code points, end exclusive) and kind in
    order of start: email, ip, card and phone by pattern, and ``context`` for tokens with five
    digits or more that no pattern matches but whose two preceding words introduce personal data
    elsewhere: with ``seeds`` distinct known values at least, and ``confidence`` over all the values
    found after them. Pattern matches are known at first, then also what such words introduce, for
    ``hops`` rounds at most.

    Null and empty texts have no spans. A null doc_id is kept, with pattern spans only. Repeated
    rows give a row each, with equal spans. Other columns are not read; an empty table gives an
    empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = docs.mapInArrow(_scan, f"doc_id long, found array<struct<{_SPAN}, context: string, value: string>>").checkpoint()
    values = scanned.select("doc_id", F.explode("found").alias("v")).select("doc_id", "v.*").where("context is not null")
    edges = values.groupBy("context", "value").agg(F.max(F.col("kind").isNotNull()).alias("seed")).checkpoint()
    good = _learn(edges, confidence, seeds, hops)
    more = (values.where("kind is null and doc_id is not null").join(good, "context")
            .select("doc_id", F.struct("start", "end", F.lit("context").alias("kind")).alias("span"))
            .groupBy("doc_id").agg(F.collect_set("span").alias("more")))
    own = F.expr("transform(filter(found, v -> v.kind is not null), v -> struct(v.start as start, v.end as end, v.kind as kind))")
    rank = "array_position(array('email', 'ip', 'card', 'phone', 'context'), {}.kind)"
    every = ("array_sort(concat(own, coalesce(more, array())), (a, b) -> "
             "case when a.start < b.start then -1 when a.start > b.start then 1 "
             f"else cast({rank.format('a')} - {rank.format('b')} as int) end)")
    return scanned.select("doc_id", own.alias("own")).join(more, "doc_id", "left").select("doc_id", F.expr(every).alias("spans"))


def mask(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""
    return F.expr(f"""
        aggregate(coalesce({spans}, array()), named_struct('at', 0, 'out', ''),
          (a, s) -> if(s.end <= a.at, a, named_struct('at', s.end, 'out', concat(
            a.out, if(s.start < a.at, '', concat(substring({text}, a.at + 1, s.start - a.at), '[', s.kind, ']'))))),
          a -> concat(a.out, substring({text}, a.at + 1)))""")
