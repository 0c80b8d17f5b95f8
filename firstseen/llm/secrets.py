"""Find secrets in texts, and weak candidates that only count beside their counterparts.

Credentials often come in parts: an access identifier, a secret, and the endpoint they open. A
long random-looking token alone is a weak candidate. It is reported when an identifier and an
endpoint stand within the same scope, which an interval join over the parts of a text decides.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs shorter than the least length fail as a whole, so the length may stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Parts of credentials.
WEAK = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}"
IDENTIFIER = r"""AKIA[A-Z0-9]{16,}|(?i:client_?id|access_?key_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[^\s"',;]+"""
ENDPOINT = r"""(?i:https?|wss?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|(?i:host|endpoint|server|region)["']?\x20*[:=]\x20*["']?[^\s"',;]+"""

SCOPE = 500  # characters between a weak secret and its counterparts, at most
_RUN = 500
_SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"
KINDS = ("assign", "access", "hex", "linked")


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _find(kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the matches of a pattern in ``text`` whose group has ``least`` characters or more.

    The lengths of the pieces between the matches, and of the matches, add up to their places. This is
    done for 500 matches at a time, because every addition to a list copies it. In the zipped
    array, field 0 is the match, 1 the group and 2 the piece before the match.
    """
    p = _literal(pattern)
    runs = f"""
        transform(sequence(0, (size(found) - 1) div {_RUN}), k -> slice(found, k * {_RUN} + 1, {_RUN}))"""
    starts = f"""
        aggregate(runs, array(0L), (a, run) -> array_append(a, element_at(a, -1)
          + aggregate(run, 0L, (n, m) -> n + length(m.`2`) + length(m.`0`))))"""
    spans = f"""
        aggregate(run, named_struct('at', element_at(starts, k + 1), 'spans', cast(array() as {_SPANS})),
          (a, m) -> named_struct(
            'at', a.at + length(m.`2`) + length(m.`0`),
            'spans', if(length(m.`1`) < {least}, a.spans, array_append(a.spans, named_struct(
              'start', a.at + length(m.`2`), 'end', a.at + length(m.`2`) + length(m.`0`), 'kind', '{kind}')))),
          a -> a.spans)"""
    found = f"""
        arrays_zip(regexp_extract_all(text, {p}, 0), regexp_extract_all(text, {p}, {group}),
                   slice(split(text, {p}, -1), 1, size(regexp_extract_all(text, {p}, 0))))"""
    # A transform of a single element gives a value a name, so that it is built once.
    return F.expr(f"""
        case when text rlike {p} then
          flatten(flatten(transform(array({found}), found -> flatten(transform(array({runs}), runs ->
            flatten(transform(array({starts}), starts -> transform(runs, (run, k) -> {spans}))))))))
        else cast(array() as {_SPANS}) end""")


def _ordered(spans: str) -> Column:
    rank = "array_position(array('assign', 'access', 'hex', 'linked'), {}.kind)"
    return F.expr(f"""array_sort({spans}, (a, b) -> case when a.start < b.start then -1 when a.start > b.start then 1
                      else cast({rank.format('a')} - {rank.format('b')} as int) end)""")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets in every whole text of ``docs`` (doc_id, text).

    Returns doc_id and spans, an array of start, end (code points, end exclusive) and kind in
    order of start: assign (a value given to a secret's name), access (an access key), hex (a
    long hexadecimal run), and linked (a long token with an identifier and an endpoint within
    ``scope`` characters, where no other span covers it).

    Null and empty texts have no spans; a null doc_id is kept; repeated rows give a row each, with
    equal spans. Other columns are not read; an empty table gives an empty result.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text"), F.length("text")).alias("key"),
        F.concat(_find("assign", ASSIGN, 2, 6), _find("access", ACCESS), _find("hex", HEX)).alias("own"),
        F.when(F.col("text").rlike(WEAK), F.concat(
            _find("weak", WEAK), _find("identifier", IDENTIFIER), _find("endpoint", ENDPOINT))).alias("parts")).checkpoint()
    able = found.where("size(parts) > 2").dropDuplicates(["key"])
    parts = able.select("key", F.explode("parts").alias("p")).select("key", "p.*").withColumn("place", F.floor(F.col("start") / scope))
    # Weak tokens that another span covers don't count. Both are joined by the stretches of text that they touch.
    touched = F.explode(F.expr(f"sequence(start div {scope}, (end - 1) div {scope})"))
    weak = parts.where("kind = 'weak'")
    spans = able.select("key", F.explode("own").alias("s")).select("key", "s.start", "s.end").select(
        F.col("key").alias("its_key"), F.col("start").alias("its_start"), F.col("end").alias("its_end"), touched.alias("its_place"))
    covered = weak.select("key", "start", "end", touched.alias("touched")).join(
        spans, (F.col("key") == F.col("its_key")) & (F.col("touched") == F.col("its_place")) & (F.col("its_start") < F.col("end"))
        & (F.col("its_end") > F.col("start")), "left_semi").select("key", "start")
    weak = weak.join(covered, ["key", "start"], "left_anti")
    for kind in ("identifier", "endpoint"):
        # Counterparts stand in the same stretch of the text or in one beside it.
        other = parts.where(F.col("kind") == kind).select(
            F.col("key").alias("its_key"), F.col("start").alias("its_start"), F.explode(F.expr("sequence(place - 1, place + 1)")).alias("its_place"))
        weak = weak.join(other, (F.col("key") == F.col("its_key")) & (F.col("place") == F.col("its_place"))
                         & (F.abs(F.col("start") - F.col("its_start")) <= scope), "left_semi")
    linked = weak.groupBy("key").agg(F.collect_set(F.struct("start", "end", F.lit("linked").alias("kind"))).alias("linked"))
    return found.select("doc_id", "key", "own").join(linked, "key", "left").select(
        "doc_id", _ordered("concat(own, coalesce(linked, array()))").alias("spans"))
