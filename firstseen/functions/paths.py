"""Dotted key paths into decoded messages: lookup, node kind and rendering as text.

A key path such as ``input.groupId`` is split at '.' and at '/' into segments;
inside a segment '~1' stands for '/' and '~0' for '~'. Each segment selects the
object field of exactly that name (case matters) or, on an array, the element at
the zero-based index the segment spells (digits, no leading zeros). A field whose
name contains '.' cannot be reached.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INDEX = re.compile(r"^(0|[1-9][0-9]{0,9})$")

KINDS = ("missing", "object", "array", "string", "number", "boolean", "null")


def split_path(path: str) -> list[str]:
    """Split a dotted key path into field segments.

    The dotted form drops trailing empty pieces (``"a."`` is ``a``), then each
    piece is split at '/' and its escapes are resolved.
    """
    pieces = path.split(".")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    segments = []
    for piece in pieces:
        for seg in piece.split("/"):
            segments.append(seg.replace("~1", "/").replace("~0", "~"))
    return segments


def step(node: Column, segment: str) -> Column:
    """Select one segment from a VARIANT node; NULL when it does not exist."""
    if '"' in segment and "'" in segment:  # no path can spell such a name
        return F.try_element_at(F.try_variant_get(node, "$", "map<string, variant>"), F.lit(segment))
    quote = "'" if '"' in segment else '"'
    field = F.try_variant_get(node, f"$[{quote}{segment}{quote}]", "variant")
    if _INDEX.match(segment) and int(segment) <= 2**31 - 1:
        element = F.try_variant_get(node, f"$[{segment}]", "variant")
        return F.coalesce(field, element)
    return field


def number_at(text: Column, path: str) -> Column:
    """The number that a key path reaches in JSON text, as written there up to the form of its fraction.

    NULL where a segment cannot be looked up in text, which is so for names with a single quote.
    """
    for segment in split_path(path):
        if "'" in segment:
            return F.lit(None).cast("string")
        field = F.get_json_object(text, f"$['{segment}']")
        text = F.coalesce(field, F.get_json_object(text, f"$[{segment}]")) if _INDEX.match(segment) else field
    return text


def node_at(doc: Column, path: str) -> Column:
    """The VARIANT node a key path reaches in a decoded document, NULL when missing."""
    node = doc
    for segment in split_path(path):
        node = step(node, segment)
    return node


def node_type(node: Column) -> Column:
    """Type name of a node (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``OBJECT<...>`` ...)."""
    return F.schema_of_variant(node)


def kind_of(node: Column, type_name: Column) -> Column:
    """missing, object, array, string, number, boolean or null."""
    return (F.when(node.isNull(), F.lit("missing"))
            .when(type_name.startswith("OBJECT"), F.lit("object"))
            .when(type_name.startswith("ARRAY"), F.lit("array"))
            .when(type_name == "STRING", F.lit("string"))
            .when(type_name == "BOOLEAN", F.lit("boolean"))
            .when(type_name == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def _integer_literal(type_name: Column) -> Column:
    # Integer literals decode as BIGINT, or as DECIMAL(p,0) with p >= 19 beyond 64 bits.
    big = (type_name.startswith("DECIMAL(") & type_name.endswith(",0)")
           & (F.regexp_extract(type_name, r"^DECIMAL\((\d+),0\)$", 1).cast("int") >= 19))
    return type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | big


# A double as Java prints it, in Spark SQL over a bound value x. Candidates are x
# correctly rounded to 1..17 significant digits; the first that reads back exactly
# wins. Single-element transforms bind intermediate values once.
_JAVA_DOUBLE_SQL = """element_at(transform(array({value}), x ->
  CASE WHEN x IS NULL THEN NULL
       WHEN isnan(x) OR abs(x) = double('infinity') OR x = 0 THEN cast(x AS string)
       ELSE element_at(transform(array(named_struct(
              't', element_at(filter(transform(sequence(0, 16), p -> printf(concat('%.', p, 'e'), x)),
                                     c -> cast(c AS double) = x), 1))), s ->
              element_at(transform(array(named_struct(
                  'ds', concat(regexp_extract(s.t, '^-?([0-9])', 1),
                               regexp_replace(regexp_extract(s.t, '^-?[0-9][.]?([0-9]*)e', 1), '0+$', '')),
                  'e', cast(regexp_extract(s.t, 'e([+-][0-9]+)$', 1) AS int))), w ->
                concat(IF(x < 0, '-', ''),
                  CASE WHEN abs(x) >= 1e-3 AND abs(x) < 1e7 THEN
                         CASE WHEN w.e >= 0
                              THEN concat(rpad(w.ds, w.e + 1, '0'), '.',
                                          IF(substr(w.ds, w.e + 2) = '', '0', substr(w.ds, w.e + 2)))
                              ELSE concat('0.', repeat('0', -w.e - 1), w.ds) END
                       ELSE concat(substr(w.ds, 1, 1), '.', IF(substr(w.ds, 2) = '', '0', substr(w.ds, 2)),
                                   'E', cast(w.e AS string)) END)), 1)), 1)
  END), 1)"""


def java_double_text(value_sql: str) -> Column:
    """A double (given as SQL, e.g. a column name) as Java prints it: the fewest
    significant digits that read back as the same double, at least one digit after
    the point, plain notation for 1e-3 <= |x| < 1e7 and d.dddE<n> otherwise
    (1.5, 100.0, 1.23456785E7, 1.0E-4). Only non-integer numbers in key paths
    reach this.
    """
    return F.expr(_JAVA_DOUBLE_SQL.format(value=value_sql))


def text_of(node: Column, type_name: Column, node_name: str, number: Column) -> Column:
    """Render a node as key text.

    missing, object and array give ''; JSON null gives 'null'; strings give their
    content unchanged; booleans give true or false; integer literals give their
    digits; other numbers give their double value in Java notation (shortest
    digits, at least one after the point, exponent form outside [1e-3, 1e7)).

    A parsed number no longer tells a very long integer, a whole number with a fraction and a
    negative zero from others, so ``number``, its text in the message, decides between these. It
    is looked up for such numbers only.
    """
    kind = kind_of(node, type_name)
    as_text = F.try_variant_get(node, "$", "string")
    value = F.try_variant_get(node, "$", "double")
    as_double = java_double_text(f"try_variant_get(`{node_name}`, '$', 'double')")
    # Of a repeated field the text has the first value and the node the last; then the node counts.
    written = F.transform(F.array(number), lambda n: F.when(n.try_cast("double") == value, n))
    # The lambda gives the text a name, so it is looked up once.
    other = F.transform(written, lambda n: (
        F.when(n.rlike("^-?[0-9]+$"), n)
        .when((value == 0) & n.startswith("-"), F.lit("-0.0"))
        .when(n.isNull() & _integer_literal(type_name), as_text)
        .otherwise(as_double)))
    return (F.when(kind.isin("missing", "object", "array"), F.lit(""))
            .when(kind == "null", F.lit("null"))
            .when(kind.isin("string", "boolean") | type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), as_text)
            .otherwise(F.element_at(other, 1)))
