"""Lenient JSON decoding of record keys and values.

A key or value is read as UTF-8 text holding one JSON value. Single-quoted
strings and names are accepted, text after the first complete value is ignored
and a repeated object field keeps its last value. Invalid UTF-8, empty input,
cut-off input, NaN or Infinity, unquoted names and other syntax errors make the
field malformed. Decoding yields a VARIANT column, parsed once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parser options: only single quotes are lenient; everything else is strict JSON.
JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def parse_json_bytes(raw: Column) -> Column:
    """Decode UTF-8 bytes (or text) holding one JSON value into a VARIANT; NULL when malformed or absent."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), F.from_json(text, "variant", JSON_OPTIONS))


def decode(records: DataFrame) -> DataFrame:
    """Add decoded ``key_doc`` and ``value_doc`` plus the malformed flags to raw records.

    Added columns:
      key_bad     record key present but not decodable
      value_bad   value present but not decodable
      malformed   key_bad or value_bad; both documents are then discarded
      has_value   a decodable value is present (not a tombstone, not malformed)
      doc         the decoded value, NULL when absent or discarded
    The parse runs in its own projection so each payload is parsed once even
    when several key paths read from it.
    """
    parsed = records.withColumns({
        "_key_doc": parse_json_bytes(F.col("key")),
        "_value_doc": parse_json_bytes(F.col("value")),
    })
    key_bad = F.col("key").isNotNull() & F.col("_key_doc").isNull()
    value_bad = F.col("value").isNotNull() & F.col("_value_doc").isNull()
    flagged = parsed.withColumns({"key_bad": key_bad, "value_bad": value_bad})
    malformed = F.col("key_bad") | F.col("value_bad")
    return (flagged
            .withColumn("malformed", malformed)
            .withColumn("has_value", F.col("value").isNotNull() & ~F.col("malformed"))
            .withColumn("key_doc", F.when(~F.col("malformed"), F.col("_key_doc")))
            .withColumn("doc", F.when(~F.col("malformed"), F.col("_value_doc")))
            .drop("_key_doc", "_value_doc"))


def decoded_view(records: DataFrame) -> DataFrame:
    """Per record: position, malformed and has_value flags and the documents as JSON text."""
    d = decode(records)
    return d.select("topic", "partition", "offset", "malformed", "has_value",
                    F.to_json("key_doc").alias("key_json"),
                    F.to_json("doc").alias("value_json"))
