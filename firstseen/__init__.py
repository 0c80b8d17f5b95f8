"""firstseen: measure uniqueness and repetition in topics of JSON messages on Spark.

The library decodes schemaless records, builds a composite message key from
dotted paths into each message, labels every record ``unique`` (first record of
its key), ``non_unique`` (a later one) or ``unparsed`` (no readable key), counts
the labels in tumbling windows and publishes cumulative totals as metric points.
Everything runs as DataFrame jobs, in batch or as Structured Streaming queries.
"""

UNPARSED = "unparsed"
UNIQUE = "unique"
NON_UNIQUE = "non_unique"
LABELS = (UNIQUE, NON_UNIQUE, UNPARSED)
# Records without a time sort after every timed record, at this instant.
LATEST_TIME = "9999-12-31 23:59:59.999999"

__all__ = ["UNPARSED", "UNIQUE", "NON_UNIQUE", "LABELS", "LATEST_TIME"]
