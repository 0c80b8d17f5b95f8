"""Small tables with odd rows. All texts are made up for the tests."""

SCHEMA = "doc_id long, text string, id long, n long, component_id string, word string, row long, spans string, bucket string"


def docs(spark, texts):
    """Documents numbered from 0, with further columns whose names the operators use inside."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, 7, None, "x", None, 1, "[]", "b") for i, t in rows], SCHEMA).repartition(3)


def with_odd_rows(spark, texts):
    """The texts, then null, empty, blank and very long ones, a row without an id and a repeated row."""
    found = docs(spark, [*texts, None, "", " \n\t ", "a" * 100_000, "ab 12 " * 20_000])
    return found.union(docs(spark, {None: "no id here"})).union(docs(spark, {0: texts[0]}))
