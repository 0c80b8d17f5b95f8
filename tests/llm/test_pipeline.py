import os

import corpus_pipeline
from firstseen.llm.store import stored


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        assert 0.7 * before <= docs.count() <= before, name
        before = docs.count()
    final = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert final.count() == before
    assert corpus_pipeline.STAGES[3][1](spark, docs, folder).where("text like '%@mail%.example.com%'").count() == 0


def _tables(spark, folder):
    """Labels and a benchmark for documents 0 to 79; all texts are made up for the test."""
    passage = " ".join(f"item{i}" for i in range(40))
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return passage


def test_odd_rows_in_every_stage(spark, tmp_path):
    folder = str(tmp_path)
    passage = _tables(spark, folder)
    good = [" ".join(f"w{i}x{k}" for k in range(30)) + "." for i in range(80)]
    rows = [(i, t if i % 4 else "$$ ## " * 9, "x", 1) for i, t in enumerate(good)]
    # Rows without an id, with a shared id, and repeated ones.
    more = [(None, f"{good[1]} me@mail.example", "x", 1), (None, passage, "x", 1), (7, "call me@mail.example", "x", 1), (7, "mail.example is no address", "x", 1),
            (None, None, "x", 1), (200, "", "x", 1), rows[5], rows[5]]
    schema = "doc_id long, text string, row string, _spans int"
    docs = spark.createDataFrame(rows + more, schema)
    stages = [stage for _, stage in corpus_pipeline.STAGES]

    rated = stages[0](spark, docs, folder)
    assert rated.columns == docs.columns and rated.where("text like '$$%'").count() < 20

    kept = [r.text for r in stages[1](spark, docs, folder).collect()]
    assert kept.count(good[5]) == 1 and kept.count(None) == 1 and kept.count("") == 1
    assert sum(t is not None and t.startswith(good[1]) for t in kept) == 1

    assert [r.text for r in stages[2](spark, docs, folder).collect() if r.text == passage] == []
    assert stages[2](spark, docs, folder).count() == docs.count() - 1

    masked = stages[3](spark, docs, folder)
    texts = [r.text for r in masked.collect()]
    assert masked.columns == docs.columns and len(texts) == docs.count()
    assert not any("me@mail" in (t or "") for t in texts) and "mail.example is no address" in texts

    assert stages[4](spark, docs, folder).count() == docs.count()
    for stage in stages:
        assert stage(spark, docs.limit(0), folder).collect() == []
