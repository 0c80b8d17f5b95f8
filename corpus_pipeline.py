"""From raw documents to token ids: rate, deduplicate, decontaminate, mask, encode.

Every stage takes the documents that the one before it kept. Results go to Parquet between the
stages, so a later stage never repeats an earlier one. Documents are rows of doc_id and text with
any further columns; all stages but the last return the same columns.

Decisions are joined back on a row number that is stored first, so rows without a doc_id, rows that share
one and repeated rows are each judged by their own text. An empty table passes every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen.llm.bpe import encode_and_decode
from firstseen.llm.leaks import find_leaks
from firstseen.llm.near_copies import near_copies
from firstseen.llm.personal_data import find_personal_data, mask
from firstseen.llm.quality import fit_quality, quality_of
from firstseen.llm.store import stored
from firstseen.session import configure

LEAST_QUALITY = 0.3


def _free(name: str, docs: DataFrame) -> str:
    """The name, made longer until no column has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str, DataFrame]:
    """The documents with a stored row number, its column's name, and the texts under that number as doc_id."""
    row = _free("row", docs)
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    return docs, row, docs.select(F.col(row).alias("doc_id"), "text")


def rate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of low quality; null and empty texts are rated as one empty line."""
    field, share = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_of(F.col("text"), field, share) >= LEAST_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies, repeated rows included; texts without words all stay."""
    docs, row, texts = _numbered(docs)
    copies = near_copies(texts).where("doc_id != component_id").select(F.col("doc_id").alias(row))
    return docs.join(stored(copies, "near-copies"), row, "left_anti").drop(row)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat a passage of the benchmark; null and empty texts stay."""
    docs, row, texts = _numbered(docs)
    leaks = find_leaks(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias(row)).distinct()
    return docs.join(stored(leaks, "leaks"), row, "left_anti").drop(row)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; n_chars follows where it is a column. All rows stay."""
    columns = docs.columns
    docs, row, texts = _numbered(docs)
    spans = _free("spans", docs)
    found = find_personal_data(texts).where("size(spans) > 0").select(F.col("doc_id").alias(row), F.col("spans").alias(spans))
    masked = docs.join(stored(found, "personal-data"), row, "left")
    masked = masked.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(mask("text", spans)))
    if "n_chars" in columns:
        masked = masked.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return masked.select(columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of what they decode to; null and empty texts have none."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", rate),
    ("near copies", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
