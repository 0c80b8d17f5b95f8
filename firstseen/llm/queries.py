"""Ready jobs over the tables of a folder, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen.llm.alignment import align_tokenizers
from firstseen.llm.bpe import encode_and_decode
from firstseen.llm.collocations import find_collocations
from firstseen.llm.language_model import score_texts
from firstseen.llm.leaks import find_leaks
from firstseen.llm.licences import scan_licences
from firstseen.llm.near_copies import near_copies
from firstseen.llm.near_vectors import near_vectors
from firstseen.llm.personal_data import find_personal_data
from firstseen.llm.quality import score_quality
from firstseen.llm.secrets import find_secrets
from firstseen.llm.token_files import SEGMENTS, read_token_files, write_token_files
from firstseen.llm.word_bpe import encode_words_and_decode
from firstseen.session import configure, scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the phrases that name one."""
    found = scan_licences(_table(spark, folder, "documents"))
    labels = F.array_sort(F.array_distinct("phrases.label"))
    more = F.array_sort(F.array_union("phrases.label", "notices.label"))
    share = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join(more, ",").alias("labels"),
        F.least(share, F.lit(1.0)).alias("score"), "notices")


def near_copy_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies; one document of each group is kept."""
    found = near_copies(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item of which the document repeats a passage."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from fitting."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    found = score_quality(_table(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded by byte-level BPE."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_and_decode(_table(spark, folder, "documents"), file)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, end: int = 2) -> DataFrame:
    """Every document's place and ids in token files, as read back from the files."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), file, path, end)
    found = read_token_files(spark.read.schema(SEGMENTS).parquet(path), with_ids=False)
    return found.select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def _digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, a digest of the spans of these kinds, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long) as n_{k}") for k in kinds],
        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    return _digests(find_personal_data(_table(spark, folder, "documents")), ("email", "ip", "card", "phone"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans."""
    return _digests(find_secrets(_table(spark, folder, "documents")), ("assign", "access", "hex"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links and group; one vector of each group is kept."""
    found = near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document; a seventh of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def word_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded by BPE with word ends."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_words_and_decode(_table(spark, folder, "documents"), file)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how common its matching tokens are."""
    own = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, folder, "documents"), os.path.join(own, "byte_bpe_50k.json"),
                            os.path.join(own, "piece_bpe_32k.model"))[0]


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return find_collocations(_table(spark, folder, "documents"))
