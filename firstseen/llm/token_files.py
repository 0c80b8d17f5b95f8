"""Store token ids compactly with a range asymmetric numeral system, and read them back.

A file row is a segment: whole documents in doc_id order, a static table of the segment's token
frequencies, and independent blocks. All blocks share the table. A block interleaves 64 coder
states, so blocks and states are coded side by side with array operations. Every block records
where its tokens begin (its checkpoint) and a checksum, so any block can be decoded by itself.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W
from firstseen.llm.units import UnitTable

LANES = 64
BLOCK = 1 << 16       # tokens of a block, about
SEGMENT = 2_000_000   # tokens of a segment, about: one document at least
SCALE = 18            # frequencies of a table add up to 2 ** 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(SCALE)

SEGMENTS = ("bucket int, before long, doc_ids array<long>, sizes array<int>, symbols binary, frequencies binary, "
            "blocks array<struct<start: int, n: int, crc32: long, states: binary, words: binary>>")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2 ** SCALE, each at least one."""
    total = 1 << SCALE
    if len(counts) > total // 2:
        raise ValueError("too many distinct tokens for the frequency scale")
    out = np.maximum(1, counts * (total - len(counts)) // counts.sum())
    order = np.argsort(-counts, kind="stable")
    out[order[0]] += total - out.sum() if out.sum() <= total else 0
    while (over := out.sum() - total) > 0:
        take = np.minimum(out - 1, -(-(out - 1) * over // max(1, (out - 1).sum())))
        spare = np.cumsum(take[order])
        take[order] = np.clip(take[order] - np.maximum(spare - over, 0), 0, None)
        out = out - take
    return out


def _layout(n: int) -> tuple[int, int]:
    """Blocks, and the steps that each takes."""
    blocks = max(1, round(n / BLOCK))
    return blocks, -(-n // (blocks * LANES))


def encode_segment(tokens: np.ndarray) -> dict:
    """The table and blocks of one run of token ids."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    number = np.cumsum(counts > 0) - 1
    counts, index = counts[symbols], number[tokens]
    freq = frequencies(counts) if len(counts) else counts
    blocks, steps = _layout(len(tokens))
    own = np.full(blocks * steps * LANES, int(freq.argmax()) if len(freq) else 0, np.int64)
    own[:len(tokens)] = index
    table = own.reshape(blocks, steps, LANES)
    f, c = freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64)
    state = np.full((blocks, LANES), _LOW)
    limit = f << np.uint64(63 - SCALE)
    out: list = [None] * steps
    for step in range(steps - 1, -1, -1):
        symbol = table[:, step]
        full = state >= limit[symbol]
        out[step] = (full, (state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        part = f[symbol]
        high = state // part
        state = (high << _SHIFT) + (state - high * part) + c[symbol]
    words = np.concatenate([w for _, w in out]) if steps else np.zeros(0, np.uint32)
    home = np.concatenate([np.nonzero(m)[0] for m, _ in out]) if steps else np.zeros(0, int)
    order = np.argsort(home, kind="stable")
    at = np.searchsorted(home[order], np.arange(blocks + 1))
    words, size = words[order], steps * LANES
    return {"symbols": symbols.astype("<u4").tobytes(), "frequencies": freq.astype("<u4").tobytes(), "blocks": [
        {"start": k * size, "n": min(size, len(tokens) - k * size), "states": state[k].astype("<u8").tobytes(),
         "crc32": zlib.crc32(tokens[k * size:(k + 1) * size].astype("<u4").tobytes()),
         "words": words[at[k]:at[k + 1]].astype("<u4").tobytes()} for k in range(blocks) if steps]}


def decode_blocks(symbols: bytes, freq: bytes, blocks: list[dict]) -> list[np.ndarray]:
    """The token ids of each of the given blocks, which need not be all of the segment's."""
    if not blocks:
        return []
    symbol = np.frombuffer(symbols, "<u4")
    f = np.frombuffer(freq, "<u4").astype(np.uint64)
    c = np.cumsum(f) - f
    slots = np.repeat(np.arange(len(f)), f.astype(np.int64))
    state = np.stack([np.frombuffer(b["states"], "<u8") for b in blocks]).astype(np.uint64)
    words = np.concatenate([np.frombuffer(b["words"], "<u4") for b in blocks]).astype(np.uint64)
    sizes = np.array([len(b["words"]) // 4 for b in blocks])
    at = np.cumsum(sizes) - sizes
    steps = -(-max(b["n"] for b in blocks) // LANES)
    out = np.empty((len(blocks), steps, LANES), np.int64)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        own = slots[slot.astype(np.int64)]
        out[:, step] = own
        state = f[own] * (state >> _SHIFT) + slot - c[own]
        low = state < _LOW
        place = (at[:, None] + np.cumsum(low, axis=1) - 1)[low]
        # A block shorter than the others has no words left; what it decodes then is not used.
        state[low] = state[low] << _WORD | words[np.minimum(place, len(words) - 1)] if len(words) else state[low]
        at = at + low.sum(axis=1)
    found = [symbol[own.ravel()[:b["n"]]] for own, b in zip(out, blocks)]
    for ids, block in zip(found, blocks):
        if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError(f"damaged block at token {block['start']}")
    return found


_LOADED: dict[bytes, UnitTable] = {}


def byte_units(file: str) -> UnitTable:
    """The units of a byte-level tokenizer of the tokenizers library, built once per worker."""
    key = hashlib.sha256(file.encode()).digest()
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(file)
        tokenizer.encode_special_tokens = True
        _LOADED.clear()
        vocabulary = tokenizer.get_vocab()
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # a byte-level token has a character for each byte
            widths[number] = len(token)
        _LOADED[key] = UnitTable(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], widths)
    return _LOADED[key]


def _tokenize(batches: Iterator[pa.RecordBatch], file: str, end: int) -> Iterator[pa.RecordBatch]:
    units = byte_units(file)
    for rows in W.slices(batches):
        ids, at = units.texts(rows.column("text"))
        wide = int(ids.max(initial=end)) > 0xFFFF
        ids = np.insert(ids, at[1:], end).astype("<u4" if wide else "<u2")
        at = (at + np.arange(len(at))) * ids.itemsize
        yield pa.RecordBatch.from_arrays([
            rows.column("bucket"), rows.column("doc_id"), pa.array(np.full(rows.num_rows, wide)),
            pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)]),
        ], ["bucket", "doc_id", "wide", "ids"])


def _write_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("bucket", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
        ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(pa.struct([
            ("start", pa.int32()), ("n", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])))])
    bucket, before, docs, parts = None, 0, [], []

    def segment() -> pa.RecordBatch:
        tokens = np.concatenate(parts)
        row = {"bucket": bucket, "before": before, "doc_ids": docs, "sizes": [len(p) for p in parts]}
        return pa.RecordBatch.from_pylist([row | encode_segment(tokens)], schema)

    held = 0
    for batch in batches:
        for home, doc, wide, ids in zip(*(batch.column(k).to_pylist() for k in ("bucket", "doc_id", "wide", "ids"))):
            if docs and (home != bucket or held >= SEGMENT):
                yield segment()
                before, docs, parts, held = before + held, [], [], 0
            if home != bucket:
                bucket, before = home, 0
            docs.append(doc)
            parts.append(np.frombuffer(ids, "<u4" if wide else "<u2").astype(np.uint32))
            held += len(parts[-1])
    if docs:
        yield segment()


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write segments to ``path`` as Parquet.

    Each document's ids end with ``end``. Segments of a bucket, and buckets, follow each other in
    ascending doc_id order. ``tokenizer_file`` is a local file of the tokenizers library.

    Null and empty texts have the end id only. Rows without a doc_id come first; repeated rows
    are all written, one after another. Other columns are not read. An empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file = f.read()
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 100 * n)).first()[0] if n > 1 else None
    cuts = sorted(set(cuts or []))
    edges = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    bucket = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(edges, lambda c: c < F.col("doc_id"))))
    (docs.withColumn("bucket", bucket)
     .mapInArrow(partial(_tokenize, file=file, end=end), "bucket int, doc_id long, wide boolean, ids binary")
     .repartitionById(len(cuts) + 1, "bucket").sortWithinPartitions("bucket", "doc_id")
     .mapInArrow(_write_segments, SEGMENTS).write.mode("errorifexists").parquet(path))


def _read(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            own = {k: batch.column(k)[row].as_py() for k in ("bucket", "before", "doc_ids", "sizes", "symbols", "frequencies", "blocks")}
            found = decode_blocks(own["symbols"], own["frequencies"], own["blocks"])
            ids = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
            ends = np.concatenate([[0], np.cumsum(own["sizes"])]).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([
                pa.array([own["bucket"]] * len(own["doc_ids"]), pa.int32()), pa.array(own["before"] + ends[:-1]),
                pa.array(own["doc_ids"], pa.int64()), pa.array(np.diff(ends)),
                lists if with_ids else pa.nulls(len(lists), lists.type),
                pa.array([zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(ends[:-1], ends[1:])], pa.int64()),
            ], ["bucket", "start", "doc_id", "n_tokens", "ids", "crc32"])


def read_token_files(segments: DataFrame, with_ids: bool = True) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids and their crc32 from segments.

    Every block is decoded and checked. Without ``with_ids`` the ids themselves come back null.
    """
    totals = (segments.select("bucket", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
              .groupBy("bucket").agg(F.sum("n").alias("n")).orderBy("bucket").collect())
    firsts, total = [], 0
    for row in totals:  # one row for each bucket, of which there are as many as shuffle partitions
        firsts.append((row["bucket"], total))
        total += row["n"]
    offsets = segments.sparkSession.createDataFrame(firsts, "bucket int, first long")
    found = segments.mapInArrow(partial(_read, with_ids=with_ids),
                                "bucket int, start long, doc_id long, n_tokens long, ids array<int>, crc32 long")
    return found.join(F.broadcast(offsets), "bucket").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids", "crc32")
