"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field weighs measures of a line and of its neighbours, and how
well the labels of adjacent lines go together. Forward-backward marginals of the lines, weighted
by length, give the quality of the text.

Training labels are given for whole texts, so every line of a training text has the text's label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W

SAMPLE = 4_000    # labelled texts that the field is fitted on, at most
STEPS = 150
_KINDS = [
    W.byte_set((0x30, 0x39)), W.byte_set((0x41, 0x5A)), W.byte_set((0x61, 0x7A)), W.byte_set((0x80, 0xFF)),
    W.byte_set((0x20, 0x20)), W.byte_set((0x2C, 0x2C), (0x2E, 0x2E), (0x3F, 0x3F)),
    W.byte_set((0x21, 0x21), (0x23, 0x2A), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
]


class Field(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray   # pull of a line's measures towards good
    together: float       # reward for equal labels of adjacent lines


def lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line with text on it, its length, and where each text's lines begin.

    A text without such a line has one empty line.
    """
    raw, offsets = W.utf8(column)
    found = W.split(column, ~W.byte_set((0x0A, 0x0A), (0x0D, 0x0D)))
    start, end, first = found.start, found.end, found.first
    empty = np.flatnonzero(np.diff(first) == 0)
    start = np.insert(start, first[empty], offsets[empty])
    end = np.insert(end, first[empty], offsets[empty])
    first = first + np.searchsorted(empty, np.arange(len(first)))
    size = np.maximum(end - start, 1).astype(float)
    columns = []
    for kind in _KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])
        columns.append((sums[end] - sums[start]) / size)
    word = W.split(column, W.NOT_SPACE)
    key = W.hashes(word.data, word.start, word.end)
    line = np.searchsorted(start, word.start, "right") - 1
    n = np.bincount(line, minlength=len(start)).astype(float)
    # How often a line repeats its own words, and how often the text repeats the line's words.
    order = np.lexsort((key, line))
    own = np.ones(len(key), bool)
    own[1:] = (np.diff(line[order]) != 0) | (key[order][1:] != key[order][:-1])
    fresh = np.bincount(line[order][own], minlength=len(start))
    columns.append(1 - fresh / np.maximum(n, 1))
    text = word.text
    order = np.lexsort((key, text))
    known = np.zeros(len(key), bool)
    known[order[1:]] = (np.diff(text[order]) == 0) & (key[order][1:] == key[order][:-1])
    columns.append(np.bincount(line[known], minlength=len(start)) / np.maximum(n, 1))
    columns += [np.log1p(n), (end - start) / np.maximum(n, 1) / 10, (n == 0).astype(float)]
    own = np.stack(columns, axis=1)
    own[:, -2] = np.minimum(own[:, -2], 5)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = own[first[:-1]]
    after[first[1:] - 1] = own[first[1:] - 1]
    return np.concatenate([own, own ** 2, before, after], axis=1), size, first


def _marginals(pull: np.ndarray, together: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds that each line is good, and the chance that it agrees with the line before.

    All texts take the same step at once: the k-th lines of the texts that have one.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, left = first[:-1][order], counts[order]
    up, down = np.zeros(len(pull)), np.zeros(len(pull))
    same, other = np.exp(together), np.exp(-together)

    def passed(odds: np.ndarray) -> np.ndarray:
        """Log-odds that a neighbour with these log-odds sends on."""
        p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        return np.log((p * same + (1 - p) * other) / (p * other + (1 - p) * same))

    for k in range(1, int(left.max(initial=0))):
        n = np.searchsorted(-left, -k, "left")
        at = begin[:n] + k
        up[at] = passed(up[at - 1] + pull[at - 1])
        back = begin[:n] + left[:n] - 1 - k
        down[back] = passed(down[back + 1] + pull[back + 1])
    a, b = np.roll(up + pull, 1), down + pull
    p, q = (1 / (1 + np.exp(-np.clip(x, -500, 500))) for x in (a, b))
    agree = (p * q + (1 - p) * (1 - q)) * same
    agree = agree / (agree + (p * (1 - q) + (1 - p) * q) * other)
    return up + pull + down, agree


def fit(texts: list[str], good: list[int]) -> Field:
    """The field whose labels are likeliest for the texts, by gradient steps on all of them."""
    sample = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    found = [lines(part.column("text")) for part in W.slices([sample], size=1_000_000)]
    table = np.concatenate([own for own, _, _ in found])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, _, at in found]))])
    mean, scale = table.mean(axis=0), table.std(axis=0) + 1e-6
    x = np.concatenate([np.clip((table - mean) / scale, -6, 6), np.ones((len(table), 1))], axis=1)
    counts = np.diff(first)
    y = np.repeat(np.array(good, float), counts)
    weight = np.repeat(1 / counts, counts)  # each text counts alike
    inner = np.ones(len(table), bool)
    inner[first[:-1]] = False
    w, together = np.zeros(x.shape[1]), 0.0
    speed, moved = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        odds, agree = _marginals(x @ w, together, first)
        p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        slope = np.append(((y - p) * weight) @ x / len(texts) - 1e-4 * w,
                          ((1 - agree) * weight)[inner].sum() / len(texts) - 1e-2 * together)
        moved = 0.9 * moved + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope ** 2
        change = 0.05 * moved / (1 - 0.9 ** step) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        w, together = w + change[:-1], float(np.clip(together + change[-1], 0, 2))
    return Field(mean, scale, w, together)


def score(column: pa.Array, field: Field) -> np.ndarray:
    """Quality of each text from 0 to 1: the share of its bytes on good lines."""
    table, size, first = lines(column)
    pull = np.clip((table - field.mean) / field.scale, -6, 6) @ field.weights[:-1] + field.weights[-1]
    odds, _ = _marginals(pull, field.together, first)
    p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return np.add.reduceat(p * size, first[:-1]) / np.add.reduceat(size, first[:-1])


def quality_of(text: Column, field: Field | None, share: float = 0.5) -> Column:
    """The quality of a text column under a field, or ``share`` without a field."""
    if field is None:
        return F.lit(share)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = W.slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(score(p.column("text"), field) for p in parts)]))

    return scored(text.cast("string"))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[Field | None, float]:
    """The field for labelled documents and their share of good labels; no field without both labels.

    ``labels`` holds doc_id and quality, 1 for good and 0 for bad. At most ``sample`` labelled
    documents are used, those of smallest hash, half of them of either label where there are
    enough. Other labels, and labels without a document, are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for q in (0, 1)]
    rows = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "quality", "text").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["text"] or ""))
    good = [int(r["quality"]) for r in rows]
    if len(set(good)) < 2:
        return None, float(np.mean(good)) if good else 0.5
    return fit([r["text"] or "" for r in rows], good), float(np.mean(good))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) for every document (doc_id, text).

    The field is fitted on a bounded sample of the labelled documents (see ``fit_quality``);
    every document is scored, by its text alone.

    Null and empty texts are scored as one empty line; a null doc_id is kept; repeated rows give
    a row each. Without labels of both kinds every score is the share of good labels, or 0.5
    without any. Other columns are not read; an empty table gives an empty result.
    """
    field, share = fit_quality(docs, labels, sample)
    return docs.select(F.col("doc_id").cast("long"), quality_of(F.col("text"), field, share).alias("score"))
