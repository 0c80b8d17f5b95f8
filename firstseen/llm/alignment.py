"""Align the tokens of a byte-level tokenizer with those of a piece tokenizer, and count what they share.

Both tokenizers cover the same bytes. Places where tokens of both end cut a text into groups. They
are found by a galloping intersection: the shorter list of ends drives, and every end is looked up in
the longer one by doubling steps from its likely rank, then by halving. The ranks of common ends
give the tokens of each group, and every pair of tokens in a group is a link.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W
from firstseen.llm.bpe import Strings
from firstseen.llm.store import stored
from firstseen.llm.token_files import byte_units
from firstseen.llm.units import UnitTable

SPACE = "▁"       # how pieces spell a space
_WIDE = 1 << 16   # links of a group above which equal tokens are counted first
GROUP_BLOCKS = 4  # blocks of a stored row group: each takes megabytes

BLOCKS = ("block string, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, ends array<int>, pair array<int>, times array<long>, a array<int>, b array<int>, docs array<int>")


def gallop(wanted: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For every wanted value, the index of the first of the rising ``ends`` that is not below it."""
    n = len(ends)
    if not n:
        return np.zeros(len(wanted), np.int64)
    low = np.clip(guess, 0, n)  # ends before low are below the wanted value, once found
    high = low.copy()           # the end at high is not below it, or high is n
    left, step = np.arange(len(wanted)), 1
    while len(left):
        left = left[(high[left] < n) & (ends[np.minimum(high[left], n - 1)] < wanted[left])]
        high[left] = np.minimum(high[left] + step, n)
        step *= 2
    left, step = np.arange(len(wanted)), 1
    while len(left):
        left = left[(low[left] > 0) & (ends[np.maximum(low[left] - 1, 0)] >= wanted[left])]
        low[left] = np.maximum(low[left] - step, 0)
        step *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = ends[middle] < wanted[left]
        low[left] = np.where(below, middle + 1, low[left])
        high[left] = np.where(below, high[left], middle)
        left = left[low[left] < high[left]]
    return low


def common(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the rising lists a and b of the values that both hold.

    The lists hold consecutive texts, which begin at ``first_a`` and ``first_b``. The shorter list of
    each text is looked up in its longer one.
    """
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    found = []
    for few, many, first, other, mine in ((a, b, first_a, first_b, size_a <= size_b), (b, a, first_b, first_a, size_a > size_b)):
        size, longer = np.diff(first)[mine], np.diff(other)[mine]
        place = W.spread(first[:-1][mine], size)
        rank = place - np.repeat(first[:-1][mine], size)
        guess = np.repeat(other[:-1][mine], size) + rank * np.repeat(longer, size) // np.maximum(np.repeat(size, size), 1)
        hit = gallop(few[place], many, guess)
        same = (hit < len(many)) & (many[np.minimum(hit, len(many) - 1)] == few[place]) if len(many) else np.zeros(len(hit), bool)
        found.append((place[same], hit[same]) if few is a else (hit[same], place[same]))
    left, right = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(left, kind="stable")
    return left[order], right[order]


def _cut(column: pa.Array) -> W.Words:
    """Units that begin at a space after another byte: no piece reaches over such a border."""
    raw, offsets = W.utf8(column)
    begins = raw == 0x20
    begins[1:] &= raw[:-1] != 0x20
    begins[offsets[:-1][offsets[:-1] < len(raw)]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(raw)) if len(start) else start
    return W.Words(raw, offsets, start, end, np.searchsorted(start, offsets))


class Aligner:
    """Both tokenizers of a worker, with the strings that spell a text's groups."""

    def __init__(self, byte_file: str, piece_file: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=piece_file)
        spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(SPACE, " ").encode()
                   for i, p in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
        if any(b" " in s.lstrip(b" ") for s in spelled):
            raise ValueError("a piece reaches over a space")
        self.spelled, blank = Strings(spelled), [pieces.piece_to_id(SPACE)]
        self.a = byte_units(byte_file)
        # Every text begins with a space, which the library adds by itself.
        self.b = UnitTable(lambda texts: [ids or blank for ids in pieces.encode([t[1:] for t in texts], num_threads=1)],
                           self.spelled.sizes, _cut)
        self.n = max(len(self.a.widths), len(spelled))
        self.digits = Strings([b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.n)])

    def align(self, texts: pa.Array) -> dict:
        """Token counts, groups and links of each text, and the distinct linked pairs of all."""
        # A text that spells a space as pieces do cannot come back from its pieces.
        usable = pc.fill_null(pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(pc.match_substring(texts, SPACE))), False)
        texts = pc.if_else(usable, pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""), "")
        n = len(texts)
        (a, first_a), (b, first_b) = self.a.texts(texts), self.b.texts(texts)
        if not np.array_equal(self.spelled.join(b)[0], W.utf8(texts)[0]):
            raise ValueError("the piece tokenizer rewrites text")
        at_a, at_b = common(np.cumsum(self.a.widths[a]), np.cumsum(self.b.widths[b]), first_a, first_b)
        size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        home = np.searchsorted(first_a, at_a, "right") - 1
        groups = np.searchsorted(home, np.arange(n + 1))
        # The groups as text: the A ids of a group, then its B ids.
        out = np.empty(len(a) + len(b), np.int64)
        begin_a = np.cumsum(size_a) - size_a + np.cumsum(size_b) - size_b
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[at_a], mark_b[at_b] = self.n, 2 * self.n
        out[W.spread(begin_a, size_a)] = a + mark_a
        out[W.spread(begin_a + size_a, size_b)] = b + mark_b
        text, begins = self.digits.join(out)
        begins = begins[first_a + first_b]
        digests = [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(begins[:-1].tolist(), begins[1:].tolist())]
        links = np.concatenate([[0], np.cumsum(size_a * size_b)])
        doc, pair, times = self._pairs(a, b, at_a - size_a + 1, at_b - size_b + 1, size_a, size_b, home)
        distinct, back = np.unique(pair, return_inverse=True)
        return {"n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(groups), "n_links": np.diff(links[groups]),
                "groups_sha256": digests, "ends": np.searchsorted(doc, np.arange(1, n + 1)), "pair": back, "times": times,
                "a": distinct // self.n, "b": distinct % self.n, "docs": np.bincount(back, minlength=len(distinct))}

    def _pairs(self, a, b, from_a, from_b, size_a, size_b, home) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The linked pairs of every text, each once, and how many links it stands for."""
        wide = size_a * size_b > _WIDE
        some_a, some_b = size_a[~wide], size_b[~wide]
        left = W.spread(from_a[~wide], some_a)
        width = np.repeat(some_b, some_a)
        right = W.spread(np.repeat(from_b[~wide], some_a), width)
        docs, pairs = [np.repeat(np.repeat(home[~wide], some_a), width)], [np.repeat(a[left], width).astype(np.int64) * self.n + b[right]]
        times = [np.ones(len(right), np.int64)]
        for k in np.flatnonzero(wide).tolist():
            (own_a, times_a), (own_b, times_b) = (np.unique(x[i:i + s], return_counts=True) for x, i, s in ((a, from_a[k], size_a[k]), (b, from_b[k], size_b[k])))
            pairs.append((own_a[:, None].astype(np.int64) * self.n + own_b).ravel())
            times.append((times_a[:, None] * times_b).ravel())
            docs.append(np.full(len(pairs[-1]), home[k]))
        doc, pair, times = np.concatenate(docs), np.concatenate(pairs), np.concatenate(times)
        order = np.lexsort((pair, doc))
        doc, pair = doc[order], pair[order]
        new = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(pair, prepend=-1)) if len(doc) else np.zeros(0, np.int64)
        return doc[new], pair[new], np.add.reduceat(times[order], new) if len(new) else times


_LOADED: dict[bytes, Aligner] = {}


def _aligner(byte_file: str, piece_file: bytes) -> Aligner:
    key = hashlib.sha256(byte_file.encode() + piece_file).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(byte_file, piece_file)
    return _LOADED[key]


def _align(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: bytes) -> Iterator[pa.RecordBatch]:
    own = _aligner(byte_file, piece_file)
    long, integer = pa.int64(), pa.int32()
    kinds = {"n_a": long, "n_b": long, "n_groups": long, "n_links": long, "groups_sha256": pa.string(), "ends": integer,
             "pair": integer, "times": long, "a": integer, "b": integer, "docs": integer}
    for rows in W.slices(batches, size=1_000_000):
        found = own.align(rows.column("text"))
        ids = rows.column("doc_id")
        yield pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             *[pa.ListArray.from_arrays(pa.array([0, len(found[name])], pa.int32()), pa.array(found[name], kind)) for name, kind in kinds.items()]],
            ["block", "doc_ids", *kinds])


def _score(block: pa.Table, marks: pa.Table) -> pa.Table:
    """The results of a block's texts, from how common each of its distinct pairs is."""
    own = {name: block.column(name).chunk(0)[0].values for name in block.schema.names if name != "block"}
    pair, times = own["pair"].to_numpy(), own["times"].to_numpy()
    marks = marks.sort_by("place")
    n, best = marks.column("n").to_numpy(), marks.column("best").to_numpy()
    bounds = np.concatenate([[0], own["ends"].to_numpy()])
    sums = [np.concatenate([[0], np.cumsum(v)])[bounds] for v in ((times * best[pair], times * n[pair]) if len(pair) else (times, times))]
    return pa.Table.from_arrays(
        [own["doc_ids"], own["n_a"], own["n_b"], own["n_groups"], own["n_links"], *[pa.array(np.diff(s), pa.int64()) for s in sums], own["groups_sha256"]],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut every whole text of ``docs`` (doc_id, text), and which tokens match.

    Returns two tables. The first has a row for every row of ``docs``: doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links to the A token's most frequent partner, ties included),
    count_sum (over all links, how many documents hold the linked pair) and groups_sha256 (of the
    groups as text, such as ``a1,a2|b1;a3|b2,b3``). The second has every linked pair of ids, a and
    b, with n, the documents that hold it, and best.

    A space is put before each text. A comes from ``byte_file``, a byte-level file of the tokenizers
    library, B from ``piece_file``, a sentencepiece model; special tokens spelled out are ordinary
    text. Texts that are null, empty or not spelled by their pieces (those with a ``▁``) have no
    tokens, zeros and an empty digest. A null doc_id is kept; repeated rows count as documents of
    their own; other columns are not read; an empty table gives empty results.
    """
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = {"byte_file": f.read(), "piece_file": g.read()}
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Blocks hold their distinct pairs once, so a frequent pair costs a row a block and not one a document.
    blocks = stored(docs.mapInArrow(partial(_align, **files), BLOCKS), "aligned", group_rows=GROUP_BLOCKS)
    held = (blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("place", "own"))
            .select("block", "place", "own.a", "own.b", "own.docs"))
    counts = stored(held.groupBy("a", "b").agg(F.sum("docs").alias("n")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    marks = held.join(counts, ["a", "b"]).select(F.col("block").alias("home"), "place", "n", "best")
    # A task holds one block at a time, however many it has.
    found = blocks.drop("a", "b", "docs").groupBy("block").cogroup(marks.groupBy("home")).applyInArrow(
        _score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found, counts
