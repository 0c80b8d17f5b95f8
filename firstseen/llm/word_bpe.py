"""BPE of words by guessing first: encode texts by a tokenizer file with word ends, and decode them.

For every distinct word, greedy longest match proposes tokens. A proposal equals the merged result
exactly when no merge would have crossed a border between two neighbouring tokens, which is checked
for all pairs at once with array operations. Only words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W

KEPT = 50_000_000  # characters of the text parts whose ids a worker remembers
_NEVER = np.int64(2 ** 40)


class WordBpe:
    """A tokenizer file of the tokenizers library whose tokens end words with a suffix."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(file)
        self.normal, self.split = library.normalizer, library.pre_tokenizer
        model = json.loads(file)["model"]
        self.end, self.number = model["end_of_word_suffix"] or "", model["vocab"]
        self.token = {i: t for t, i in library.get_vocab().items()}
        size = max(self.number.values()) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1)  # the rank of the merge that makes the token; -1: a single character
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        usable = np.ones(size, bool)
        for rank, pair in enumerate(model["merges"]):
            one, two = pair.split(" ") if isinstance(pair, str) else pair
            a, b, made = self.number[one], self.number[two], self.number[one + two]
            self.merge.setdefault((a, b), (rank, made))
            # The border check needs one merge for each token, later than those of its parts.
            usable[made] &= self.born[made] < 0
            self.left[made], self.right[made], self.born[made] = a, b, rank
        pairs = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.merge.items())
        self.keys, self.ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        made = np.flatnonzero(self.born >= 0)
        usable[made] &= (self.born[made] > np.maximum(self.born[self.left[made]], self.born[self.right[made]]))
        usable[made] &= ~self.crossed(self.left[made], self.right[made], self.born[made])
        for token in made[np.argsort(self.born[made])].tolist():
            usable[token] &= usable[self.left[token]] and usable[self.right[token]]
        self.proposed = {t: i for t, i in self.number.items() if usable[i]}
        self.longest = max(map(len, self.proposed), default=0)
        self.merged = 0  # words whose proposal failed
        self.seen: dict[str, bytes] = {}
        self.held = 0

    def crossed(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether a merge ranked below ``limit`` joins the end of token a to the start of token b.

        Follows both tokens back to their single characters, last merge first. At every moment one
        part touches the border from each side; the two merge if their pair comes before the
        merges that took these parts up. Equal pairs merge from the left.
        """
        out = np.zeros(len(a), bool)
        at, until_a = np.arange(len(a)), np.broadcast_to(np.asarray(limit, np.int64), len(a))
        until_b = until_a - (until_a < _NEVER)
        while len(at):
            key = a.astype(np.int64) << 32 | b
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[place] == key, self.ranks[place], _NEVER) if len(self.keys) else np.full(len(at), _NEVER)
            hit = (rank < until_a) & (rank <= until_b)
            out[at[hit]] = True
            born_a, born_b = self.born[a], self.born[b]
            undo_a, undo_b = born_a >= born_b, born_b >= born_a
            until_a, until_b = np.where(undo_a, born_a, until_a), np.where(undo_b, born_b, until_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_b, self.left[b], b)
            go = ~hit & ((born_a >= 0) | (born_b >= 0))
            at, a, b, until_a, until_b = at[go], a[go], b[go], until_a[go], until_b[go]
        return out

    def propose(self, word: str) -> list[int] | None:
        """Tokens by longest match from the left, or None where no token fits."""
        out, at, last = [], 0, len(word) - len(self.end)
        while at < len(word):
            for stop in range(min(len(word), at + self.longest), at, -1):
                # A token holds the word's end as a whole or not at all.
                if (stop <= last or stop == len(word)) and (token := self.proposed.get(word[at:stop])) is not None:
                    out.append(token)
                    at = stop
                    break
            else:
                return None
        return out

    def merge_word(self, word: str) -> list[int]:
        """Tokens by merging the pair of lowest rank, the leftmost first, until none is left."""
        last = len(word) - len(self.end)
        tokens = [self.number[c] for c in word[:last - 1]] + [self.number[word[last - 1:]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [(*self.merge[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merge]
        heap = [(rank, i, made) for rank, made, i in heap]
        heapq.heapify(heap)
        while heap:
            rank, i, made = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j >= len(tokens) or self.merge.get((tokens[i], tokens[j])) != (rank, made):
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens) and (found := self.merge.get((tokens[k], tokens[after[k]]))):
                    heapq.heappush(heap, (found[0], k, found[1]))
        return [t for t in tokens if t >= 0]

    def encode_words(self, found: list[str]) -> list[list[int]]:
        """The tokens of each word."""
        proposals = [self.propose(w + self.end) for w in found]
        sizes = np.array([len(p or ()) for p in proposals], np.int64)
        tokens = np.fromiter((t for p in proposals for t in p or ()), np.int64, sizes.sum())
        home = np.repeat(np.arange(len(found)), sizes)
        pair = np.flatnonzero(home[:-1] == home[1:])
        distinct, back = np.unique(tokens[pair] << 32 | tokens[pair + 1], return_inverse=True)
        wrong = self.crossed(distinct >> 32, distinct & 0xFFFFFFFF)[back]
        failed = {*home[pair[wrong]].tolist(), *(k for k, p in enumerate(proposals) if p is None)}
        self.merged += len(failed)
        for k in failed:
            proposals[k] = self.merge_word(found[k] + self.end)
        return proposals

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers.

        Words never reach over a space, so the parts between spaces are encoded once for each worker.
        """
        if self.held > KEPT:
            self.seen, self.held = {}, 0
        parts = [t.split(" ") for t in texts]
        new = [p for p in {p for own in parts for p in own} if p not in self.seen]
        inside = [[w for w, _ in self.split.pre_tokenize_str(self.normal.normalize_str(p))] if p else [] for p in new]
        distinct = list({w for own in inside for w in own})
        tokens = dict(zip(distinct, self.encode_words(distinct)))
        for part, own in zip(new, inside):
            self.seen[part] = np.array([t for w in own for t in tokens[w]], "<u4").tobytes()
            self.held += len(part)
        return [b"".join(map(self.seen.__getitem__, own)) for own in parts]

    def decode(self, ids: bytes) -> str:
        """The text of the ids as the library gives it for a file without a decoder: tokens and spaces."""
        return " ".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_LOADED: dict[bytes, WordBpe] = {}


def tokenizer(file: str) -> WordBpe:
    """The tokenizer of a file's content, built once per worker."""
    key = hashlib.sha256(file.encode()).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(file)
    return _LOADED[key]


def _round_trip(batches: Iterator[pa.RecordBatch], file: str) -> Iterator[pa.RecordBatch]:
    own = tokenizer(file)
    for rows in W.slices(batches, size=2_000_000):
        ids = own.encode([t or "" for t in rows.column("text").to_pylist()])
        ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), lists,
            pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
            pa.array([hashlib.sha256(own.decode(i).encode()).hexdigest() for i in ids], pa.string()),
        ], ["doc_id", "ids", "ids_sha256", "decoded_sha256"])


def encode_words_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text), and digests of both directions.

    Returns doc_id, ids, ids_sha256 (of the ids as little-endian 32-bit integers) and decoded_sha256
    (of the decoded text in UTF-8). ``tokenizer_file`` is a local file of the tokenizers library for
    BPE with a word-end suffix and no decoder; its content is sent to the workers. Special tokens
    spelled out in a text are ordinary text.

    Null and empty texts have no ids; a null doc_id is kept; repeated rows give a row each; other
    columns are not read; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file = f.read()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_round_trip, file=file),
        "doc_id long, ids array<int>, ids_sha256 string, decoded_sha256 string")
