"""Find licence texts and notices with a positional index of rare words.

The index lists, for every word of the licence templates, the templates and places that hold it. Each
word of a text is looked up once. The licence words of highest inverse document frequency that a text
shares with a template then drive the search: their places in both, taken together, say where the
template would start, and starts on which they agree are compared word by word. A match must hold the
template's key phrase and most of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W
from firstseen.llm.licence_texts import TEMPLATES

# Phrases that name a licence by themselves, as lower-case words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SLACK = 3       # words by which a place may be off, for words added or left out before it; less in short templates
_STARTS = 2000  # starts compared at once

RESULT = ("doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
          "notices array<struct<label: string, word: long, share: double>>")


def _hash(text: str) -> np.ndarray:
    found = W.split(pa.array([text]))
    return W.hashes(found.data, found.start, found.end)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, W.Words, np.ndarray]]:
    for rows in W.slices(batches):
        found = W.split(rows.column("text"))
        yield rows, found, W.hashes(found.data, found.start, found.end)


def _look_up(vocabulary: np.ndarray, found: W.Words, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of all licence words, their numbers in the vocabulary, and which text has which."""
    at = np.searchsorted(vocabulary, word)
    place = np.flatnonzero(vocabulary[np.minimum(at, len(vocabulary) - 1)] == word)
    has = np.zeros((len(found.counts), len(vocabulary)), bool)
    has[found.text[place], at[place]] = True
    return place, at[place], has


def _count_documents(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts each licence word stands; the last entry counts the texts."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for rows, found, word in _hashed(batches):
        counts[:-1] += _look_up(vocabulary, found, word)[2].sum(axis=0)
        counts[-1] += rows.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])


def _places(word: np.ndarray, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Every position at which the phrase's words stand consecutively in one text."""
    at = np.flatnonzero(word[:len(word) - len(phrase) + 1] == phrase[0]) if len(word) >= len(phrase) else np.zeros(0, int)
    for k in range(1, len(phrase)):
        at = at[word[at + k] == phrase[k]]
    return at[text[at] == text[at + len(phrase) - 1]]


class Template:
    """A licence text, with the places of its words by their number in the vocabulary."""

    def __init__(self, label: str, phrase: str, text: str, vocabulary: np.ndarray, rarity: np.ndarray):
        self.label, self.words = label, _hash(text)
        self.numbers = np.searchsorted(vocabulary, self.words)
        self.rarest = np.unique(self.numbers)
        self.rarest = self.rarest[np.argsort(-rarity[self.rarest], kind="stable")]
        key = _hash(phrase)
        self.slack = min(SLACK, len(self.words) // 10)
        self.needed, self.size = np.unique(np.searchsorted(vocabulary, key)), len(key)
        self.key = _places(self.words, np.zeros(len(self.words), int), key)

    def compare(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The share of the template's words that stand in place at each start; 0 without its key phrase.

        The second row has the share of words that stand exactly in place.
        """
        padded = np.concatenate([text, np.zeros(1, np.uint64)])
        at = starts[:, None] + np.arange(len(self.words))
        near, key, exact = np.zeros(at.shape, bool), np.zeros(len(starts), bool), np.zeros(len(starts))
        for shift in range(-self.slack, self.slack + 1):
            place = at + shift
            same = padded[np.where((place >= 0) & (place < len(text)), place, len(text))] == self.words
            near |= same
            exact = same.mean(axis=1) if not shift else exact
            for k in self.key.tolist():
                key |= same[:, k:k + self.size].all(axis=1)
        return np.stack([near.mean(axis=1) * key, exact])

    def find(self, text: np.ndarray, place: np.ndarray, number: np.ndarray, has: np.ndarray, anchors: int, share: float) -> list[tuple[int, float]]:
        """Where the template stands in a text, whose licence words are at ``place``; matches don't overlap."""
        chosen = self.rarest[has[self.rarest]][:anchors]
        by_word = [np.unique(np.subtract.outer(place[number == w], np.flatnonzero(self.numbers == w))) for w in chosen]
        proposed = np.unique(np.concatenate(by_word))
        votes = sum((np.searchsorted(own, proposed + self.slack, "right") > np.searchsorted(own, proposed - self.slack)).astype(int) for own in by_word)
        starts = proposed[votes >= min(2, len(chosen))]
        part = np.concatenate([np.zeros((2, 0)), *(self.compare(text, starts[i:i + _STARTS]) for i in range(0, len(starts), _STARTS))], axis=1)
        good = part[0] >= share
        out: list[tuple[int, tuple]] = []
        for start, own in zip(starts[good].tolist(), zip(*part[:, good].tolist())):
            if not out or start >= out[-1][0] + len(self.words) - 2 * self.slack:
                out.append((start, own))
            elif own > out[-1][1]:
                out[-1] = (start, own)
        return [(start, own[0]) for start, own in out]


def _lists(text: np.ndarray, n: int, fields: dict[str, np.ndarray]) -> pa.Array:
    """Structs grouped by text, in order of their word."""
    order = np.lexsort((fields["label"], fields["word"], text)) if len(text) else np.zeros(0, int)
    at = np.searchsorted(text[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(at, pa.StructArray.from_arrays(
        [pa.array(v[order]) for v in fields.values()], list(fields)))


def _scan(batches, phrases, templates, vocabulary, rarity, anchors, share):
    index = [Template(*own, vocabulary, rarity) for own in templates]
    named = [(_hash(phrase), label) for phrase, label in phrases.items()]
    for rows, found, word in _hashed(batches):
        base = [(t, label, at) for phrase, label in named for at in [_places(word, found.text, phrase)] for t in [found.text[at]]]
        base = [np.concatenate([t for t, _, _ in base]), np.repeat([label for _, label, _ in base], [len(t) for t, _, _ in base]),
                np.concatenate([at - found.first[t] for t, _, at in base])]
        place, number, has = _look_up(vocabulary, found, word)
        begins = np.searchsorted(place, found.first)
        more = []
        for own in index:
            for t in np.flatnonzero(has[:, own.needed].all(axis=1)).tolist():
                first, part = found.first[t], slice(begins[t], begins[t + 1])
                more += [(t, own.label, max(0, at), s) for at, s in
                         own.find(word[first:found.first[t + 1]], place[part] - first, number[part], has[t], anchors, share)]
        text, label, at, part = zip(*more) if more else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), pa.array(found.counts.astype(np.int64)),
            _lists(base[0], rows.num_rows, {"label": base[1].astype(str), "word": base[2].astype(np.int64)}),
            _lists(np.array(text, np.int64), rows.num_rows, {"label": np.array(label, str), "word": np.array(at, np.int64),
                                                             "share": np.array(part, float)}),
        ], ["doc_id", "n_words", "phrases", "notices"])


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list = TEMPLATES,
                  anchors: int = 6, share: float = 0.8) -> DataFrame:
    """Licence phrases and notices of every text of ``docs`` (columns doc_id and text).

    ``phrases``: places where a naming phrase stands, as label and word number from 0.
    ``notices``: places where one of the ``templates`` (label, key phrase, text) stands, with the share of
    its words found in place. ``anchors``: how many of the rarest words that a text shares with a
    template propose places; two must agree.

    Null and empty texts have no words and empty lists; a null doc_id is kept; repeated rows
    each give a row; an empty table gives an empty result; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vocabulary = np.unique(np.concatenate([_hash(text) for _, _, text in templates]))
    counted = (docs.mapInArrow(partial(_count_documents, vocabulary=vocabulary), "word long, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).collect())
    n = dict((r["word"], r["n"]) for r in counted)
    total = n.get(len(vocabulary), 0)
    rarity = np.array([math.log((total + 2) / (n.get(k, 0) + 1)) for k in range(len(vocabulary))])
    return docs.mapInArrow(partial(_scan, phrases=phrases, templates=templates, vocabulary=vocabulary, rarity=rarity,
                                   anchors=anchors, share=share), RESULT)
