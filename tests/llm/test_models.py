import math
import random
import re
from collections import Counter

import numpy as np

from firstseen.llm.language_model import score_texts, seat
from firstseen.llm.quality import score_quality
from firstseen.llm.word_contexts import Vocabulary, seat_contexts
from tests.llm.odd import docs, with_odd_rows


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def test_base_scores_and_likelihood(spark):
    draw = random.Random(1)
    words = ["the", "stone", "River", "runs", "deep", "été", "under", "old", "trees"]
    texts = [" ".join(draw.choices(words, range(9, 0, -1), k=60)) for _ in range(60)] + ["zxqv jjkw"]
    count = Counter(t for text in texts[:50] for t in _tokens(text))
    total = sum(count.values())
    table = docs(spark, texts)
    found = {r.doc_id: r for r in score_texts(table, table.where("doc_id < 50")).collect()}
    for i, text in enumerate(texts):
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in _tokens(text))
        assert abs(found[i].base_score - base) < 1e-8 and found[i].train_tokens == total
        assert found[i].n_known == sum(t in count for t in _tokens(text)) and found[i].n_tokens == len(_tokens(text))
    held = [found[i].score / found[i].n_tokens for i in range(50, 60)]
    assert -1.1 < min(held) <= max(held) < 0 and found[60].score / 3 < min(held) - 1


def test_likelihood_odd_rows(spark):
    table = with_odd_rows(spark, ["a b", "c"])
    found = score_texts(table, table).collect()
    assert len(found) == 9 and all(r.score < 0 and math.isfinite(r.score) for r in found)
    assert len(score_texts(table, table.limit(0)).collect()) == 9
    assert score_texts(table.limit(0), table).collect() == []


def test_quality_on_held_out_texts(spark):
    draw = random.Random(4)
    words = ["tall", "grass", "moves", "when", "wind", "comes", "over", "hills"]
    texts, good = [], []
    for i in range(200):
        own = draw.choices(words, k=40)
        good.append(i % 3 > 0)
        texts.append("\n".join(" ".join(own[k:k + 10]) + "." if good[-1] else " | ".join(own[k:k + 10]).upper() for k in range(0, 40, 10)))
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:100])] + [(5000, 1), (1, None)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(table, labels).collect()}
    assert all((found[i] >= 0.5) == good[i] for i in range(100, 200))


def test_quality_odd_rows(spark):
    table = with_odd_rows(spark, ["Fine words here.", "### %%%"])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(table, labels).collect())
    assert {r.score for r in score_quality(table, labels.limit(0)).collect()} == {0.5}
    assert score_quality(table.limit(0), labels).collect() == []


def test_words_in_a_known_order_are_likelier(spark):
    draw = random.Random(2)
    words = "one stone rolls down the long hill and stops beside our door".split()
    mixed = [" ".join(draw.sample(words, len(words))) for _ in range(40)]
    table = docs(spark, [" ".join(words)] * 60 + mixed + [" ".join(reversed(words))])
    found = {r.doc_id: r.score for r in score_texts(table, table.where("doc_id < 60")).collect()}
    assert found[0] > found[100] + 10 and found[0] > max(found[i] for i in range(60, 100)) + 3


def test_context_chances_add_up_to_one():
    n = 40
    draw = np.random.default_rng(3)
    chance = draw.dirichlet(np.ones(n)) * 0.9
    count = np.sort(draw.integers(1, 5_000_000, n))[::-1]
    vocabulary = Vocabulary.of(np.arange(n, dtype=np.uint64), count, chance, int(count.sum()) + 500)
    # Every third word follows the most common one, as often as that word stands in the texts.
    pair = np.arange(0, n + 1, 3)
    times = np.full(len(pair), count[0] // len(pair))
    times[0] += count[0] - times.sum()
    ratio, rooms, unseen = seat_contexts(pair, times, vocabulary, seat)
    every = np.arange(n + 1)
    of = vocabulary.restaurant(every)
    after = dict(zip(rooms.tolist(), unseen))
    found = np.array([after.get(room, 1 / (count[0] + 1)) for room in of.tolist()])
    found[pair] = ratio
    assert len(set(of.tolist())) > 1 and abs((found * vocabulary.chance).sum() - 1) < 1e-6
