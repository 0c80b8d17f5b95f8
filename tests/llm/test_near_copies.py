import random

import numpy as np

from firstseen.llm import near_copies as joined
from firstseen.llm.near_copies import near_copies
from firstseen.llm.near_vectors import near_vectors
from tests.llm.odd import docs, with_odd_rows


def _sets(texts):
    words = [(t or "").lower().split() for t in texts]
    return [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]


def _expected(n, linked):
    """Links and smallest reachable number by brute force."""
    near = [[j for j in range(n) if j != i and linked(i, j)] for i in range(n)]
    root = list(range(n))
    for _ in range(n):
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(n)]
    return {i: (len(near[i]), root[i]) for i in range(n)}


def test_links_equal_brute_force(spark):
    draw = random.Random(5)
    base = [[draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(80)] for _ in range(12)]
    texts = []
    for words in base:
        for changes in (0, 0, 1, 2, 3, 5):
            own = list(words)
            for _ in range(changes):
                own[draw.randrange(80)] = f"w{draw.randrange(1000)}"
            texts.append(" ".join(own))
    texts += ["one two three", "One, two: three!", "four"]
    sets = _sets([t.replace(",", "").replace(":", "").replace("!", "") for t in texts])
    expected = _expected(len(texts), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    found = {r.doc_id: (r.n_links, r.component_id) for r in near_copies(docs(spark, texts), recall=0.9999).collect()}
    assert found == expected


def test_recall_when_buckets_are_split_to_the_end(spark, monkeypatch):
    monkeypatch.setattr(joined, "BUCKET", 1)
    texts = []
    for i in range(2000):
        words = [f"w{i}x{k}" for k in range(94)]
        texts += [" ".join(words), " ".join([*words[:84], *(f"v{i}x{k}" for k in range(10))])]  # 80 of 100 shingles
    found = near_copies(docs(spark, texts)).where("n_links = 1").count() / 4000
    assert found >= 0.985


def test_odd_rows(spark):
    rows = near_copies(with_odd_rows(spark, ["some words that stand here twice", "others"])).collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.n_links, r.component_id))
    assert found == {0: [(1, 0)] * 2, **{i: [(0, i)] for i in range(1, 7)}}
    assert near_copies(docs(spark, ["x"]).limit(0)).collect() == []


def test_vectors_equal_brute_force(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(20):
        centre = [draw.gauss(0, 1) for _ in range(16)]
        rows += [[c + draw.gauss(0, spread) for c in centre] for spread in (0, 0, 0.1, 0.3, 0.5)]

    def cosine(i, j):
        dot, a, b = (sum(x * y for x, y in zip(rows[p], rows[q])) for p, q in ((i, j), (i, i), (j, j)))
        return dot / (a * b) ** 0.5

    expected = _expected(len(rows), lambda i, j: cosine(i, j) >= 0.9)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)] + [(None, rows[0], 1)],
                                  "vec_id long, embedding array<double>, id int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, shared=1).collect()}
    alone = {i: (0, i) for i in range(len(rows), len(rows) + len(odd))}
    assert found == expected | alone
    assert near_vectors(table.limit(0)).collect() == []


def test_links_inside_a_dense_group_of_vectors(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(1800, 64))
    rows[:600] = 5 * rows[0] + rows[:600]
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.9).sum() - len(rows)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in near_vectors(table).collect())
    assert expected > 300_000 and 0.99 * expected <= found <= expected
