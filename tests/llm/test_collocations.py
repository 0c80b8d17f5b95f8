import random
import re
from collections import Counter

import numpy as np
import pytest

from firstseen.llm import collocations
from firstseen.llm.collocations import find_collocations


def expected(rows, least, longest=3, top=2000):
    """The same with counters, phrase by phrase."""
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for own, text in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split("[.,;:!?\n-\r]", lower):
                    words = re.findall("[^ \t]+", piece)
                    n += len(words)
                    f.update(tuple(words[i:i + s]) for s in range(1, longest + 1) for i in range(len(words) - s + 1))
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        cover = Counter()
        for p, a in often.items():
            for s in range(2, len(p)):
                for i in range(len(p) - s + 1):
                    cover[p[i:i + s]] = max(cover[p[i:i + s]], a)
        found = []
        for p, a in often.items():
            if 100 * cover[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def rows():
    draw = random.Random(9)
    parts = ["New", "york", "city", "a", "the", "of", "river", "Ünder", "x-y", "bank", "\0", "two"]
    gaps = [" "] * 12 + ["\t", "  ", ". ", "\n", ", ", "?!"]
    texts = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randrange(60))) for _ in range(150)]
    found = [(draw.choice(["en", "de", None]), t) for t in texts]
    return [*found, ("en", None), ("en", ""), ("fr", " "), ("en", "w" * 100_000), ("de", "new york " * 5000), found[0], found[0]]


def table(spark, data):
    """Texts with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(*r, 1, "x", 2) for r in data], "lang string, text string, n long, phrase string, id long").repartition(3)


@pytest.mark.parametrize("budget", [collocations.BUDGET, 300])
def test_collocations_equal_brute_force(spark, budget):
    data = rows()
    found = find_collocations(table(spark, data), least=4, budget=budget)
    assert sorted(map(tuple, found.collect())) == expected(data, 4)


def test_only_the_first_phrases_are_returned(spark):
    data = rows()
    found = find_collocations(table(spark, data), least=3, longest=4, top=7)
    assert sorted(map(tuple, found.collect())) == expected(data, 3, 4, 7)


def test_no_documents(spark):
    assert find_collocations(table(spark, rows()).limit(0)).collect() == []


def test_parts_hold_the_budget_or_split_a_slot():
    draw = np.random.default_rng(3)
    counts = draw.zipf(1.5, 500) % 10_000
    part, spread = collocations.plan_parts(counts, 1000)
    for k in range(int(part.max()) + 1):
        own = np.flatnonzero(part == k)
        assert counts[own].sum() <= 1000 or (len(own) == 1 and counts[own[0]] <= 1000 * spread[own[0]])
    begins, ends = part[spread > 1], (part + spread)[spread > 1]
    assert not any(((part >= b) & (part < e)).sum() > 1 for b, e in zip(begins, ends))
