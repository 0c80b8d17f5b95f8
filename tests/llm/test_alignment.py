import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firstseen.llm import alignment
from tests.llm.odd import docs, with_odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def _texts():
    draw = random.Random(8)
    parts = ["a", "the", "thing", " ", "  ", "\n", "é", "12", "'s", "!", "😀", "中文", "<s>", "<0x41>", "</s>", "<|endoftext|>", "\0", "x" * 40, "token", "ization"]
    return ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(300)] + ["▁", "a ▁b", "ab" * 4000, "  ", " \n"]


def _expected(texts):
    """The same by comparing every A token with every B token, one document after another."""
    a_side, b_side = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    found, held = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            found.append(([], [], Counter()))
            continue
        encoded = a_side.encode(" " + text, add_special_tokens=False)
        sizes = [len(t) for t in encoded.tokens]
        pieces = b_side.encode(text)
        spelled = [1 if b_side.is_byte(i) else len(b_side.id_to_piece(i).replace("▁", " ").encode()) for i in pieces]
        ends_a, ends_b = np.cumsum(sizes).tolist(), np.cumsum(spelled).tolist()
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, last = [], 0
        for cut in cuts:
            groups.append(([i for i, e in zip(encoded.ids, ends_a) if last < e <= cut] if len(text) < 5000 else None,
                           [i for i, e in zip(pieces, ends_b) if last < e <= cut] if len(text) < 5000 else None))
            last = cut
        if len(text) >= 5000:  # the same in one pass, as the long text has many groups
            groups = [([], []) for _ in cuts]
            for side, ids, ends in ((0, encoded.ids, ends_a), (1, pieces, ends_b)):
                for i, g in zip(ids, np.searchsorted(cuts, ends)):
                    groups[g][side].append(i)
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        held.update(links.keys())
        found.append((encoded.ids, (pieces, groups), links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    rows = []
    for ids, other, links in found:
        pieces, groups = other or ([], [])
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((len(ids), len(pieces), len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == most[p[0]]),
                     sum(n * held[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows, held


def test_alignment_equals_brute_force(spark, monkeypatch):
    texts = _texts()
    found, counts = alignment.align_tokenizers(docs(spark, texts), BYTES, PIECES)
    expected, held = _expected(texts)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == expected
    assert {(r.a, r.b): r.n for r in counts.collect()} == held


def test_wide_groups_give_the_same_links(monkeypatch):
    texts = alignment.pa.array(_texts())
    with open(BYTES, encoding="utf-8") as f, open(PIECES, "rb") as g:
        own = alignment.Aligner(f.read(), g.read())
    usual = own.align(texts)
    monkeypatch.setattr(alignment, "_WIDE", 1)
    for name, values in own.align(texts).items():
        assert np.array_equal(values, usual[name]), name


def test_galloping_finds_what_a_search_finds():
    draw = np.random.default_rng(4)
    for n in (0, 1, 2, 50, 5000):
        ends = np.unique(draw.integers(0, 4 * n + 1, n))
        wanted = draw.integers(-3, 4 * n + 5, 700)
        guess = draw.integers(-2, n + 3, 700)
        assert np.array_equal(alignment.gallop(wanted, ends, guess), np.searchsorted(ends, wanted))


def test_alignment_odd_rows(spark):
    found = alignment.align_tokenizers(with_odd_rows(spark, ["a b", "c"]), BYTES, PIECES)[0].collect()
    assert len(found) == 9 and sum(r.n_a == 0 for r in found) == 2
    twice = [r for r in found if r.doc_id == 0]
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].count_sum >= 4
    assert alignment.align_tokenizers(docs(spark, ["x"]).limit(0), BYTES, PIECES)[0].collect() == []


def test_a_task_holds_few_blocks_at_a_time(spark, monkeypatch):
    tables = []

    def kept(*args, **options):
        tables.append(usual(*args, **options))
        return tables[-1]

    usual = alignment.stored
    monkeypatch.setattr(alignment, "stored", kept)
    texts = ["the thing " * 60_000 + str(i) for i in range(12)]  # each fills a block of its own
    found, _ = alignment.align_tokenizers(docs(spark, texts).coalesce(1), BYTES, PIECES)
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in tables[0].inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 12 and max(groups) <= alignment.GROUP_BLOCKS
    assert "CollectList" not in (plan := found._jdf.queryExecution().toString()) and "collect_list" not in plan
    assert len(found.collect()) == 12
