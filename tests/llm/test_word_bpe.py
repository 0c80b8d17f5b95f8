import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from firstseen.llm import word_bpe
from tests.llm.odd import docs, with_odd_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


def _texts():
    draw = random.Random(6)
    parts = ["a", "b", "th", "the", "ing", "er", " ", "  ", "\n", "'s", "'ll", "!", "!!", "?", "😀", "中", "É", "Σ", "ς", "İ", "12",
             "\x1c", "\x85", "　", "é", "<|endoftext|>", "ha", "l", "o", "-", "="]
    return ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(1500)] + ["ab" * 3000, "a" * 5001, "ha" * 900 + "!"]


def test_ids_and_text_equal_the_library(spark, library):
    texts = _texts()
    for r in word_bpe.encode_words_and_decode(docs(spark, texts), FILE).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_every_pair_is_judged_as_merging_does():
    with open(FILE, encoding="utf-8") as f:
        own = word_bpe.WordBpe(f.read())
    inner = [i for t, i in own.proposed.items() if not t.endswith(own.end)]
    draw = np.random.default_rng(2)
    a, b = draw.choice(inner, 20_000), draw.choice(list(own.proposed.values()), 20_000)
    crossed = own.crossed(a, b)
    for x, y, wrong in zip(a.tolist(), b.tolist(), crossed):
        text = own.token[x] + own.token[y]
        if text.endswith(own.end):
            assert (own.merge_word(text) != [x, y]) == wrong
    assert 0 < crossed.mean() < 1


def test_most_words_need_no_merging(library):
    with open(FILE, encoding="utf-8") as f:
        own = word_bpe.WordBpe(f.read())
    own.encode(["the quick brown fox jumps over the lazy dog near every river bank"])
    assert own.merged <= 2


def test_word_bpe_odd_rows(spark):
    found = word_bpe.encode_words_and_decode(with_odd_rows(spark, ["a b", "c"]), FILE).collect()
    assert len(found) == 9 and sum(not r.ids for r in found) == 3
    assert word_bpe.encode_words_and_decode(docs(spark, ["x"]).limit(0), FILE).collect() == []
