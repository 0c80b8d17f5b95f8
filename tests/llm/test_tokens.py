import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from firstseen.llm import bpe, token_files
from tests.llm.odd import docs, with_odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
JSON = os.path.join(FOLDER, "byte_bpe_50k.json")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts():
    draw = random.Random(3)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", " ", " ", "　", "é", "\x1c", "\x85", "12", "'s", "'ll", "!", "?", "😀", "中",
             "x" * 70, "ab" * 50, "\0", "<|endoftext|>", "\r\n"]
    return ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(600)] + ["ab" * 2000]


def test_ids_equal_the_library(spark):
    with open(RANKS, "rb") as f:
        own = bpe.ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=own.rank, special_tokens={})
    texts = _texts()
    for r in bpe.encode_and_decode(docs(spark, texts), RANKS).collect():
        expected = library.encode_ordinary(texts[r.doc_id])
        assert r.ids == expected
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_bpe_odd_rows(spark):
    found = bpe.encode_and_decode(with_odd_rows(spark, ["a b", "c"]), RANKS).collect()
    assert len(found) == 9 and sorted(len(r.ids) for r in found)[:2] == [0, 0]
    assert bpe.encode_and_decode(docs(spark, ["x"]).limit(0), RANKS).collect() == []


def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    library = Tokenizer.from_file(JSON)
    library.encode_special_tokens = True
    texts = _texts()
    path = str(tmp_path / "files")
    token_files.write_token_files(docs(spark, texts), JSON, path, end=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark.read.parquet(path)).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].ids) == (start, ids)
        assert found[i].crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_odd_rows(spark, tmp_path):
    for name, table, n in (("odd", with_odd_rows(spark, ["a b", "c"]), 9), ("none", docs(spark, ["x"]).limit(0), 0)):
        path = str(tmp_path / name)
        token_files.write_token_files(table, JSON, path, end=2)
        found = token_files.read_token_files(spark.read.schema(token_files.SEGMENTS).parquet(path)).collect()
        assert len(found) == n and len({r.start for r in found}) == n


def test_blocks_decode_alone_and_damage_shows():
    draw = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 200_000):
        for tokens in (draw.integers(0, 50_257, n), draw.zipf(1.3, n) % 50_000, np.full(n, 7)):
            own = token_files.encode_segment(tokens.astype(np.uint32))
            parts = [token_files.decode_blocks(own["symbols"], own["frequencies"], [b])[0] for b in own["blocks"]]
            assert np.array_equal(np.concatenate([np.zeros(0), *parts]), tokens)
    own["blocks"][0]["crc32"] ^= 1
    try:
        token_files.decode_blocks(own["symbols"], own["frequencies"], own["blocks"])
    except ValueError:
        return
    raise AssertionError("damage went unseen")


def test_words_built_to_share_a_polynomial_hash_get_their_own_ids(spark):
    # Made-up words that agree in any polynomial hash of 64 bits.
    letters = [bin(k).count("1") % 2 for k in range(1024)]
    texts = ["".join("ab"[x] for x in letters), "".join("ba"[x] for x in letters)]
    found = {r.doc_id: r for r in bpe.encode_and_decode(docs(spark, texts), RANKS).collect()}
    assert [found[i].decoded_sha256 for i in range(2)] == [hashlib.sha256(t.encode()).hexdigest() for t in texts]
