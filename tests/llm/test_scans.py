import random
import re
import time

from firstseen.llm import licences
from firstseen.llm.leaks import find_leaks
from firstseen.llm.licence_texts import TEMPLATES
from firstseen.llm.licences import scan_licences
from firstseen.llm.personal_data import find_base, find_personal_data
from firstseen.llm.secrets import find_secrets
from tests.llm.odd import docs, with_odd_rows


def _spans(rows):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}


def test_base_patterns():
    # Made-up contact details.
    text = "é a.b@c.d@e.fg.hi x@y 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999; 4111 1111 1111 1112"
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert [(i, j) for i, j, k in find_base(text) if k == "email"] == [m.span() for m in re.finditer(email, text)]
    assert [(text[i:j], k) for i, j, k in find_base(text) if k != "email"] == [
        ("1.2.3.4", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone")]


def test_contexts_reveal_unseen_identifiers(spark):
    # Made-up addresses and member numbers.
    texts = [f"please write to u{i}@mail.example about it" for i in range(6)] + [
        "please write to member-48213 about it", "they bought 48213 stones"]
    found = _spans(find_personal_data(docs(spark, texts)).collect())
    assert found[0] == [("email", 16, 31)]
    assert found[6] == [("context", 16, 28)] and found[7] == []


def test_found_identifiers_lead_to_further_contexts(spark):
    # Made-up addresses and member numbers. Members follow addresses in one context and lead to another.
    texts = ([f"please write to u{i}@mail.example about it" for i in range(8)] + [f"please write to member-4821{i} about it" for i in range(4)]
             + [f"the holder called member-4821{i} paid" for i in range(4)] + ["the holder called guest-77120 paid", "the stone numbered 9912345 fell"])
    found = _spans(find_personal_data(docs(spark, texts)).collect())
    assert [found[k] for k in (8, 12)] == [[("context", 16, 28)], [("context", 18, 30)]]
    assert found[16] == [("context", 18, 29)] and found[17] == []
    once = _spans(find_personal_data(docs(spark, texts), hops=1).collect())
    assert once[8] == found[8] and once[16] == []


def test_long_texts_take_seconds(spark):
    # Made-up secrets and addresses.
    texts = ["7" * 1_000_000, "@" * 500_000, "a@b " * 100_000, "1.2.3.4 " * 50_000, "token=abcdefgh1 " * 100_000]
    begun = time.monotonic()
    data = _spans(find_personal_data(docs(spark, texts)).collect())
    secrets = _spans(find_secrets(docs(spark, texts)).collect())
    assert time.monotonic() - begun < 90
    assert [len(data[k]) for k in range(4)] == [0, 0, 0, 50_000] and data[3][-1] == ("ip", 399_992, 399_999)
    assert secrets[0] == [("hex", 0, 1_000_000)] and secrets[4] == [("assign", 16 * k, 16 * k + 15) for k in range(100_000)]


def test_secret_patterns_equal_a_plain_search(spark):
    # Made-up credentials in random surroundings.
    draw = random.Random(7)
    parts = ["password", "API_KEY", "token", "secret", "=", ": ", '"', "'", "abc", "abcdef", "xyz-12/34", "AKIA", "A" * 15, "B7" * 9, "0123abcd" * 3, " ", "é", "😀", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(400)]
    found = _spans(find_secrets(docs(spark, texts)).collect())
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        plain = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        order = {"assign": 0, "access": 1, "hex": 2}
        assert [s for s in found[i] if s[0] != "linked"] == sorted(plain, key=lambda s: (s[1], order[s[0]])), text


def test_personal_data_odd_rows(spark):
    found = find_personal_data(with_odd_rows(spark, ["me: a@b.example", "none"])).collect()
    assert len(found) == 9 and sum(bool(r.spans) for r in found) == 2
    assert find_personal_data(docs(spark, ["x"]).limit(0)).collect() == []


def test_secrets(spark):
    # Made-up credentials.
    weak = "Zk3" + "q9Xw" * 10
    texts = [
        'é token = "abcdef12" password: abc Api_Key=xyz-1234',
        "AKIA" + "A" * 16 + " AKIA123 " + "0123456789abcdef" * 2,
        f"see {weak} host=db.example login=anna",
        f"see {weak} and login=anna",
        f"see {weak} host=db.example " + "far away " * 100 + "login=anna",
    ]
    found = _spans(find_secrets(docs(spark, texts)).collect())
    assert found[0] == [("assign", 2, 19), ("assign", 35, 51)]
    assert found[1] == [("access", 0, 20), ("hex", 29, 61)]
    assert found[2] == [("linked", 4, 4 + len(weak))]
    assert found[3] == found[4] == []


def test_secrets_odd_rows(spark):
    found = find_secrets(with_odd_rows(spark, ["token=abcdefgh", "none"])).collect()
    # The long run of one letter is a hexadecimal run too.
    assert len(found) == 9 and sum(bool(r.spans) for r in found) == 3
    assert find_secrets(docs(spark, ["x"]).limit(0)).collect() == []


def test_licences(spark):
    texts = ["Released under the MIT License. Under the MIT license", "This work is licensed under the GNU General Public License, version 3.",
             "the general public and this version", "cc by-nc", "under the mit", "license"]
    found = {r.doc_id: r for r in scan_licences(docs(spark, texts)).collect()}
    assert [(p.label, p.word) for p in found[0].phrases] == [("mit", 1), ("mit", 5)] and found[0].n_words == 9
    assert found[1].phrases == [] and [n.label for n in found[1].notices] == ["gpl-3"]
    assert found[2].notices == [] and [p.label for p in found[3].phrases] == ["cc-by-nc"]
    assert found[4].phrases == found[5].phrases == []
    assert len(scan_licences(with_odd_rows(spark, ["a", "b"])).collect()) == 9
    assert scan_licences(docs(spark, ["x"]).limit(0)).collect() == []


def test_licence_texts_are_found_alone_and_beside_other_rows(spark):
    draw = random.Random(2)
    texts = []
    for label, phrase, text in TEMPLATES:
        words = text.split()
        less = words[:-1] if len(words) > 9 else words
        gone = next((i for i in range(len(words) // 2, len(words)) if words[i].lower().strip(",;") not in phrase), None)
        changed = [w for i, w in enumerate(words) if len(words) < 60 or i != gone]
        texts += [" ".join(words), " ".join(less), "x " * draw.randrange(9) + " ".join(changed) + " y", " ".join(draw.sample(words, len(words)))]
    together = {r.doc_id: r for r in scan_licences(docs(spark, texts)).collect()}
    for k, (label, _, text) in enumerate(TEMPLATES):
        for i in range(3):
            assert label in {n.label for n in together[4 * k + i].notices}, (label, i)
        if len(text) > 200:
            assert together[4 * k + 3].notices == []
    for i in range(0, len(texts), 9):
        alone = scan_licences(docs(spark, {i: texts[i]})).collect()
        assert alone == [together[i]]


def test_licence_places_equal_a_search_at_every_word():
    draw = random.Random(4)
    vocabulary = licences.np.unique(licences.np.concatenate([licences._hash(t) for _, _, t in TEMPLATES]))
    rarity = licences.np.array([draw.random() for _ in vocabulary])
    for _ in range(60):
        label, phrase, text = draw.choice(TEMPLATES)
        template = licences.Template(label, phrase, text, vocabulary, rarity)
        noise = lambda: " ".join(draw.choices("the of license software river stone".split(), k=draw.randrange(40)))
        own = licences._hash(" ".join([noise(), text, noise(), text, noise()]))
        at = licences.np.searchsorted(vocabulary, own)
        place = licences.np.flatnonzero(vocabulary[licences.np.minimum(at, len(vocabulary) - 1)] == own)
        has = licences.np.isin(licences.np.arange(len(vocabulary)), at[place])
        found = template.find(own, place, at[place], has, 6, 0.8)
        share, exact = template.compare(own, licences.np.arange(len(own)))
        assert [start for start, _ in found] == licences.np.flatnonzero(exact == 1.0).tolist() and len(found) == 2
        near = {start + d for start, _ in found for d in range(-2 * template.slack, 2 * template.slack + 1)}
        assert set(licences.np.flatnonzero(share >= 0.8).tolist()) <= near


def test_leaks(spark):
    item = " ".join(f"word{i}" for i in range(40))
    texts = ["start " + item.upper() + " end", item.replace("word20 ", "other "), " ".join(item.split()[:25]), "word1 word2", item + " x " + item]
    items = spark.createDataFrame([(5, item), (6, "a b c"), (7, None), (None, item), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.end, round(r.similarity, 2)) for r in find_leaks(docs(spark, texts), items).collect()}
    assert found == {(0, 5): (1, 41, 1.0), (4, 5): (0, 40, 1.0)} | {k: v for k, v in found.items() if k == (1, 5)}
    odd = find_leaks(with_odd_rows(spark, [item, "a b c"]), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in odd) == [(0, 5), (0, 5), (1, 6)]
    assert find_leaks(docs(spark, texts), items.limit(0)).collect() == []


def test_leaks_in_texts_shorter_than_the_item(spark):
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join(words[:39]), " ".join(words[2:]), " ".join(words[:30]), "word1 word2"]
    items = spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (r.start, r.end, round(r.similarity, 2)) for r in find_leaks(docs(spark, texts), items).collect()}
    assert found == {0: (0, 39, 0.97), 1: (0, 38, 0.94)}
