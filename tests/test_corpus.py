"""Corpus jobs checked against a direct Python computation on small documents."""

import re
from collections import Counter

import pytest
from gridcast.operators.typos import detect_typos

# Made-up documents for this test only: prose, digits, an emoji, blank lines, a null text.
DOCS = [
    (1, "the cat sat on the mat. the cat ate 12 rats!\nthe bat sat on the hat?"),
    (2, "天气晴朗。今天下雨了！明天晴转多云？\n\n天气很好"),
    (3, "a 😀 b\tc  d\u3000e. xy"),
    (4, None),
    (5, "the cat sat on the mat and the rat sat on the cat and the hat"),
    (6, "ok"),
]
SKIP = re.compile(r"[\x00-\x1f\x7f-\x9f\x20\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def toks(s):
    return ["<num>" if c in "0123456789" else c for c in SKIP.sub("", s)]


def vocab_of(docs):
    n = Counter()
    for _, t in docs:
        for line in (t or "").split("\n"):
            tk = toks(line)
            if tk:
                n.update(tk)
                n.update(["<s>", "</s>"])
    order = sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))
    ids = {"<pad>": 0, "<unk>": 1}
    for t, _ in order:
        ids.setdefault(t, len(ids))
    return ids, n


def chunks_of(docs, ids):
    out = []
    for d, t in docs:
        pieces = re.split("\u0001|\n", re.sub("([。！？!?])", "\\1\u0001", t or ""))
        k = 0
        for p in pieces:
            if len(p.strip(" ")) < 3:
                continue
            w = [ids.get("<s>", 1)] + [ids.get(x, 1) for x in toks(p)] + [ids.get("</s>", 1)]
            for c in range(0, len(w), 30):
                ch = w[c:c + 30]
                if len(ch) >= 6:
                    out.append((d, k, c // 30, ch))
            k += 1
    return out


@pytest.fixture(scope="module")
def docs_df(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string")


def test_typos_are_found_inside_and_at_both_ends_of_a_word(spark):
    # Made-up documents for this test only: one repeated sentence and copies with one typo each.
    docs = [(i, "the cat sat on the mat") for i in range(40)]
    docs += [(97, "the cat sat on the maz"), (98, "the cat zat on the mat"), (99, "the cat sxt on the mat"), (100, None), (101, " ")]
    found = detect_typos(spark.createDataFrame(docs, "doc_id long, text string"), min_support=5, rarity=10).collect()
    places = {r.doc_id: {(e.start, e.end, e.word) for e in r.errors} for r in found}
    assert (21, 22, "z") in places[97] and (8, 9, "z") in places[98] and (9, 10, "x") in places[99]
    assert set(places) == {97, 98, 99}
    inner = next(e for r in found if r.doc_id == 99 for e in r.errors if e.word == "x")
    assert inner.candidates[0][0] == "a"
