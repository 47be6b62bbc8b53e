"""Token files: exact round trips of ids, and ids equal to the tokenizer's own.  All texts here are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridcast.llm.coding import LANES, STEPS, Table, decode, encode
from gridcast.llm.token_files import read_checksums, read_ids, token_ids, write_ids
from gridcast.llm.word_tokens import WORDS, WordEncoder, tokenizer_file, word_encoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))


def odd_texts(seed=1, n=400):
    rng = random.Random(seed)
    parts = ["Hello", "WORLD.", "it's", "we'll,", "naïve", "İstanbul", "ΣΑΣ", "été", " ́x", " ", " ", "\x1c", "\x85", "\t\n", "日本語。", "💡💡", "3.14", "...",
             "a.b.c", "<|endoftext|>", "x<|endoftext|>y.", "<|ENDOFTEXT|>", "'", "''s", "O'Brien's!?", "x" * 300, "-", "Å", "KK", "no.1", "\u0000"]
    return ["", " ", *("".join(rng.choice(parts) + rng.choice(["", " ", "  "]) for _ in range(rng.randrange(30))) for _ in range(n))]


def test_ids_equal_those_of_the_tokenizer(tokenizer):
    encoder = WordEncoder(tokenizer_file(), remember=50)
    texts = odd_texts()
    for i in range(0, len(texts), 40):
        for text, found in zip(texts[i:i + 40], encoder.encode(texts[i:i + 40]), strict=True):
            assert np.frombuffer(found, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize("n", [0, 1, 31, 32, 33, LANES * STEPS, LANES * STEPS + 1, 5 * LANES * STEPS - 7])
@pytest.mark.parametrize("kinds", [1, 2, 5000])
def test_coded_ids_come_back(n, kinds):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), kinds).astype(np.uint16) * 13
    table = Table.fit(np.bincount(ids, minlength=1))
    coded = encode(ids, table)
    assert np.array_equal(decode(coded, table), ids)
    last = len(coded.words) - 1
    assert np.array_equal(decode(coded, table, last), ids[last * coded.steps * LANES:])
    if n > LANES * STEPS:
        p = np.bincount(ids) / n
        entropy = -(p[p > 0] * np.log2(p[p > 0])).sum() * n / 8
        assert len(coded.data) < 1.01 * entropy + 100 * len(coded.words)


def test_damage_is_found():
    ids = np.arange(40_000, dtype=np.uint16) % 500
    table = Table.fit(np.bincount(ids))
    coded = encode(ids, table)
    coded.data = coded.data[:1000] + bytes([coded.data[1000] ^ 1]) + coded.data[1001:]
    with pytest.raises(ValueError, match="block 0"):
        decode(coded, table)
    assert len(decode(coded, table, 1))  # other blocks are whole
    with pytest.raises(ValueError, match="lacks"):
        encode(np.array([501]), table)


def test_store_keeps_all_documents_in_order(spark, tmp_path, tokenizer):
    texts = [*odd_texts(2, 150), None, "long " * 5000]
    rows = [(i * 7 % 1009, text, "own") for i, text in enumerate(texts)] + [(2000, "twice", ""), (2000, "twice", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string").repartition(5)
    write_ids(token_ids(docs), str(tmp_path / "store"), size=700)
    start = 0
    sums = read_checksums(spark, str(tmp_path / "store")).orderBy("doc_id", "start").collect()
    lists = read_ids(spark, str(tmp_path / "store")).orderBy("doc_id", "start").collect()
    for (doc, text, _), s, r in zip(sorted(rows, key=lambda r: r[0]), sums, lists, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc, start, len(ids), ids)
        assert (s.doc_id, s.start, s.n_tokens, s.ids_crc32) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_empty_table_gives_an_empty_store(spark, tmp_path):
    write_ids(token_ids(spark.createDataFrame([], "doc_id long, text string")), str(tmp_path / "store"))
    assert read_checksums(spark, str(tmp_path / "store")).count() == 0


def test_learnt_words_stay_for_the_next_task():
    first = word_encoder(tokenizer_file())
    first.encode(["mountain weather"])
    assert "weather" in word_encoder(tokenizer_file()).speller.known
