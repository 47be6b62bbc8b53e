"""Token ids of whole texts by a vocabulary of words that knows no letter case and no white space."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.llm.spelling import Speller, strings

WORDS = "word_bpe_49k.json"
MARKS = ".,;:!?"


def tokenizer_file(folder: str | None = None, name: str = WORDS) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names; a few MB, sent along with each task."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Token ids as little-endian 16-bit numbers.

    No token reaches over white space, so the ids of a text are those of its words.  Most words are letters with a mark behind; letters
    and marks are tokens apart, and many such words are encoded in one go and cut where a token ends a word.  Texts that hold an
    added token are encoded whole.
    """

    def __init__(self, file: str, remember: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.bpe, self.plain = Tokenizer.from_str(file), Tokenizer.from_str(file)
        # Lower-case ASCII letters are their own normal form and need no further cutting.
        self.plain.normalizer, self.plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        self.added = [t["content"].lower() for t in json.loads(file)["added_tokens"]]
        vocabulary = self.bpe.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.speller = Speller(self.learn, remember)

    def encode(self, texts: list[str]) -> list[bytes]:
        lower = pc.ascii_lower(pa.array(texts, pa.string()))
        openings = [b""] * len(texts)
        for token in self.added:
            held = pc.match_substring(lower, token)
            for i in np.flatnonzero(held):
                openings[i] = openings[i] or self.each(self.bpe, [texts[i]])[0]
            lower = pc.if_else(held, "", lower)
        return self.speller.spell(openings, pc.ascii_split_whitespace(lower))

    def learn(self, words: list[str]) -> list[bytes]:
        array = pa.array(words, pa.string())
        stems = pc.utf8_rtrim(array, MARKS)
        letters, ascii_only = pc.utf8_is_alpha(stems), pc.string_is_ascii(stems)
        known = self.together(self.plain, strings(stems.filter(pc.and_(letters, ascii_only)).unique()))
        known |= self.together(self.bpe, strings(stems.filter(pc.and_not(letters, ascii_only)).unique()))
        others = strings(array.filter(pc.invert(letters)))  # marks behind a sign can be one token with it
        whole = dict(zip(others, self.each(self.bpe, others), strict=True))
        stems = strings(stems)
        marks = {word[len(stem):] for word, stem in zip(words, stems, strict=True)}
        marks = dict(zip(marks, self.each(self.bpe, list(marks)), strict=True))
        return [known[s] + marks[w[len(s):]] if s in known else whole[w] for w, s in zip(words, stems, strict=True)]

    @staticmethod
    def each(encoder, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u2").tobytes() for found in encoder.encode_batch_fast(words, add_special_tokens=False)]

    def together(self, encoder, words: list[str], size: int = 100) -> dict[str, bytes]:
        """The ids of words of letters only, which end with the only token that ends a word."""
        groups = [words[i:i + size] for i in range(0, len(words), size)]
        known = {}
        for group, data in zip(groups, self.each(encoder, [" ".join(g) for g in groups]), strict=True):
            ends = (2 * np.flatnonzero(self.last[np.frombuffer(data, "<u2")]) + 2).tolist()
            if len(ends) == len(group):
                known |= zip(group, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True)
            else:  # a letter whose lower case is a letter and a sign
                known |= zip(group, self.each(encoder, group), strict=True)
        return known


@lru_cache(maxsize=1)
def word_encoder(file: str) -> WordEncoder:
    """The encoder of this process, which keeps the words it has learnt from one task to the next."""
    return WordEncoder(file)
