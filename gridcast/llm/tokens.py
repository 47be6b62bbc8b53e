"""Byte-pair token ids of whole texts, with words remembered within a task."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.llm.spelling import Speller

# How the vocabulary's texts are cut into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
# Has the added tokens, such as the end of a text, that the rank file lacks.
TOKENIZER = "byte_bpe_50k.json"


def vocabulary(folder: str | None = None) -> tuple[bytes, dict[str, int]]:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names, and the ids of the added tokens; about 1 MB, sent along with each task."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as ranks, open(os.path.join(folder, TOKENIZER), encoding="utf-8") as tokenizer:
        return ranks.read(), {t["content"]: t["id"] for t in json.load(tokenizer)["added_tokens"]}


class Encoder:
    """Token ids as little-endian 16-bit numbers.

    A piece never reaches over the blank before a word, so a text is cut there and each distinct word is merged only once.
    Texts where a blank is followed by more white space are encoded whole, and so are those that hold an added token, which
    has an id of its own.
    """

    def __init__(self, vocabulary: tuple[bytes, dict[str, int]], remember: int = 500_000):
        import tiktoken

        ranks, added = vocabulary
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens=added)
        self.lengths = np.zeros(max(table.values()) + 1, np.int64)
        for piece, rank in table.items():
            self.lengths[rank] = len(piece)
        self.gap = re.compile("|".join([r" (?:\s|$)", *map(re.escape, added)]))
        self.speller = Speller(self.learn, remember)

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [(t, "", "") if self.gap.search(t) else t.partition(" ") for t in texts]
        return self.speller.spell([self.whole(first) for first, _, _ in cut], pc.split_pattern(pa.array([rest for _, _, rest in cut], pa.string()), " "))

    def whole(self, text: str) -> bytes:
        return np.array(self.bpe.encode(text, allowed_special="all"), "<u2").tobytes()

    def learn(self, words: list[str]) -> list[bytes]:
        """Encodes the words, each behind a blank, in one text and cuts its ids where the words end."""
        out = []
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            ids = np.array(self.bpe.encode_ordinary(" " + " ".join(part)), "<u2")
            ends = np.cumsum([len(w.encode()) + 1 for w in part])
            cuts = (2 * np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 2).tolist()
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]
        return out
