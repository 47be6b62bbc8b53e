"""Reading disguised words: a character model and a Viterbi search over what each symbol may stand for."""

from __future__ import annotations

import math
import re

import numpy as np

# What a symbol inside a word may stand for, besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Signs that end a sentence or stand alone more often than they stand for a letter at the end of a word.
CLOSING = "!|+"
# Symbols of the character model: word edge, a-z, one for every other letter, one for digits and signs.
EDGE, OTHER, SIGN, SYMBOLS = 0, 27, 28, 29
LIMIT = 0x3000
# Symbols of the longest word that a spelled-out run is cut into.
LONGEST = 30
# Cost of a word that is not among the known ones, besides that of its characters.
UNKNOWN = 5.0


def _table() -> np.ndarray:
    """The model symbol of each lower-case character below LIMIT; white space and punctuation are word edges."""
    table = np.zeros(LIMIT + 1, np.uint8)
    for c in range(LIMIT):
        if chr(c).isalpha():
            table[c] = c - 96 if 97 <= c <= 122 else OTHER
        elif chr(c) in STANDS_FOR or chr(c).isdigit():
            table[c] = SIGN
    table[LIMIT] = OTHER
    return table


SYMBOL = _table()
ALIKE = np.array([chr(c) in STANDS_FOR for c in range(LIMIT + 1)])
CLOSES = np.array([chr(c) in CLOSING for c in range(LIMIT + 1)])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def symbols(codes: np.ndarray) -> np.ndarray:
    return SYMBOL[np.minimum(codes, LIMIT)]


def count_trigrams(texts) -> np.ndarray:
    """How often each three model symbols follow one another, edges included."""
    counts = np.zeros(SYMBOLS**3, np.int64)
    for text in texts:
        s = np.concatenate([[EDGE, EDGE], symbols(code_points(text.lower())), [EDGE]]).astype(np.int32)
        counts += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(counts))
    return counts


def costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probabilities of a symbol after two others, smoothed by the shorter contexts."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    two, one = three.sum(0), three.sum((0, 1))
    p1 = (one + 1) / (one.sum() + SYMBOLS)
    p2 = (two + 10 * p1) / (two.sum(1, keepdims=True) + 10)
    p3 = (three + 10 * p2[None]) / (three.sum(2, keepdims=True) + 10)
    return -np.log(p3)


class Restorer:
    """Rewrites disguised words of lower-case texts as the model finds them likeliest.

    ``words`` are counts of plain words; they tell where the words of a spelled-out run end.
    """

    def __init__(self, cost: np.ndarray, words: dict[str, int] | None = None, remember: int = 200_000):
        self.cost, self.known, self.remember = cost.tolist(), {}, remember
        total = sum((words or {}).values())
        self.words = {w: math.log(total / n) for w, n in (words or {}).items()}
        self.beginnings = {w[:i] for w in self.words for i in range(len(w) + 1)}

    def restore(self, text: str) -> str:
        """``text`` in lower case, with its disguised words as the likeliest plain ones.

        A word is read anew if it mixes letters with look-alike signs, repeats a letter three times or more,
        or is spelled out in single letters and look-alike signs.
        """
        text = text.lower()
        codes = code_points(text)
        if len(codes) < 3:
            return text
        kind = symbols(codes)
        letter = (kind > EDGE) & (kind < SIGN)
        word = kind > EDGE
        marks = np.flatnonzero((kind[1:] == SIGN) & letter[:-1] | (kind[:-1] == SIGN) & letter[1:])
        triple = np.flatnonzero((codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2]) & letter[2:])
        near = np.minimum(codes, LIMIT)
        edge = np.concatenate([[True], ~word, [True, True]])
        closing = np.concatenate([CLOSES[near], [False, False]])
        ends = edge[2:] | closing[1:] & np.concatenate([edge[3:] | closing[2:], [True]])
        single = (letter | ALIKE[near]) & edge[:-3] & ends[:-1]
        spelled = np.flatnonzero(single[4:] & single[2:-2] & single[:-4]) if len(codes) > 4 else triple[:0]
        if not len(marks) and not len(triple) and not len(spelled):
            return text
        gaps = np.flatnonzero(np.concatenate([[True], ~word, [True]])) - 1
        spans = set()
        for at in np.concatenate([marks, marks + 1, triple]).tolist():
            i = int(np.searchsorted(gaps, at))
            if i and word[at]:
                spans.add((int(gaps[i - 1]) + 1, int(gaps[i]), 1))
        if len(spelled):
            at = np.flatnonzero(single)
            for run in np.split(at, np.flatnonzero(np.diff(at) != 2) + 1):
                if len(run) > 2 and letter[run].any():
                    spans.add((int(run[0]), int(run[-1]) + 1, 2))
        pieces, done = [], 0
        for a, b, step in sorted(spans):
            while b > a and text[b - 1] in CLOSING:
                b -= step
            if b > a >= done:
                pieces += [text[done:a], self.word(text[a:b]) if step == 1 else self.spelled(text[a:b:2])]
                done = b
        return "".join(pieces) + text[done:]

    def word(self, disguised: str) -> str:
        found = self.known.get(disguised)
        if found is None:
            found = self.decode(disguised)
            if len(self.known) < self.remember:
                self.known[disguised] = found
        return found

    def decode(self, disguised: str) -> str:
        """The likeliest path through the word's lattice: signs as letters or as they are, long runs as one or two letters."""
        steps = []
        for run in re.finditer(r"(.)\1*", disguised, re.S):
            c, n = run[1], len(run[0])
            choices = [c * n] if n < 3 or c.isdigit() else [c, c * 2]
            choices += [x * k for x in STANDS_FOR.get(c, "") for k in ({1, 2} if n > 2 else {n})]
            steps.append(choices)
        paths = {(EDGE, EDGE): (0.0, "")}
        for choices in [*steps, [""]]:
            then = {}
            for (a, b), (cost, text) in paths.items():
                for choice in choices:
                    x, y, total = a, b, cost
                    for s in [*map(_symbol, choice)] or [EDGE]:
                        total += self.cost[x][y][s]
                        x, y = y, s
                    if (x, y) not in then or (total, text + choice) < then[x, y]:
                        then[x, y] = (total, text + choice)
            paths = then
        return min(paths.values())[1]

    def spelled(self, run: str) -> str:
        """The likeliest words of a run of single symbols; a word may end between any two of them.

        A known word costs what its frequency says, any other one what its characters say.  Of three or more equal
        symbols that stand for letters, all but the first may be left out.
        """
        choices = [[c, *STANDS_FOR.get(c, "")] for c in run]
        long = {i for m in re.finditer(r"(.)\1\1+", run, re.S) for i in range(m.start() + 1, m.end())}
        best = [(0.0, -1, "")] + [(math.inf, -1, "")] * len(run)
        for start in range(len(run)):
            known, other = {""}, {(EDGE, EDGE): (best[start][0] + UNKNOWN * bool(self.words), "")}
            for i in range(start, min(len(run), start + LONGEST)):
                longer = {w + c for w in known for c in choices[i]} & self.beginnings
                then = {}
                for (x, y), (cost, text) in other.items():
                    for c in choices[i]:
                        s = _symbol(c)
                        found = (cost + self.cost[x][y][s], text + c)
                        then[y, s] = min(found, then.get((y, s), found))
                    if i in long and EDGE < y < SIGN:
                        then[x, y] = min((cost, text), then.get((x, y), (cost, text)))
                known, other = longer | {w for w in known if i in long and w}, then
                ends = [(best[start][0] + self.words[w], start, w) for w in known if w in self.words]
                ends += [(cost + self.cost[x][y][EDGE], start, text) for (x, y), (cost, text) in other.items()]
                best[i + 1] = min(best[i + 1], *ends)
        words, at = [], len(run)
        while at:
            _, at, word = best[at]
            words.append(word)
        return " ".join(reversed(words))


def _symbol(c: str) -> int:
    return int(SYMBOL[min(ord(c), LIMIT)])
