"""Ids of texts put together from those of their words, each distinct word encoded once a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def strings(array: pa.StringArray) -> list[str]:
    """The values of an array without nulls; many times faster than one by one."""
    return array.to_numpy(zero_copy_only=False).tolist()


class Speller:
    """``learn`` takes a list of distinct words and returns the ids of each as little-endian 16-bit numbers."""

    def __init__(self, learn: Callable[[list[str]], list[bytes]], remember: int):
        self.learn, self.remember, self.known = learn, remember, {"": b""}

    def spell(self, openings: list[bytes], words: pa.ListArray) -> list[bytes]:
        """The ids of each text: those of its opening, then of its ``words``; an empty word has none."""
        coded = words.flatten().dictionary_encode()
        distinct = strings(coded.dictionary)
        if len(self.known) > self.remember:
            self.known = {"": b""}
        known = self.known
        new = [word for word in distinct if word not in known]
        known.update(zip(new, self.learn(new), strict=True))
        pieces = [*map(known.__getitem__, distinct), *openings]
        starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        order = np.insert(coded.indices.to_numpy(), starts, np.arange(len(openings), dtype=np.int32) + len(distinct))
        # Every piece is copied from the place where it lies among the distinct ones.
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 2
        places, used = np.cumsum(sizes) - sizes, sizes[order]
        ends = np.cumsum(used)
        ids = np.frombuffer(b"".join(pieces), "<u2")[np.arange(ends[-1] if len(ends) else 0) + np.repeat(places[order] - ends + used, used)]
        data, firsts = ids.tobytes(), starts + np.arange(len(starts))
        cuts = [*(2 * (ends - used)[firsts]).tolist(), len(data)]
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
