"""Range asymmetric numeral systems: token ids written with as few bits as their frequencies allow.

Ids are cut into blocks that can be decoded apart.  In a block, 32 states take turns (id ``i`` belongs to state ``i % 32``) and share one
stream of 32-bit words, so that many blocks and states are worked on at once by array operations.  Each block has a checkpoint, the states
to begin with and the place in the stream, and a checksum of its ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES, STEPS = 32, 1024  # states of a block, and ids of each
LOW = 1 << 31  # states stay at or above this, and below 2**63
WORD = np.uint64(32)


class Table:
    """Shares of 2**bits for the ids that occur; all blocks of a file have the same."""

    def __init__(self, shares: np.ndarray):
        """``shares``: the share of each id from 0, summing to a power of two."""
        self.bits = int(shares.sum()).bit_length() - 1
        self.share = shares.astype(np.uint64)
        self.below = np.cumsum(self.share) - self.share
        self.owner = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)
        self.filler = int(shares.argmax())

    @staticmethod
    def fit(counts: np.ndarray) -> Table:
        """Shares in proportion to ``counts`` by id, at least one for each that occurs."""
        counts = np.asarray(counts, np.int64)
        if not counts.any():
            counts = np.ones(1, np.int64)
        occurs = counts > 0
        size = 1 << min(28, int(occurs.sum()).bit_length() + 3)
        shares = occurs + np.floor(counts / counts.sum() * (size - occurs.sum())).astype(np.int64)
        shares[shares.argmax()] += size - shares.sum()
        return Table(shares)


@dataclass
class Coded:
    """Ids of a segment, block by block."""

    n: int  # ids
    steps: int  # ids of each state
    words: list[int]  # words of each block
    checks: list[int]  # checksum of each block
    states: bytes
    data: bytes

    def encoded_size(self) -> int:
        return len(self.states) + len(self.data) + 8 * len(self.words)


def encode(ids: np.ndarray, table: Table) -> Coded:
    """``ids`` in blocks of nearly equal size; those missing from the last one are filled with a frequent id."""
    if len(ids) and (int(ids.max()) >= len(table.share) or not table.share[ids].all()):
        raise ValueError("the frequency table lacks some of the ids")
    blocks = -(-len(ids) // (LANES * STEPS)) or 1
    steps = -(-len(ids) // (LANES * blocks))
    grid = np.full(blocks * steps * LANES, table.filler, np.uint32)
    grid[:len(ids)] = ids
    grid = grid.reshape(blocks, steps, LANES)
    bits, most = np.uint64(table.bits), np.uint64(63 - table.bits)
    words, spilled = np.empty(grid.shape, np.uint32), np.empty(grid.shape, bool)
    state = np.full((blocks, LANES), LOW, np.uint64)
    for step in range(steps - 1, -1, -1):  # what is written last is read first
        now = grid[:, step]
        share = table.share[now]
        over = state >= share << most
        words[:, step], spilled[:, step] = state.astype(np.uint32), over
        state = np.where(over, state >> WORD, state)
        whole = state // share
        state = (whole << bits) + (state - whole * share) + table.below[now]
    checks = [zlib.crc32(b) for b in np.ascontiguousarray(grid, "<u4")] if steps else [0] * blocks
    return Coded(len(ids), steps, spilled.sum((1, 2)).tolist(), checks, state.astype("<u8").tobytes(), words[spilled].astype("<u4").tobytes())


def decode(coded: Coded, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a segment, or only those of its blocks ``first`` to ``last``, both included.

    Raises ValueError for a block whose ids do not have its checksum.
    """
    chosen = slice(first, len(coded.words) if last is None else last + 1)
    ends = np.cumsum(coded.words)
    at = (ends - coded.words)[chosen]
    words = np.frombuffer(coded.data, "<u4")
    words = np.append(words, words[:0] if len(words) else np.uint32(0)).astype(np.uint64)
    state = np.frombuffer(coded.states, "<u8").reshape(-1, LANES)[chosen].astype(np.uint64)
    bits, rest = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    grid = np.empty((len(at), coded.steps, LANES), np.uint32)
    for step in range(coded.steps):
        slot = state & rest
        now = table.owner[slot]
        grid[:, step] = now
        state = table.share[now] * (state >> bits) + slot - table.below[now]
        short = state < LOW
        place = np.cumsum(short, 1) + (at - 1)[:, None]
        at = place[:, -1] + 1
        state[short] = state[short] << WORD | words[np.minimum(place[short], len(words) - 1)]
    for i, (block, check) in enumerate(zip(grid, coded.checks[chosen], strict=True)):
        if coded.steps and zlib.crc32(np.ascontiguousarray(block, "<u4")) != check:
            raise ValueError(f"block {first + i} is damaged")
    return grid.reshape(-1)[:coded.n - first * coded.steps * LANES]
