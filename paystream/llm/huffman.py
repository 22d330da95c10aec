"""Canonical Huffman codes of limited length, coded and decoded with numpy.

A block's bit stream is cut by checkpoints: bit offsets of every 64th symbol.
Decoding walks from all checkpoints at once, one table lookup per step.
"""

from __future__ import annotations

import heapq

import numpy as np

MAX_BITS = 16
STRIDE = 64


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, by package-merge; 0 for unused symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = [(int(counts[s]), (k, None)) for k, s in enumerate(order)]
    row = leaves
    for _ in range(limit - 1):
        pairs = [(a[0] + b[0], (a, b)) for a, b in zip(row[::2], row[1::2])]
        row = list(heapq.merge(leaves, pairs, key=lambda item: item[0]))
    # Each time a leaf occurs among the cheapest items, its code grows by a bit.
    depth, open_items = np.zeros(len(order), np.int64), row[:2 * len(order) - 2]
    while open_items:
        inner = []
        for _, (left, right) in open_items:
            if right is None:
                depth[left] += 1
            else:
                inner += (left, right)
        open_items = inner
    lengths[order] = depth
    return lengths


class HuffmanCode:
    """The canonical code of the given lengths: shorter codes first, then smaller symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        symbols = np.flatnonzero(self.lengths)
        symbols = symbols[np.lexsort((symbols, self.lengths[symbols]))]
        span = 1 << (MAX_BITS - self.lengths[symbols].astype(np.int64))
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[symbols] = first >> (MAX_BITS - self.lengths[symbols].astype(np.int64))
        self.table = np.repeat(symbols.astype(np.uint32), span)
        self.table = np.append(self.table, np.zeros((1 << MAX_BITS) - len(self.table), np.uint32))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream and the bit offset of every STRIDE-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.uint32)
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        start = end - size
        word, free = start >> 6, 64 - (start & 63) - size
        codes = self.codes[ids]
        words = np.zeros((int(end[-1]) >> 6) + 2, np.uint64)
        here = np.where(free >= 0, codes << np.maximum(free, 0).astype(np.uint64),
                        codes >> np.maximum(-free, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.add.reduceat(here, first)
        over = np.flatnonzero(free < 0)  # codes that run on into the next word
        words[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        return words.astype(">u8").tobytes(), start[::STRIDE].astype(np.uint32)

    def decode(self, stream: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a stream."""
        data = np.frombuffer(stream + b"\0" * 4, np.uint8).astype(np.uint32)
        at = checkpoints.astype(np.int64)
        out = np.zeros((STRIDE, len(at)), np.uint32)
        for step in range(STRIDE):
            if step and len(at) and step == count - STRIDE * (len(checkpoints) - 1):
                at = at[:-1]  # the last run is shorter
            byte = at >> 3
            window = (data[byte] << 16) | (data[byte + 1] << 8) | data[byte + 2]
            symbol = self.table[(window >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF]
            out[step, :len(at)] = symbol
            at = at + self.lengths[symbol]
        return out.T.ravel()[:count]
