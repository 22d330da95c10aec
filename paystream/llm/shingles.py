"""Sets of word shingles as sorted 64-bit hashes, and signatures that near-equal sets share."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from xxhash import xxh3_64_intdigest

ODD = np.uint64(0x9E3779B97F4A7C15)
RANGE_BITS = 8


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words, A-Z lowered; a shorter text is one shingle, one without words has none."""
    words = text.lower().split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return codes
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = scrambled(mixed * ODD + codes[k:k + len(mixed)])
    return np.unique(mixed)


class Signatures:
    """Signatures of which two sets share at least one if their Jaccard similarity reaches ``percent``.

    Similar sets differ in a bounded number of members. Dealt by hash to more
    parts than that, the members of some part are the same in both sets, so the
    hash of each part is a signature. The number of parts depends on the range
    that a set's size lies in; sets near the end of a range also sign for the
    next one. ``frequent`` members, which many sets share, are left out: they
    would make unlike sets sign alike. Some parts stay empty by chance. They are
    not signed, for which there are more parts than the difference asks for.
    A set with more empty parts than that consists of frequent members mostly.
    It also signs with all of its members, as any set like it does.

    So similar sets share not one but many signatures. ``sign`` also returns how
    many: a set that shares fewer with another one isn't similar to it. The last
    RANGE_BITS bits of a signature tell its range.
    """

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent, self.frequent = percent, np.sort(frequent)
        self.ends = [1]
        while self.ends[-1] < 1 << 40:
            self.ends.append(max(self.ends[-1] + 1, (self.ends[-1] + 1) * 3 // 2))

    def ranges(self, size: int) -> list[int]:
        own = bisect_left(self.ends, size)
        return [own, own + 1] if 100 * size >= self.percent * (self.ends[own] + 1) else [own]

    def sign(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures, and for each the number of its range that any similar set shares at least."""
        signatures, needed = [], []
        rare = members
        if len(self.frequent) and len(members):
            at = np.minimum(np.searchsorted(self.frequent, members), len(self.frequent) - 1)
            rare = members[self.frequent[at] != members]

        def by_part(own: np.ndarray, differing: int, label: int, signs_empty: bool) -> bool:
            spare = 3 + differing // 6 if differing else 0
            parts = differing + 1 + spare
            part = (own % np.uint64(parts)).astype(np.int64)
            sums, held = np.zeros(parts, np.uint64), np.bincount(part, minlength=parts) > 0
            np.add.at(sums, part, scrambled(own + ODD))
            signed = scrambled(sums + ODD * (np.arange(parts, dtype=np.uint64) + np.uint64(1 + (label << 32))))
            signed = signed >> np.uint64(RANGE_BITS) << np.uint64(RANGE_BITS) | np.uint64(label)
            dense = bool(parts - held.sum() <= spare)
            signatures.append(signed if signs_empty and not dense else signed[held])
            needed.append(np.full(len(signatures[-1]), held.sum() - differing if dense else 1, np.int32))
            return dense

        for number in self.ranges(len(members)) if len(members) else []:
            differing = (100 - self.percent) * 2 * self.ends[number] // (100 + self.percent)
            if not by_part(rare, differing, number, False):
                by_part(members, differing, number + (1 << RANGE_BITS - 1), True)
        if not signatures:
            return np.zeros(0, np.uint64), np.zeros(0, np.int32)
        return np.concatenate(signatures), np.concatenate(needed)


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the place of a set it is linked with, directly or by others; the same for all so linked.

    A matrix of tokens by groups tells which tokens the sets of a group hold:
    32 similar sets form a group, and a cell has a bit for each of them. A cell
    that is not zero is the group's token union, which bounds how much any of
    its sets can share with a query. Only groups that reach the needed overlap
    are opened, and those already linked with the query as a whole are not.
    """
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    order = sorted(range(len(sets)), key=lambda k: sets[k][:4].tolist())
    size = np.array([len(sets[k]) for k in order])
    tokens, column, count = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    owner = np.repeat(np.arange(len(order)), size)
    kept = count[column] > 1
    column, owner = shared[column[kept]], owner[kept]
    matrix = np.zeros((int(shared[-1]) + 1, -(-len(order) // 32)), np.uint32)
    np.bitwise_or.at(matrix, (column, owner >> 5), np.uint32(1) << (owner & 31).astype(np.uint32))
    bounds = np.searchsorted(owner, np.arange(len(order) + 1))
    bit = np.arange(32, dtype=np.uint32)
    for q in range(len(order)):
        cells = matrix[column[bounds[q]:bounds[q + 1]], q >> 5:]
        most = np.count_nonzero(cells, axis=0)
        for group in np.flatnonzero((100 * most >= percent * size[q]) & (most > 0)).tolist():
            first = ((q >> 5) + group) * 32
            others = range(max(first, q + 1), min(first + 32, len(order)))
            own = find(order[q])
            apart = [k for k in others if find(order[k]) != own]
            if apart:
                common = ((cells[:, group, None] >> bit) & 1).sum(0)
                for k in apart:
                    both = int(common[k - first])
                    if both and 100 * both >= percent * (int(size[q] + size[k]) - both):
                        a, b = find(order[q]), find(order[k])
                        root[max(a, b)] = min(a, b)
    return [find(k) for k in range(len(sets))]
