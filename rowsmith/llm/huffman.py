"""Canonical, length-limited Huffman codes for token ids, coded and decoded with numpy.

Codes have a limited length, so one table indexed by the next bits decodes a symbol in one
step. The limit is USUAL_BITS, and one bit more than numbering the symbols takes where there
are too many for that. A coded run is cut into segments of SEGMENT_IDS ids whose bit lengths
are kept; they serve as checkpoints, and all segments are decoded side by side.
"""

from __future__ import annotations

import numpy as np

USUAL_BITS = 16
# What four bytes hold from any bit of the first on, and numpy can index at once.
MOST_BITS = 24
SEGMENT_IDS = 256


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits per symbol (0: not seen) of the best prefix code of limited length (package-merge).

    There can be up to 2^24 different symbols.
    """
    lengths = np.zeros(len(counts), np.uint8)
    seen = np.flatnonzero(counts)
    max_bits = max(USUAL_BITS, min(int(len(seen)).bit_length() + 1, MOST_BITS))
    if len(seen) < 2:
        lengths[seen] = 1
        return lengths
    if len(seen) > 1 << max_bits:
        raise ValueError(f"{len(seen)} symbols do not fit codes of {max_bits} bits")
    seen = seen[np.argsort(counts[seen], kind="stable")]
    weights = counts[seen].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[seen[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that the lengths alone determine: ascending by (length, symbol)."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = lengths[order].astype(np.int64)
    # As fractions of the code space, codes are the running sum of 2^-length.
    steps = np.left_shift(1, MOST_BITS - widths)
    codes[order] = np.right_shift(np.cumsum(steps) - steps, MOST_BITS - widths)
    return codes


class HuffmanCoder:
    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.codes = canonical_codes(lengths)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.bits = int(self.lengths.max(initial=1))
        repeats = np.left_shift(1, self.bits - self.lengths[order])
        # With one symbol half of the table stays unused; the padding keeps it indexable.
        table = np.repeat(order, repeats)
        self.symbols = np.pad(table, (0, (1 << self.bits) - len(table))).astype(np.uint32)
        self.widths = np.pad(np.repeat(self.lengths[order], repeats), (0, (1 << self.bits) - len(table)))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bytes, and the bit length of each segment of SEGMENT_IDS ids."""
        if not len(ids):
            return b"", np.empty(0, np.uint16)
        widths = self.lengths[ids]
        ends = np.cumsum(widths)
        starts = ends - widths
        words = starts >> 5
        shifted = self.codes[ids] << (64 - (starts & 31) - widths).astype(np.uint64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        # Codes never overlap, so adding them is the same as or-ing them.
        sums_high = np.add.reduceat(shifted >> np.uint64(32), first)
        sums_low = np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
        out[words[first]] += sums_high
        out[words[first] + 1] += sums_low
        cuts = np.append(starts[::SEGMENT_IDS], ends[-1])
        return out.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], np.diff(cuts).astype(np.uint16)

    def decode(self, payload: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of the segments that start at these bits and hold these many ids, joined."""
        data = np.frombuffer(payload + b"\0\0\0\0", np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        out = np.empty(int(sizes.sum()), np.uint32)
        order = np.argsort(-sizes, kind="stable")
        position, left = starts[order].astype(np.int64), sizes[order]
        target = (np.cumsum(sizes) - sizes)[order]
        active_at = np.searchsorted(-left, -np.arange(int(left[0]) if len(left) else 0), side="left")
        for step, active in enumerate(active_at):
            here = position[:active]
            peek = (window[here >> 3] >> (32 - self.bits - (here & 7)).astype(np.uint32)) & ((1 << self.bits) - 1)
            out[target[:active] + step] = self.symbols[peek]
            here += self.widths[peek]
        return out
