"""Rule out similar partners from a few bits per set, before whole sets are compared.

A set's parities say, for each of as many buckets as it has values, whether
an odd number of them falls there. Where two sets' parities differ, at least one value is in
only one of them. So the number of differing buckets never exceeds the number
of values that the sets do not share, and no similar pair is lost.
"""

from __future__ import annotations

import numpy as np


def parities(values: np.ndarray) -> bytes:
    """One bit per bucket of the hashes ``values``; buckets are a power of two, and 64 at least."""
    buckets = max(64, 1 << max(0, len(values) - 1).bit_length())
    counts = np.bincount((values & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def may_have_partner(sizes: np.ndarray, bits: list[bytes], num: int, den: int, most: int = 512) -> np.ndarray:
    """For each set whether any other may share ``num / den`` of their union with it.

    After ``most`` sets without a partner among those of about one size, the
    remaining ones count as having one: that costs work later, but no link.
    """
    found, widths = np.zeros(len(sizes), bool), np.array([len(b) for b in bits])
    for width in np.unique(widths):
        # Similar sets differ so little in size that one has at most twice the other's buckets.
        near = np.r_[np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)]
        table, own, tried = np.stack([_folded(bits[i], width) for i in near]), sizes[near], 0
        for at, member in enumerate(near):
            if found[member]:
                continue
            if tried == most:
                found[near[at:]] = True
                break
            differ = np.bitwise_count(table ^ table[at]).sum(1, dtype=np.int64)
            close = differ * (den + num) <= (own + own[at]) * (den - num)
            close &= np.minimum(own, own[at]) * den >= np.maximum(own, own[at]) * num
            close[at] = False
            found[near[close]] = True
            found[member] |= close.any()
            tried += not found[member]
    return found


def _folded(bits: bytes, width: int) -> np.ndarray:
    whole = np.frombuffer(bits, np.uint64)
    return whole if len(bits) == width else whole[:width // 8] ^ whole[width // 8:]
