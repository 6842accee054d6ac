"""Simple-8b coding of token ids with escapes and per-block offsets, vectorized with numpy.

A 64-bit word holds a 4-bit selector and 60 bits of payload. The selector says
how many ids share the payload and how wide each is, so small ids pack densely.
An id of more than 60 bits escapes: selector 0, payload an index into a side
list of plain ids. Ids are coded in blocks of `BLOCK`; the offset of each
block's first word lets a reader decode any block, or all of them at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# Selector s packs COUNTS[s] ids of WIDTHS[s] bits each; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAD = int(COUNTS.max())


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (words, words per block, escaped ids) of unsigned ids; a short last block is filled with zeros."""
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros((blocks, BLOCK + _PAD), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(ids)] = ids
    values[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widths = np.zeros(values.shape, np.uint8)
    widths[:, :BLOCK] = np.frexp(flat.astype(np.float32))[1].reshape(blocks, BLOCK)  # never too narrow: rounding goes up a width at most
    selectors = _best_selectors(widths)

    # Walk all blocks in step: each turn takes one word from every unfinished block.
    taken, active, at = [], np.arange(blocks), np.zeros(blocks, np.int64)
    while len(active):
        chosen = selectors[active, at]
        taken.append((active, at, chosen))
        at = at + COUNTS[chosen]
        left = at < BLOCK
        active, at = active[left], at[left]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64)
    block, start, selector = (np.concatenate(part) for part in zip(*taken, strict=True))
    order = np.argsort(block, kind="stable")
    block, start, selector = block[order], start[order], selector[order]

    words = selector.astype(np.uint64) << np.uint64(60)
    values, at = values.reshape(-1), block * (BLOCK + _PAD) + start
    for s in range(1, len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        first, payload = at[rows], np.zeros(len(rows), np.uint64)
        for k in range(COUNTS[s] if len(rows) else 0):
            payload |= values[first + k] << np.uint64(k * WIDTHS[s])
        words[rows] |= payload
    escaped = np.flatnonzero(selector == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.bincount(block, minlength=blocks).astype(np.uint32), values[at[escaped]]


def unpack(words: np.ndarray, per_block: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode whole blocks; the caller cuts the zeros that fill a short last block."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    block = np.repeat(np.arange(len(per_block)), per_block)
    ends = np.cumsum(COUNTS[selector])
    first = np.cumsum(per_block) - per_block
    before = np.concatenate([[0], ends])[first]
    start = ends - COUNTS[selector] - before[block]
    values, at = np.zeros(len(per_block) * (BLOCK + _PAD), np.uint64), block * (BLOCK + _PAD) + start
    for s in range(1, len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        first, payload, mask = at[rows], words[rows], np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if len(rows) else 0):
            values[first + k] = (payload >> np.uint64(k * WIDTHS[s])) & mask
    rows = np.flatnonzero(selector == 0)
    values[at[rows]] = escapes[words[rows].astype(np.int64)]
    return values.reshape(-1, BLOCK + _PAD)[:, :BLOCK].reshape(-1)


def _best_selectors(widths: np.ndarray) -> np.ndarray:
    """For every position the selector that packs most of the ids that follow it."""
    size = widths.shape[1]
    longest = {1: widths}  # widest id among the next 1, 2, 4, ... ids
    n = 1
    while 2 * n <= _PAD:
        wide = longest[n].copy()
        np.maximum(wide[:, : size - n], longest[n][:, n:], out=wide[:, : size - n])
        longest[2 * n] = wide
        n *= 2
    best = np.zeros((len(widths), BLOCK), np.uint8)
    for s in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[s])
        n = 1 << (count.bit_length() - 1)
        widest = np.maximum(longest[n][:, :BLOCK], longest[n][:, count - n : count - n + BLOCK])
        best[widest <= WIDTHS[s]] = s
    return best
