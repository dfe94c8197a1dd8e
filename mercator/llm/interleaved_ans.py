"""Range asymmetric numeral system over many interleaved lanes, with numpy.

Symbols get shares of a power of two by how frequent they are. A lane's state
is one 64-bit number; coding a symbol moves it by the symbol's share, and when
it grows too large its lower 32 bits go to the output. Symbol i of a block
belongs to lane i mod `lanes`, so one array operation codes a symbol of every
lane. At checkpoints the states are kept: decoding can begin at any of them,
and the stretches between them are decoded side by side.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

# Lanes of a full block; shorter ones have fewer, so that states don't outweigh the symbols.
LANES = 1024
SYMBOLS_PER_LANE = 64
# Symbols that each lane codes from one checkpoint to the next.
CHECKPOINT_STEPS = 256

# A state lies between these bits, so that it fits a signed number.
_LOW_BITS, _WORD_BITS = 30, 32


class FrequencyTable:
    """Shares of all symbols, which encoder and decoder have in common."""

    def __init__(self, counts: np.ndarray):
        """`counts[s]`: how often symbol s occurs in everything that will be coded; not all zero."""
        present = np.flatnonzero(counts)
        self.bits = max(12, int(len(present) * 16).bit_length())
        shares = np.zeros(len(counts), np.int64)
        spare = (1 << self.bits) - len(present)
        shares[present] = 1 + (counts[present] * (spare / counts.sum())).astype(np.int64)
        self.common = int(np.argmax(counts))
        shares[self.common] += (1 << self.bits) - shares.sum()
        self.share, self.below = shares, np.cumsum(shares) - shares
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.int32), shares)


@dataclass(frozen=True)
class CodedBlock:
    """`states` holds the lanes' states at each checkpoint, `at` where in `words` decoding goes on from there."""

    n: int
    lanes: int
    at: np.ndarray
    states: np.ndarray
    words: np.ndarray

    @property
    def checksum(self) -> int:
        return zlib.crc32(self.words, zlib.crc32(self.states))


def encode(symbols: np.ndarray, table: FrequencyTable) -> CodedBlock:
    """Code at least one symbol. The last step is filled up with the most frequent symbol."""
    n = len(symbols)
    lanes = min(LANES, -(-n // SYMBOLS_PER_LANE))
    steps = -(-n // lanes)
    rows = np.append(symbols, np.full(steps * lanes - n, table.common)).reshape(steps, lanes)
    shares, belows = table.share[rows], table.below[rows]
    limits = shares << (_LOW_BITS + _WORD_BITS - table.bits)
    rests = (1 << table.bits) - shares
    x = np.full(lanes, 1 << _LOW_BITS)
    words, states, at, written = [], [], [], 0
    for step in range(steps - 1, -1, -1):
        full = np.flatnonzero(x >= limits[step])
        large = x[full]
        words.append(large.astype("<u4"))
        written += len(full)
        x[full] = large >> _WORD_BITS
        x += (x.view(np.uint64) // shares[step].view(np.uint64)).view(np.int64) * rests[step] + belows[step]
        if step % CHECKPOINT_STEPS == 0:
            states.append(x.copy())
            at.append(written)
    # Words are read in the opposite order.
    return CodedBlock(n, lanes, written - np.array(at[::-1]), np.stack(states[::-1]).astype("<i8"), np.concatenate(words[::-1]))


def decode(block: CodedBlock, table: FrequencyTable) -> np.ndarray:
    steps = -(-block.n // block.lanes)
    out = np.empty((len(block.at) * CHECKPOINT_STEPS, block.lanes), np.int32)
    last = len(block.at) - 1
    # All stretches but the last are equally long.
    for stretches, length in ((slice(0, last), CHECKPOINT_STEPS), (slice(last, None), steps - last * CHECKPOINT_STEPS)):
        x, at = block.states[stretches].ravel().astype(np.int64), block.at[stretches].copy()
        first = np.arange(len(block.at))[stretches] * CHECKPOINT_STEPS
        for step in range(length if len(at) else 0):
            part = x & ((1 << table.bits) - 1)
            symbol = table.symbol[part]
            out[first + step] = symbol.reshape(-1, block.lanes)
            x >>= table.bits
            x *= table.share[symbol]
            x += part
            x -= table.below[symbol]
            low = np.flatnonzero(x < 1 << _LOW_BITS)
            # Each stretch reads on from its own place.
            bounds = np.searchsorted(low, np.arange(len(at) + 1) * block.lanes)
            read = np.diff(bounds)
            x[low] = x[low] << _WORD_BITS | block.words[np.arange(len(low)) + np.repeat(at - bounds[:-1], read)]
            at += read
    return out.ravel()[: block.n]
