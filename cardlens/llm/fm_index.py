"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

# Suffix sorting packs two ranks and a position into one 64-bit key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1
SAMPLE_STEP = 8


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, all left children before all right ones.

    Levels split on the least significant bit first, so the leaves are sorted by symbol. Mapping a position to a
    leaf therefore gives the count of smaller symbols plus the symbol's rank before that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zeros = symbols.compress(~bits)
            ones = symbols.compress(bits)
            self._levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def leaf_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to its leaf position for the given symbol, defaulting to the symbol stored there."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of up to ``MAX_SYMBOLS`` symbols, with every eighth suffix position sampled."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
        present = np.bincount(symbols, minlength=alphabet_size) > 0
        # Renumber the symbols that occur from 1; 0 is both the end sentinel and the code for absent symbols.
        self._codes = (np.cumsum(present) * present).astype(np.int32)
        text = np.append(self._codes[symbols], np.int32(0))
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._n_rows = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows matching each pattern, using backward search.

        Pattern ``i`` is ``symbols[starts[i] : starts[i] + lengths[i]]``. Its range is empty if it does not occur.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1] = self._n_rows
        active_idx = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            is_active = (lengths[active_idx] > n_matched) & (
                rows[0, active_idx] < rows[1, active_idx]
            )
            active_idx = active_idx[is_active]
            codes = self._codes[
                symbols[starts[active_idx] + lengths[active_idx] - 1 - n_matched]
            ]
            rows[:, active_idx] = self._transform.leaf_places(
                rows[:, active_idx], codes
            ) * (codes > 0)
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix, applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.leaf_places(rows[~is_sampled])
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied groups. ``text`` must end with a unique 0."""
    slots = np.arange(len(text))
    order = slots.copy()
    rank = text.astype(np.int64)
    tied = slots
    prefix_len = 1
    while len(slots):
        keys = (
            rank[tied] << _POSITION_BITS | rank.take(tied + prefix_len, mode="clip")
        ) << _POSITION_BITS | tied
        keys.sort()
        order[slots] = tied = keys & MAX_SYMBOLS
        keys >>= _POSITION_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = np.maximum.accumulate(slots * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[still_tied]
        tied = tied[still_tied]
        prefix_len = 2 * prefix_len
    return order
