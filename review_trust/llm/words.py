"""Tokenises a batch of texts into NumPy arrays without allocating a Python object per word."""

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# Above this shingle length, calling xxhash is cheaper than the vectorised implementation.
_LONG_RUN_BYTES = 255

WORD_ID_BITS = 40


class WordBuffer:
    """Words split on ASCII whitespace, stored in one buffer `data` with a space after each.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, starting at word `firsts[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        normalised = [_normalise_whitespace(text) for text in texts]
        # Pad the buffer so that an 8-byte read at any offset in a word stays in bounds.
        self.data = np.frombuffer(b"".join([*normalised, bytes(8)]), np.uint8)
        self.ends = np.flatnonzero(self.data == _SPACE)
        self.starts = np.concatenate([[0], self.ends + 1])[:-1]
        bounds = np.searchsorted(self.ends, np.cumsum([0, *map(len, normalised)]))
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)
        self._lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def ids(self) -> np.ndarray:
        """A hash of each word's length and its first and last eight bytes."""
        lengths = self.ends - self.starts
        masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = self._lanes[self.starts] & masks
        tail = self._lanes[np.maximum(self.ends - 8, self.starts)] & masks
        mixed = (_rotate_left(head * _P1, 31) + tail + lengths.view(np.uint64)) * _P2
        return (mixed >> (64 - WORD_ID_BITS)).view(np.int64)

    def uses(
        self, group_ids: np.ndarray, min_bytes: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count words per group as (group ids, word ids, frequencies), given each word's group."""
        packed_keys = (group_ids << WORD_ID_BITS | self.ids)[
            self.ends - self.starts >= min_bytes
        ]
        keys, frequencies = np.unique(packed_keys, return_counts=True)
        return keys >> WORD_ID_BITS, keys & (2**WORD_ID_BITS - 1), frequencies

    def shingle_hashes(self, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash of every `size`-word shingle and the shingle count per text.

        A text with at least one but fewer than `size` words forms a single shingle.
        """
        widths = np.minimum(self.counts, size)
        n_shingles = np.where(self.counts > 0, self.counts - widths + 1, 0)
        first_word = np.arange(n_shingles.sum()) + np.repeat(
            self.firsts - n_shingles.cumsum() + n_shingles, n_shingles
        )
        last_word = first_word + np.repeat(widths - 1, n_shingles)
        starts = self.starts[first_word]
        ends = self.ends[last_word]
        hashes = self._xxh64(starts, np.minimum(ends, starts + _LONG_RUN_BYTES), seed)
        for i in np.flatnonzero(ends - starts > _LONG_RUN_BYTES):
            hashes[i] = xxhash.xxh64_intdigest(self.data[starts[i] : ends[i]], seed)
        return hashes, n_shingles

    def _xxh64(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        """Compute XXH64, vectorising each step over the slices with enough bytes remaining."""
        lengths = ends - starts
        hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
        long_slices = np.flatnonzero(lengths >= 32)
        hashes[long_slices] = self._stripes(
            starts[long_slices], lengths[long_slices] >> 5, seed
        )
        hashes += lengths.view(np.uint64)
        remaining = (lengths & 31).astype(np.int8)
        for offset in (0, 8, 16):
            active = np.flatnonzero(remaining >= offset + 8)
            lane = _xxhash_round(
                0, self._lanes[ends[active] - (remaining[active] - offset)]
            )
            hashes[active] = _rotate_left(hashes[active] ^ lane, 27) * _P1 + _P4
        active = np.flatnonzero(remaining & 4 != 0)
        lane = self._lanes[ends[active] - (remaining[active] & 7)] & _LOW_BYTE_MASKS[4]
        hashes[active] = _rotate_left(hashes[active] ^ lane * _P1, 23) * _P2 + _P3
        for bytes_left in (3, 2, 1):
            active = np.flatnonzero(remaining & 3 >= bytes_left)
            lane = self.data[ends[active] - bytes_left].astype(np.uint64)
            hashes[active] = _rotate_left(hashes[active] ^ lane * _P5, 11) * _P1
        hashes = (hashes ^ hashes >> 33) * _P2
        hashes = (hashes ^ hashes >> 29) * _P3
        return hashes ^ hashes >> 32

    def _stripes(
        self, starts: np.ndarray, n_stripes: np.ndarray, seed: int
    ) -> np.ndarray:
        initial = [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
        state = np.repeat(np.array(initial, np.uint64)[:, None], len(starts), axis=1)
        active, stripe_index = np.arange(len(starts)), 0
        while len(active := active[n_stripes[active] > stripe_index]):
            lane_offsets = (
                starts[active] + 32 * stripe_index + np.arange(0, 32, 8)[:, None]
            )
            state[:, active] = _xxhash_round(
                state[:, active], self._lanes[lane_offsets]
            )
            stripe_index += 1
        hashes = sum(map(_rotate_left, state, (1, 7, 12, 18)))
        for lane in state:
            hashes = (hashes ^ _xxhash_round(0, lane)) * _P1 + _P4
        return hashes


def _normalise_whitespace(text: bytes) -> bytes:
    normalised = (text + b" ").translate(_WHITESPACE_TO_SPACE).lstrip()
    while b"  " in normalised:
        normalised = normalised.replace(b"  ", b" ")
    return normalised


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _xxhash_round(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1
