"""A wavelet matrix (Navarro et al., 2015) over one shard of token ids.

Plane 0 stores the most significant bit of every token. The tokens are then stably sorted by that
bit, and the next plane stores their next bit in the new order. The planes use no more space than
the tokens, and rank and select support random access, counting and search without a full decode.
"""

from collections.abc import Sequence

import numpy as np


class BitPlane:
    """A bit vector supporting rank and select. The rank index is rebuilt on load."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        self._words = np.frombuffer(packed.ljust(8 * (length // 64 + 1), b"\0"), "<u8")
        counts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = length - int(counts.sum())

    def bits(self) -> np.ndarray:
        data = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(data, count=self.length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based `ranks`."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._words)) - self._ones_before
        )
        positions = 64 * (np.searchsorted(word_ranks, ranks, "right") - 1)
        for step in (32, 16, 8, 4, 2, 1):
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map the `positions` of tokens with the given `bits` to positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of `length` tokens. The planes encode each token's index in `alphabet`."""

    def __init__(self, alphabet: np.ndarray, planes: Sequence[bytes], length: int):
        self.alphabet, self.length = alphabet, length
        self.planes = [BitPlane(packed, length) for packed in planes]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from `tokens`.

        Frequent tokens get small codes, so the upper planes are sparse and compress well.
        """
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(tokens.dtype), planes, len(tokens))

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's sort, from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, merged = plane.bits(), np.empty_like(codes)
            merged[np.flatnonzero(~bits)] = codes[: plane.zeros]
            merged[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = merged
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at `positions`."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        bounds = self._sink(token, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of `token` in ascending order."""
        if token not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._sink(token, np.array([0, self.length])))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.argmax(self.alphabet == token))
        msb = len(self.planes) - 1
        return [
            (plane, bool(code >> (msb - level) & 1))
            for level, plane in enumerate(self.planes)
        ]

    def _sink(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.descend(bit, positions)
        return positions
