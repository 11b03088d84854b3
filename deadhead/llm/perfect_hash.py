"""A minimal perfect hash function over digests, based on BBHash (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017).

Each level hashes the remaining digests into a bit array with two bits per digest, and assigns those that don't
collide. A digest's slot is the rank of its bit (the number of set bits before it), so n digests map to slots 0 to
n - 1. The function uses about 3.3 bits per digest and doesn't store the digests, so unknown digests may also map to
a slot.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_SLOT = -1

_BITS_PER_DIGEST = 2
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash with one bit array per level. Digests are passed as rows of unsigned 64-bit words."""

    levels: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, digests: np.ndarray) -> Self:
        """Build the hash function for ``digests``, which must be distinct. Their order doesn't matter."""
        levels = []
        while len(digests):
            size = -(-len(digests) * _BITS_PER_DIGEST // 64) * 64
            positions = _hash_positions(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(digests, axis=0)) < len(digests):
                raise ValueError("A perfect hash needs distinct digests")
            digests = digests[~levels[-1][positions]]
        return cls(tuple(levels))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up the slot of each digest. Unknown digests map to an arbitrary slot or `NO_SLOT`."""
        slots = np.full(len(digests), NO_SLOT)
        remaining = np.arange(len(digests))
        rank_offset = 0
        for level, bits in enumerate(self.levels):
            positions = _hash_positions(digests[remaining], level, len(bits))
            ranks = np.cumsum(bits)
            slots[remaining[bits[positions]]] = (
                rank_offset + ranks[positions[bits[positions]]] - 1
            )
            remaining = remaining[~bits[positions]]
            rank_offset = rank_offset + ranks[-1]
        return slots

    def to_bytes(self) -> bytes:
        """Serialise the level count and level sizes, followed by the packed bit arrays."""
        header = np.array([len(self.levels), *map(len, self.levels)], "<u8")
        return header.tobytes() + b"".join(
            np.packbits(bits).tobytes() for bits in self.levels
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise the output of `to_bytes`."""
        sizes = np.frombuffer(
            data, "<u8", int.from_bytes(data[:8], "little"), offset=8
        ).astype(np.int64)
        bits = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=8 + sizes.nbytes)
        ).view(bool)
        return cls(tuple(np.split(bits, np.cumsum(sizes))[:-1]))


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Hash all words of each digest to one position in ``[0, size)``, using a different seed for each level."""
    state = np.full(len(digests), (level + 1) * _INCREMENT % 2**64, np.uint64)
    for word in digests.T:
        state ^= word
        for multiplier in _MULTIPLIERS:
            state = (state ^ (state >> np.uint64(30))) * np.uint64(multiplier)
        state ^= state >> np.uint64(31)
    return (state % np.uint64(size)).astype(np.int64)
