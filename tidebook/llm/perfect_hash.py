"""A minimal perfect hash function that maps n distinct keys to slots 0 to n - 1, using about 3.3 bits per key.

Based on Limasset, Rizk, Chikhi and Peterlongo (2017). Keys are hashed into a bitmap. Keys without a collision set
their bit, and colliding keys move on to the next, smaller bitmap. A key's slot is the rank of its bit, i.e. the number
of set bits before it.
"""

import numpy as np

from tidebook.llm.words import counts_to_offsets, splitmix64

# With two bits per remaining key, 61% of keys are placed at each level and a lookup probes 1.6 levels on average.
BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys) + np.uint64(level)) % np.uint64(64 * num_words)
    ).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash function. `level_words` holds the size of each level of `bitmap`, in 64-bit words."""

    def __init__(self, level_words: np.ndarray, bitmap: np.ndarray):
        self.level_words = level_words
        self.bitmap = bitmap
        self._level_starts = counts_to_offsets(level_words)
        self._ranks = counts_to_offsets(np.bitwise_count(bitmap))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct unsigned 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys.")
        levels = []
        while len(keys):
            num_words = -(-BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of `to_bytes`."""
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bitmap as little-endian 64-bit words."""
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.bitmap.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, num_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            word_index, bit_index = np.divmod(
                _hash_positions(keys[pending], level, num_words)
                + 64 * self._level_starts[level],
                64,
            )
            bits = self.bitmap[word_index]
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = bits & bit_mask != 0
            slots[pending[is_set]] = (
                self._ranks[word_index] + np.bitwise_count(bits & (bit_mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots
