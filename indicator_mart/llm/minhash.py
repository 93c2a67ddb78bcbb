"""Shingle sets and their b-bit MinHash sketches (Li and Koenig, "b-Bit Minwise Hashing", 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from indicator_mart.llm.workers import distinct, objects, slice_by_bytes
from indicator_mart.models.batches import register_pickle_by_value

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256

# In standard errors. A true match is underestimated by this much only a few times in a million.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate threshold and MinHash LSH parameters.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. The default bands miss a pair at exactly 80% five times in
    a million, and at 85% twice in a billion. Lower ``band_rows`` when lowering ``percent``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    bits: int = 2

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to be verified exactly."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.percent / 100 - _ESTIMATE_MARGIN * std_error

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
        ``shingle_words`` has one shingle, and a null or blank text has none.
        """
        for row_slice in slice_by_bytes(texts):
            trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts[row_slice]))
            words = pc.ascii_split_whitespace(
                pc.if_else(pc.equal(trimmed, ""), None, trimmed)
            )
            encoded = words.flatten().dictionary_encode()
            vocab = objects(encoded.dictionary.cast(pa.binary()))
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
            hashes = hashes[encoded.indices.to_numpy()]
            for start, end in pairwise(words.offsets.to_numpy()):
                yield self._shingles(hashes[start:end])

    def sketches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
        """Yield each text's shingle set, LSH band keys and packed signature."""
        rng = np.random.default_rng(0)
        multipliers, weights = (
            rng.integers(2**64, size=(2, self.permutations), dtype="u8") | 1
        )
        # A multiply-shift hash is the upper half of a product, so its low bits start at bit 32.
        bit_masks = (
            np.uint64(1) << np.arange(32, 32 + self.bits, dtype=np.uint64)[:, None]
        )
        bit_planes = np.zeros((self.bits, math.ceil(self.permutations / 64) * 64), bool)
        for shingles in self.shingle_sets(texts):
            min_hashes = np.full(self.permutations, 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                )
                np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
            band_keys = (min_hashes * weights).reshape(self.bands, -1).sum(axis=1)
            bit_planes[:, : self.permutations] = min_hashes & bit_masks
            yield shingles, band_keys.view(np.int64), np.packbits(bit_planes).tobytes()

    def unpack(self, signatures) -> np.ndarray:
        """Decode packed signatures into 64-bit words, indexed by signature, bit plane and word."""
        words = np.frombuffer(b"".join(signatures), np.uint64)
        return words.reshape(-1, self.bits, math.ceil(self.permutations / 64))

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity between two arrays of unpacked signatures.

        The estimate corrects for random collisions in the low bits of different MinHash values.
        """
        mismatches = left[:, None, 0] ^ right[None, :, 0]
        for plane in range(1, self.bits):
            mismatches |= left[:, None, plane] ^ right[None, :, plane]
        mismatch_rate = np.bitwise_count(mismatches).sum(axis=2) / self.permutations
        return 1 - mismatch_rate / (1 - 0.5**self.bits)

    def alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection >= self.percent * (
            len(left) + len(right) - intersection
        )

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        width = max(1, min(self.shingle_words, len(word_hashes)))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * _GOLDEN_RATIO
            hashes ^= hashes >> 32
        return distinct(hashes)


register_pickle_by_value(__name__)
