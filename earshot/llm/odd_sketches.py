"""Shingling, MinHash LSH banding, and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from earshot.kernels.columns import starts
from earshot.llm.words import TokenizedTexts, combine_hashes

# Number of shingles permuted per batch; small enough to fit in the CPU cache.
_CACHED_SHINGLES = 65_536
# The sketch filter rejects a pair at the threshold only beyond this many standard deviations from its mean.
_MARGIN = 5.0


@dataclass(frozen=True)
class SketchConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_size) ** bands. With the
    defaults, this false negative rate is 3e-6 at s = 0.8 and 2e-9 at s = 0.85.

    Attributes:
        shingle_words: words per shingle. A shorter text yields one shingle, and a text with no words yields none.
        threshold: the minimum Jaccard similarity between the shingle sets of near-duplicates.
        sketch_words: the size of a parity bitmap, in 64-bit words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_size: int = 6
    sketch_words: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.sketch_words)
            < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    def shingle_sets(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts.of(texts)
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short text still produces one complete shingle.
        padded = np.insert(
            words.hashes().take(words.ids),
            np.repeat(np.cumsum(words.counts), padding),
            0,
        )
        shingles = padded
        for shift in range(1, self.shingle_words):
            shingles = combine_hashes(shingles[:-1], padded[shift:])
        sizes = np.maximum(words.counts - padding, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + n])
            for start, n in zip(starts(words.counts + padding), sizes)
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_shingles
        ]

    def samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one column per set. All sets must be non-empty."""
        num_perm = self.bands * self.band_size
        multipliers, increments = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(2, num_perm), dtype=np.uint32
            )
            | 1
        )
        signatures = np.full((num_perm, len(shingle_sets)), 2**32 - 1, np.uint32)
        hashes = (
            np.concatenate([np.empty(0, np.uint64), *shingle_sets]) >> np.uint64(32)
        ).astype(np.uint32)
        set_offsets = starts(np.array([len(shingles) for shingles in shingle_sets]))
        for start in range(0, len(hashes), _CACHED_SHINGLES):
            batch = hashes[start : start + _CACHED_SHINGLES]
            set_slice = slice(
                np.searchsorted(set_offsets, start, "right") - 1,
                np.searchsorted(set_offsets, start + len(batch)),
            )
            boundaries = np.maximum(set_offsets[set_slice] - start, 0)
            batch_minima = np.empty_like(signatures[:, set_slice])
            for multiplier, increment, minima in zip(
                multipliers, increments, batch_minima
            ):
                batch *= multiplier
                batch += increment
                np.minimum.reduceat(batch, boundaries, out=minima)
            np.minimum(
                signatures[:, set_slice], batch_minima, out=signatures[:, set_slice]
            )
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per set. Each key incorporates its band number."""
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64)[:, None], signatures.shape[1]
        )
        for values in signatures.reshape(self.band_size, *keys.shape):
            keys = combine_hashes(keys, values)
        return keys.T.view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build a parity bitmap per set. Each MinHash value flips one bit, so shared values cancel under XOR."""
        num_bits, (num_perm, num_sets) = 64 * self.sketch_words, signatures.shape
        hashes = combine_hashes(
            np.tile(np.arange(1, num_perm + 1, dtype=np.uint64)[:, None], num_sets),
            signatures,
        )
        bit_indices = (hashes >> np.uint64(32)).view(
            np.int64
        ) % num_bits + num_bits * np.arange(num_sets)
        parities = np.bincount(bit_indices.ravel(), minlength=num_bits * num_sets) & 1
        return (
            np.packbits(parities.astype(np.uint8))
            .view(np.int64)
            .reshape(num_sets, self.sketch_words)
        )

    def most_odd_bits(self) -> float:
        """Return the maximum Hamming distance between sketches at which a pair can plausibly meet the threshold."""
        num_perm = self.bands * self.band_size
        num_bits = 64 * self.sketch_words
        # Each differing MinHash value flips two bits, which gives the even-parity bias of one bit and of a bit pair.
        bit_bias, pair_bias = (
            (self.threshold + (1 - self.threshold) * (1 - 2 * n / num_bits) ** 2)
            ** num_perm
            for n in (1, 2)
        )
        variance = (
            num_bits
            + num_bits * (num_bits - 1) * pair_bias
            - (num_bits * bit_bias) ** 2
        ) / 4
        return num_bits * (1 - bit_bias) / 2 + _MARGIN * math.sqrt(max(variance, 0))

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator), so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
